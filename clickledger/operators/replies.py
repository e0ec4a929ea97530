"""Parse raw platform replies into item-level and request-level errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickledger.functions.strict_json import parse_json_envelope, extract_valid_object
from clickledger.operators.batching import LIST_FIELDS
from clickledger.vocabulary import GOOGLE, KINDS, MICROSOFT, PLATFORMS

# Schemas for the fields read from each platform's reply body. All fields are optional.
BODY_SCHEMAS = {
    GOOGLE: """struct<errors: array<struct<message: string, location:
        struct<field_path_elements: array<struct<field_name: string, index: int>>>>>>""",
    MICROSOFT: """struct<eventsReceived: int, error: struct<message: string, details:
        array<struct<index: int, propertyName: string, errorMessage: string>>>>""",
}

# Fixed ledger messages for Microsoft failures that have no error message of their own.
TIMEOUT_MESSAGE = "CAPI request timed out"
AUTH_FAILED_MESSAGE = "CAPI authentication failed (invalid or expired token)"
INVALID_JSON_MESSAGE = "Invalid JSON"
UNKNOWN_ERROR_MESSAGE = "Unknown validation error"

# Maximum number of code points of an unexpected body to include in the error message.
BODY_EXCERPT_LENGTH = 200

_GOOGLE_LIST_FIELDS = ", ".join(repr(LIST_FIELDS[GOOGLE, kind]) for kind in KINDS)
_BODY_EXCERPT = f"left(coalesce(body, ''), {BODY_EXCERPT_LENGTH})"

# In the SQL below, the column named after a platform holds the parsed body, or null if unparseable.
_REQUEST_ERROR = {
    GOOGLE: "if(timed_out, coalesce(exception_text, ''), exception_text)",
    MICROSOFT: f"""CASE
        WHEN timed_out THEN coalesce(if(kind = 'retraction', exception_text, NULL), '{TIMEOUT_MESSAGE}')
        WHEN exception_text IS NOT NULL THEN exception_text
        WHEN http_status = 401 AND kind != 'retraction' THEN '{AUTH_FAILED_MESSAGE}'
        WHEN coalesce(http_status, 0) NOT IN (200, 400, 401)
            THEN concat('HTTP ', string(coalesce(http_status, 0)), ': ', {_BODY_EXCERPT})
        WHEN body != '' AND {MICROSOFT} IS NULL THEN '{INVALID_JSON_MESSAGE}'
        WHEN http_status != 200 THEN coalesce({MICROSOFT}.error.message, {_BODY_EXCERPT})
    END""",
}
_ITEM_ERRORS = {
    # Google identifies the item by an element of the error's field path, and omits an index of 0.
    GOOGLE: f"""transform({GOOGLE}.errors, error -> struct(
        get(transform(
            filter(error.location.field_path_elements,
                step -> step.field_name IN ({_GOOGLE_LIST_FIELDS})),
            step -> coalesce(step.index, 0)), 0) AS idx,
        coalesce(error.message, '') AS message))""",
    MICROSOFT: f"""transform({MICROSOFT}.error.details, detail -> struct(
        detail.index AS idx,
        concat(coalesce(detail.propertyName, ''), ': ',
               coalesce(detail.errorMessage, '{UNKNOWN_ERROR_MESSAGE}')) AS message))""",
}


def _by_platform_sql(expressions: dict[str, str]) -> str:
    return f"if(platform = '{GOOGLE}', {expressions[GOOGLE]}, {expressions[MICROSOFT]})"


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse replies from supported platforms into a common schema, one row per reply.

    `request_error` is set if the whole request failed. Otherwise `error_positions` and
    `error_messages` list item-level errors in reverse order, so a first-match lookup returns the
    last error reported for a position. Errors that reference no item have a null position.
    `events_received` is the accepted item count reported by Microsoft. Each body is parsed once
    and no shuffle is required.
    """
    envelopes = {
        f"{platform}_envelope": parse_json_envelope(
            expr(f"if(platform = '{platform}', body, NULL)"), schema
        )
        for platform, schema in BODY_SCHEMAS.items()
    }
    parsed_bodies = {
        platform: extract_valid_object(f"{platform}_envelope", schema)
        for platform, schema in BODY_SCHEMAS.items()
    }
    return (
        replies.filter(col("platform").isin(*PLATFORMS))
        .withColumns(envelopes)
        .withColumns(parsed_bodies)
        .selectExpr("*", f"{_by_platform_sql(_REQUEST_ERROR)} AS request_error")
        .selectExpr(
            "*",
            f"if(request_error IS NULL, reverse({_by_platform_sql(_ITEM_ERRORS)}), NULL) AS errors",
        )
        .selectExpr(
            "batch_id",
            "kind",
            "received_at",
            "request_error",
            "errors.idx AS error_positions",
            "errors.message AS error_messages",
            f"{MICROSOFT}.eventsReceived AS events_received",
        )
    )


# Error message for the item at position `idx` of a decoded reply, or null if it was accepted.
ERROR_AT_IDX = "coalesce(request_error, get(error_messages, int(array_position(error_positions, idx)) - 1))"


def explode_reply_errors(decoded_replies: DataFrame) -> DataFrame:
    """Explode replies into one row per error. A null `idx` indicates a request-level error."""
    item_positions_sql = "array_distinct(array_compact(error_positions))"
    positions_sql = f"if(request_error IS NULL, {item_positions_sql}, array(NULL))"
    exploded = decoded_replies.selectExpr("*", f"explode({positions_sql}) AS idx")
    return exploded.selectExpr("batch_id", "idx", f"{ERROR_AT_IDX} AS message")
