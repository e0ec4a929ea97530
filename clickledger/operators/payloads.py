"""Build platform-specific payloads for conversions and retractions.

An *item* is one message to one platform. It has a `kind` and the `ITEM_COLUMNS`, which later
become its ledger row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from clickledger.functions.utc import format_utc_timestamp
from clickledger.operators.eligibility import DELIVERY_COLUMNS
from clickledger.operators.identifiers import build_identifier_array
from clickledger.operators.keyed import aggregate_by_key
from clickledger.operators.refunds import filter_supported_platforms
from clickledger.options import SyncOptions
from clickledger.vocabulary import CONVERSION, GOOGLE, MICROSOFT, RETRACTION

ITEM_COLUMNS = (*DELIVERY_COLUMNS, "original_event_id")


def to_conversion_items(conversions: DataFrame) -> DataFrame:
    """Map due conversions to items, preserving all input columns."""
    return conversions.selectExpr(
        "*", "CAST(NULL AS string) AS original_event_id", f"'{CONVERSION}' AS kind"
    )


def to_retraction_items(retractions: DataFrame) -> DataFrame:
    """Map due retractions to items, using the action name the original was sent with."""
    renamed = filter_supported_platforms(retractions).withColumnRenamed(
        "original_conversion_action", "conversion_action"
    )
    return renamed.selectExpr("*", f"'{RETRACTION}' AS kind")


def with_action_resources(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the Google `resource_name` of each item's action and a `held_back` flag.

    A Google item with an unknown action cannot be sent. It is held back without consuming an
    attempt, so it is sent once the catalog is fixed. Duplicate action names resolve to the
    minimum resource name. An account has at most a few thousand actions, so they are broadcast.
    """
    resources = aggregate_by_key(
        catalog, ["action_name"], "min(resource_name) AS resource_name"
    )
    resource_lookup = resources.withColumnRenamed("action_name", "conversion_action")
    return items.join(
        broadcast(resource_lookup), "conversion_action", "left"
    ).selectExpr("*", f"platform = '{GOOGLE}' AND resource_name IS NULL AS held_back")


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def build_google_conversion(options: SyncOptions) -> Column:
    """Build a Google click conversion. Items must have `resource_name` and hashed PII columns."""
    consent = lit("GRANTED" if options.consent_granted else "DENIED")
    return _build_struct(
        conversion_action=col("resource_name"),
        gclid=col("click_id"),
        conversion_date_time=format_utc_timestamp("conversion_time"),
        conversion_value=col("conversion_value"),
        currency_code=lit(options.currency_code),
        order_id=col("event_id"),
        consent=_build_struct(ad_user_data=consent, ad_personalization=consent),
        user_identifiers=build_identifier_array(),
    )


def build_google_retraction() -> Column:
    """Build a Google adjustment that retracts the original conversion as of the refund time."""
    return _build_struct(
        conversion_action=col("resource_name"),
        adjustment_type=lit("RETRACTION"),
        order_id=col("original_event_id"),
        adjustment_date_time=format_utc_timestamp("conversion_time"),
    )


def _build_microsoft_event(
    options: SyncOptions, user_data: Column, custom_data: Column
) -> Column:
    return _build_struct(
        eventType=lit("custom"),
        eventId=col("event_id"),
        eventName=col("conversion_action"),
        eventTime=unix_seconds("conversion_time"),
        adStorageConsent=lit("G" if options.consent_granted else "D"),
        userData=user_data,
        customData=custom_data,
    )


def build_microsoft_conversion(options: SyncOptions) -> Column:
    """Build a Microsoft custom event. Items must have hashed PII columns."""
    return _build_microsoft_event(
        options,
        _build_struct(msclkid=col("click_id"), em=col("hashed_email")),
        _build_struct(
            value=col("conversion_value"), currency=lit(options.currency_code)
        ),
    )


def build_microsoft_retraction(options: SyncOptions) -> Column:
    """Build a zero-value Microsoft custom event with the refund's ID and the original's goal."""
    return _build_microsoft_event(
        options,
        _build_struct(msclkid=expr("nullif(click_id, '')")),
        _build_struct(
            value=lit(0.0),
            currency=lit(options.currency_code),
            transactionId=expr("'retract_' || event_id"),
        ),
    )


def with_payloads(
    items: DataFrame, kind: str, catalog: DataFrame, options: SyncOptions
) -> DataFrame:
    """Add `held_back` and a JSON-serialized `payload` to items of a single kind.

    Held-back items get a null payload, so no PII is stored for them.
    """
    if kind == CONVERSION:
        google_struct = build_google_conversion(options)
        microsoft_struct = build_microsoft_conversion(options)
    else:
        google_struct = build_google_retraction()
        microsoft_struct = build_microsoft_retraction(options)
    payload = when(expr(f"platform = '{MICROSOFT}'"), to_json(microsoft_struct)).when(
        expr("NOT held_back"), to_json(google_struct)
    )
    resolved_items = with_action_resources(items, catalog)
    return resolved_items.select(
        *ITEM_COLUMNS, "kind", "held_back", payload.alias("payload")
    )
