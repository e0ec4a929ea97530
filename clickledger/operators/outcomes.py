"""Derive each delivered item's outcome and ledger row from the platform replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, zeroifnull

from clickledger.functions.text import truncate_text
from clickledger.operators.history import get_confirmed_deliveries
from clickledger.operators.keyed import aggregate_by_key
from clickledger.operators.replies import ERROR_AT_IDX
from clickledger.options import SyncOptions
from clickledger.sources.ledger import MESSAGE_LIMITS
from clickledger.sources.schemas import LEDGER_COLUMNS

SUCCESS_MESSAGE = "OK"


def with_outcomes(items_with_replies: DataFrame) -> DataFrame:
    """Add `success`, `message` and `status` to items already joined to their decoded replies.

    Errors are matched by position in the request. Items without a reply get nulls, so they
    never count as successful.
    """
    return (
        items_with_replies.selectExpr("*", f"{ERROR_AT_IDX} AS error")
        .selectExpr(
            "*", "CASE WHEN received_at IS NOT NULL THEN error IS NULL END AS success"
        )
        .selectExpr(
            "*",
            f"if(success, '{SUCCESS_MESSAGE}', error) AS message",
            """CASE WHEN success THEN if(event_type = 'refund', 'retracted', 'sent')
                    WHEN NOT success THEN 'failed' END AS status""",
        )
        .drop(
            "error",
            "request_error",
            "error_positions",
            "error_messages",
            "events_received",
        )
    )


def attach_outcomes(
    items: DataFrame, decoded_replies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join items to their replies and add outcomes. Use `how="left"` to keep unanswered items.

    The platforms limit request size, so this join has no hot keys.
    """
    return with_outcomes(items.join(decoded_replies.drop("kind"), "batch_id", how))


def to_ledger_rows(outcomes: DataFrame, options: SyncOptions) -> DataFrame:
    """Convert outcomes to ledger rows, timestamped with the run time and excluding PII."""
    logged_at = lit(options.run_time)
    error = expr("if(success, NULL, message)")
    return outcomes.withColumns(
        {
            "conversion_value": zeroifnull("conversion_value"),
            "currency_code": lit(options.currency_code),
            "api_response": expr("if(success, message, NULL)"),
            "error_message": truncate_text(error, MESSAGE_LIMITS["error_message"]),
            "sent_at": logged_at,
            "created_at": logged_at,
        }
    ).select(*LEDGER_COLUMNS)


def get_unanswered_items(
    items: DataFrame, replies: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return requested deliveries that received no reply and are not confirmed in the ledger.

    There is one row per delivery, with its count of unanswered items and the batch ID, index and
    request time of the latest one.
    """
    deliveries = aggregate_by_key(
        items.join(replies.select("batch_id"), "batch_id", "left_anti"),
        ["event_id", "event_type", "platform"],
        "count(*) AS open_items",
        "max(struct(requested_at, batch_id, idx)) AS latest",
    )
    confirmed = get_confirmed_deliveries(ledger)
    unconfirmed = deliveries.join(confirmed, ["event_id", "platform"], "left_anti")
    return unconfirmed.select(
        "event_id",
        "event_type",
        "platform",
        "open_items",
        "latest.batch_id",
        "latest.idx",
        "latest.requested_at",
    )
