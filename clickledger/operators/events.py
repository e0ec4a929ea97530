"""Build typed conversion and refund events from trials and payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from clickledger.functions.families import event_family
from clickledger.operators.keyed import aggregate_by_key
from clickledger.sources.warehouse import Warehouse
from clickledger.vocabulary import FAMILIES, REFUND

EVENT_KEY = ("event_id", "family")
EVENT_COLUMNS = (
    *EVENT_KEY,
    "event_type",
    "user_id",
    "conversion_time",
    "conversion_value",
)

# Deduplication keeps each event's highest-ranked row, ordered by these columns.
_DEDUP_ORDER_COLUMNS = ("conversion_time", "conversion_value", "user_id", "event_type")

# Plan code of the chat product. All other orders are document purchases.
CHAT_PLAN_CODE = "10"


def get_trial_candidates(trials: DataFrame) -> DataFrame:
    """Return valid trial rows as zero-value conversions, without deduplicating."""
    return trials.filter(
        "event_id IS NOT NULL AND trial_started_at IS NOT NULL"
    ).selectExpr(
        "event_id",
        "'trial' AS family",
        "'trial_start' AS event_type",
        "user_id",
        "trial_started_at AS conversion_time",
        "0D AS conversion_value",
        "loaded_at",
    )


def _to_payment_events(payments: DataFrame, event_type_sql: str) -> DataFrame:
    return payments.filter(
        "payment_id IS NOT NULL AND payment_at IS NOT NULL"
    ).selectExpr(
        "payment_id AS event_id",
        f"{event_type_sql} AS event_type",
        "user_id",
        "payment_at AS conversion_time",
        "amount AS conversion_value",
        "loaded_at",
    )


def get_purchase_candidates(payments: DataFrame, renewals: bool = False) -> DataFrame:
    """Map completed, positive subscription and order payments to events, without deduplicating."""
    subscription_types = "'initial_subscription'" + (", 'renewal'" if renewals else "")
    purchases = payments.filter(f"""payment_status = 'completed' AND amount > 0 AND (
            (payment_source = 'subscription' AND payment_type IN ({subscription_types}))
            OR (payment_source = 'order' AND payment_type = 'order'))""")
    event_type_sql = f"""if(payment_source = 'order',
        if(plan_code = '{CHAT_PLAN_CODE}', 'chat_purchase', 'document_purchase'),
        if(billing_frequency = 'annual', 'yearly_subscription', 'monthly_subscription'))"""
    return _to_payment_events(purchases, event_type_sql).select("*", event_family())


def get_conversion_candidates(
    trials: DataFrame, payments: DataFrame, renewals: bool = False
) -> DataFrame:
    """Union the candidates of all families, scanning each table once. Also works on streams."""
    return get_trial_candidates(trials).unionByName(
        get_purchase_candidates(payments, renewals)
    )


def filter_since(events: DataFrame, since: datetime | None) -> DataFrame:
    """Keep events at or after `since`, or all events if `since` is None."""
    return (
        events if since is None else events.filter(col("conversion_time") >= lit(since))
    )


def deduplicate_events(
    candidates: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Keep the latest row per event ID and family, breaking ties by highest value.

    Time is the first ordering column, so filtering by `since` before deduplication gives the same
    result as filtering afterwards and lets the scan skip old files. Rows are grouped by ID alone,
    with one aggregate per family, so a downstream join on the ID avoids a second shuffle.
    """
    row_struct = f"struct({', '.join(_DEDUP_ORDER_COLUMNS)}, family)"
    latest_sql = ", ".join(
        f"max({row_struct}) FILTER (WHERE family = '{f}')" for f in (*FAMILIES, REFUND)
    )
    grouped = filter_since(candidates, since).groupBy("event_id")
    events = grouped.agg(expr(f"array({latest_sql}) AS latest"))
    exploded = events.selectExpr("event_id", "inline(latest)").filter(
        "family IS NOT NULL"
    )
    return exploded.select(*EVENT_COLUMNS)


def with_running_counts(candidates: DataFrame) -> DataFrame:
    """Union a candidate stream with one row per event holding its running count, `rows_so_far`."""
    counts = candidates.groupBy(*EVENT_KEY).agg(count("*").alias("rows_so_far"))
    return candidates.unionByName(counts, allowMissingColumns=True)


def get_first_seen_events(micro_batch: DataFrame) -> DataFrame:
    """Return the earliest-loaded row of each new event in a `with_running_counts` micro-batch.

    Keeping the first load lets a stream emit events without waiting for later corrections.
    """
    events = aggregate_by_key(
        micro_batch,
        EVENT_KEY,
        f"max(struct(-unix_micros(loaded_at) AS earliness, {', '.join(_DEDUP_ORDER_COLUMNS)})) AS first",
        "max(rows_so_far) = count(conversion_time) AS is_new",
    )
    return events.filter("is_new").select(*EVENT_KEY, "first.*").select(*EVENT_COLUMNS)


def build_conversion_events(
    trials: DataFrame,
    payments: DataFrame,
    renewals: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Combine trials and purchases into one deduplicated table of typed events."""
    return deduplicate_events(
        get_conversion_candidates(trials, payments, renewals), since
    )


def build_family_events(
    tables: Warehouse,
    family: str,
    renewals: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Build the conversion events of one family, reading only its source table."""
    if family == "trial":
        return deduplicate_events(get_trial_candidates(tables.trials), since)
    purchases = get_purchase_candidates(tables.payments, renewals)
    return deduplicate_events(purchases.filter(col("family") == family), since)


def filter_refund_payments(payments: DataFrame) -> DataFrame:
    """Keep refund payments with a negative amount, regardless of status or source."""
    return payments.filter("amount < 0 AND payment_type IN ('refund', 'order_refund')")


def get_refund_candidates(payments: DataFrame) -> DataFrame:
    """Return valid refunds in the conversion schema with negative values, without deduplicating."""
    refunds = _to_payment_events(filter_refund_payments(payments), "'refund'")
    return refunds.selectExpr("*", "'refund' AS family")
