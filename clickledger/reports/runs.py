"""Run previews, summaries and history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    lit,
    row_number,
    unix_micros,
    unix_seconds,
    when,
)

from clickledger.functions.families import event_family
from clickledger.operators.clicks import explode_by_platform
from clickledger.operators.totals import aggregate_totals, aggregate_dense_totals
from clickledger.vocabulary import FAMILIES, GOOGLE, MICROSOFT, PLATFORMS, REFUND

STATUSES = ("sent", "retracted", "failed")

_STATUS_COUNTS = {
    f"{platform}_{status}": f"count_if(platform = '{platform}' AND status = '{status}')"
    for platform in PLATFORMS
    for status in STATUSES
}


def _counts_per_platform(wide_counts: DataFrame) -> DataFrame:
    return explode_by_platform(
        wide_counts, **{status: f"{{platform}}_{status}" for status in STATUSES}
    )


def due_counts(items: DataFrame) -> DataFrame:
    """Count due events and their items per platform for every family."""
    event_counts = aggregate_totals(
        items,
        ["event_id", event_family()],
        google=f"count_if(platform = '{GOOGLE}')",
        microsoft=f"count_if(platform = '{MICROSOFT}')",
    )
    return aggregate_dense_totals(
        event_counts,
        {"family": (*FAMILIES, REFUND)},
        events="count(event_id)",
        google_items="zeroifnull(sum(google))",
        microsoft_items="zeroifnull(sum(microsoft))",
    )


def due_preview(conversions: DataFrame, rows_per_group: int = 3) -> DataFrame:
    """Return the earliest due conversions for each family and platform.

    Spark applies the rank limit in each task before the shuffle, so the window partitions stay
    small despite the low-cardinality key.
    """
    window = Window.partitionBy("family", "platform").orderBy(
        "conversion_time", "event_id"
    )
    return (
        conversions.withColumn("preview_rank", row_number().over(window))
        .filter(col("preview_rank") <= rows_per_group)
        .select(
            "family",
            "platform",
            "preview_rank",
            "event_id",
            "click_id",
            "conversion_value",
        )
    )


def family_report(
    due_by_stage: Sequence[DataFrame], attempts: DataFrame, errors: Mapping[str, str]
) -> DataFrame:
    """Count a run's item outcomes for every family and platform, including those with no items.

    Items that appear in several stages of `due_by_stage` are counted once. The `error` column
    distinguishes a family that failed from one that had nothing due.
    """
    key_columns = ["event_id", "event_type", "platform"]
    combined = attempts.selectExpr(*key_columns, "status", "false AS held_back")
    for items in due_by_stage:
        combined = combined.unionByName(
            items.select(*key_columns, "held_back"), allowMissingColumns=True
        )
    outcomes = aggregate_totals(
        combined, key_columns, status="max(status)", held_back="bool_and(held_back)"
    )
    counts = aggregate_dense_totals(
        outcomes.select("*", event_family()),
        {"family": (*FAMILIES, REFUND), "platform": PLATFORMS},
        due="count(event_id)",
        held_back="count_if(held_back)",
        accepted="count_if(status != 'failed')",
        failed="count_if(status = 'failed')",
    )
    error = lit(None).cast("string")
    for family, message in errors.items():
        error = when(col("family") == family, message).otherwise(error)
    return counts.withColumn("error", error)


def run_summary(attempts: DataFrame) -> DataFrame:
    """Count a run's attempts by status for every platform, including those with no attempts."""
    total_failed = " + ".join(f"{platform}_failed" for platform in PLATFORMS)
    return _counts_per_platform(
        aggregate_totals(attempts, [], **_STATUS_COUNTS)
    ).selectExpr("platform", *STATUSES, f"{total_failed} AS total_failed")


def run_history(ledger: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize attempts into runs, split at gaps over `gap_minutes`, and summarize each run.

    Attempts are pre-aggregated into time slots of `gap_minutes`, so no slot can span two runs.
    Only the slots are sorted, and their number is bounded by the time range, not the row count.
    """
    gap_seconds = gap_minutes * 60
    slots = aggregate_totals(
        ledger.filter("sent_at IS NOT NULL"),
        [floor(unix_seconds("sent_at") / gap_seconds).alias("slot")],
        first_at="min(sent_at)",
        last_at="max(sent_at)",
        **_STATUS_COUNTS,
    )
    window = Window.partitionBy("platform").orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    sessionized = (
        _counts_per_platform(slots)
        .withColumn("starts_run", idle_micros > gap_seconds * 1_000_000)
        .withColumn("run", count_if("starts_run").over(window))
    )
    runs = aggregate_totals(
        sessionized,
        ["platform", "run"],
        run_start="min(first_at)",
        run_end="max(last_at)",
        **{status: f"sum({status})" for status in STATUSES},
    )
    return runs.select("run_start", "platform", "run_end", *STATUSES)


def latest_run(ledger: DataFrame) -> DataFrame:
    """Return the `run_summary` of the most recent run in `run_history`."""
    latest_start = run_history(ledger).select(F.max("run_start")).scalar()
    return run_summary(ledger.filter(col("sent_at") >= latest_start))
