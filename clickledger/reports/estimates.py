"""Approximate metrics from mergeable sketches, used where exact results need a large shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
)

from clickledger.functions.utc import utc_day_number
from clickledger.operators.history import IS_SUCCESS, possible_originals
from clickledger.operators.totals import aggregate_totals

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Per-task frequent-items sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 512


def estimate_reached_users(ledger: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day distinct users reported to each platform.

    A single ledger scan builds one HyperLogLog sketch per day, and the rolling count merges
    those sketches. IDs are hashed first because the sketch ignores empty strings.
    """
    daily_sketches = aggregate_totals(
        possible_originals(ledger),
        ["platform", utc_day_number("conversion_time").alias("day")],
        sketch=f"hll_sketch_agg(xxhash64(user_id), {HLL_PRECISION})",
    )
    last_30_days = Window.partitionBy("platform").orderBy("day").rangeBetween(-29, 0)
    return daily_sketches.select(
        "platform",
        date_from_unix_date("day").alias("conversion_date"),
        hll_sketch_estimate("sketch").alias("users_1d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(last_30_days)).alias(
            "users_30d"
        ),
    )


def estimate_delivery_latency(ledger: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 latency in seconds from an event to its first successful delivery."""
    deliveries = aggregate_totals(
        ledger.filter(f"{IS_SUCCESS} AND sent_at IS NOT NULL"),
        ["event_id", "event_type", "platform"],
        seconds="min(unix_micros(sent_at) - unix_micros(conversion_time)) / 1e6",
    )
    latency_stats = aggregate_totals(
        deliveries,
        ["platform", "event_type"],
        deliveries="count(*)",
        quantiles=f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return latency_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )


def estimate_frequent_click_ids(
    ledger: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """Estimate attempt counts for click IDs with at least 1 / `threshold_divisor` of all attempts.

    Each task builds a fixed-size frequent-items sketch and only the sketches are merged, so the
    long tail of rare IDs is never shuffled. The sketch never undercounts, and at this size it
    overcounts by less than a third of the threshold. Every heavy hitter is therefore returned,
    possibly with a few false positives just below the threshold.
    """
    clicks = ledger.filter("click_id != ''")
    max_items_tracked = 10 * threshold_divisor
    partial_sketches = aggregate_totals(
        clicks.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS),
        ["platform", "merge_group"],
        sketch=f"approx_top_k_accumulate(click_id, {max_items_tracked})",
    )
    merged = aggregate_totals(
        partial_sketches,
        ["platform"],
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    candidates = merged.selectExpr(
        "platform",
        f"inline(approx_top_k_estimate(sketch, {2 * threshold_divisor})) AS (click_id, attempts)",
    )
    return candidates.filter(
        col("attempts") * threshold_divisor >= clicks.select(count("*")).scalar()
    )
