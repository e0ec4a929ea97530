"""Ledger monitoring reports on failures, outages and deliveries that exhausted their retries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    date_sub,
    desc_nulls_last,
    lit,
    regexp_replace,
    struct,
    substring_index,
)

from clickledger.functions.families import event_family
from clickledger.functions.utc import utc_date
from clickledger.operators.history import (
    DELIVERY_KEY,
    IS_SUCCESS,
    get_confirmed_deliveries,
)
from clickledger.operators.joins import salted_join
from clickledger.operators.keyed import aggregate_by_key
from clickledger.operators.totals import aggregate_totals
from clickledger.options import SyncOptions

_ATTEMPT_KEY = ["event_id", "event_type", "platform"]

# An attempt with a null `sent_at` is treated as the earliest of its delivery.
_MIN_TIME_SENTINEL = -(2**63) + 1

# Attempt numbers are generated in blocks of this size so no task builds an unbounded sequence.
_BLOCK_SIZE = 65_536


def failed_attempts(ledger: DataFrame) -> DataFrame:
    """Return failed attempts with an added `family` column."""
    return ledger.filter("status = 'failed'").select("*", event_family())


def status_counts(ledger: DataFrame, since: datetime) -> DataFrame:
    """Count attempts at or after `since`, grouped and sorted by status, platform and event type."""
    recent = ledger.filter(col("sent_at") >= lit(since))
    if "sent_date" in ledger.columns:
        recent = recent.filter(col("sent_date") >= lit(since.astimezone(UTC).date()))
    group_keys = ["status", "platform", "event_type"]
    return aggregate_totals(recent, group_keys, attempts="count(*)").orderBy(group_keys)


def recent_failures(ledger: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent failed attempts with their error messages, newest first."""
    tiebreakers = map(
        asc_nulls_last, ["event_id", "platform", "event_type", "error_message"]
    )
    return (
        failed_attempts(ledger)
        .select("event_id", "event_type", "platform", "error_message", "sent_at")
        .orderBy(desc_nulls_last("sent_at"), *tiebreakers)
        .limit(limit)
    )


def failure_counts(ledger: DataFrame) -> DataFrame:
    """Count failed attempts for each delivery with at least one failure."""
    return aggregate_totals(failed_attempts(ledger), DELIVERY_KEY, failures="count(*)")


def failure_counts_by_pattern(ledger: DataFrame) -> DataFrame:
    """Count failed attempts by error pattern: the message's first line, with numbers masked."""
    first_line = substring_index(coalesce("error_message", lit("")), "\n", 1)
    return aggregate_totals(
        failed_attempts(ledger),
        ["platform", regexp_replace(first_line, "[0-9]+", "#").alias("reason")],
        failures="count(*)",
        events="count(DISTINCT event_id)",
        first_seen="min(sent_at)",
        last_seen="max(sent_at)",
    )


def outage_days(ledger: DataFrame) -> DataFrame:
    """Return the days on which more than half of a platform's attempts failed."""
    daily_counts = aggregate_totals(
        ledger.filter("sent_at IS NOT NULL").withColumn("day", utc_date("sent_at")),
        ["platform", "day"],
        attempts="count(*)",
        failures="count_if(status = 'failed')",
    )
    return daily_counts.filter("2 * failures > attempts")


def outage_periods(ledger: DataFrame) -> DataFrame:
    """Group each platform's consecutive `outage_days` into periods."""
    row_number = F.row_number().over(Window.partitionBy("platform").orderBy("day"))
    periods = aggregate_totals(
        outage_days(ledger).withColumn("period", date_sub("day", row_number)),
        ["platform", "period"],
        first_day="min(day)",
        last_day="max(day)",
        attempts="sum(attempts)",
        failures="sum(failures)",
    )
    return periods.drop("period")


def _exhausted_deliveries(
    failed: DataFrame, ledger: DataFrame, failure_cap: int, *aggregates: str
) -> DataFrame:
    """Aggregate failures for deliveries that reached the failure cap and never succeeded."""
    deliveries = aggregate_by_key(
        failed, DELIVERY_KEY, "count(*) AS failures", *aggregates
    )
    at_cap = deliveries.filter(f"failures >= {failure_cap}")
    return at_cap.join(
        get_confirmed_deliveries(ledger), ["event_id", "platform"], "left_anti"
    )


def exhausted_deliveries(ledger: DataFrame, failure_cap: int) -> DataFrame:
    """Return deliveries that reached the failure cap and never succeeded, with their last error."""
    exhausted = _exhausted_deliveries(
        failed_attempts(ledger),
        ledger,
        failure_cap,
        "min(sent_at) AS first_failed_at",
        "max(struct(sent_at, error_message)) AS last",
    )
    return exhausted.selectExpr(
        *DELIVERY_KEY,
        "failures",
        "first_failed_at",
        "last.sent_at AS last_failed_at",
        "last.error_message AS last_error",
    )


def excused_failures(ledger: DataFrame) -> DataFrame:
    """Return `failed_attempts` with `excused` set to true on outage days and null otherwise.

    The outages are broadcast because there is at most one per platform and calendar day.
    """
    outages = outage_days(ledger).selectExpr("platform", "day", "true AS excused")
    failed = failed_attempts(ledger).withColumn("day", utc_date("sent_at"))
    return failed.join(broadcast(outages), ["platform", "day"], "left")


def deliveries_exhausted_by_outages(
    ledger: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return exhausted deliveries that would be below the cap without their outage-day failures.

    `inside_lookback` indicates whether the event is still within a regular run's lookback window.
    """
    exhausted = _exhausted_deliveries(
        excused_failures(ledger),
        ledger,
        options.failure_cap,
        "count(excused) AS excused_failures",
        "max(conversion_time) AS conversion_time",
    )
    return exhausted.filter(
        f"failures - excused_failures < {options.failure_cap}"
    ).select(
        *DELIVERY_KEY,
        "failures",
        "excused_failures",
        (col("conversion_time") >= lit(options.window_start)).alias("inside_lookback"),
    )


def _attempts_until_success(ledger: DataFrame) -> DataFrame:
    """Return each delivery's `tries` up to and including its first success, and a `succeeded` flag.

    Avoids sorting attempts. One aggregation handles nearly every delivery, and only the few that
    failed after a success are joined back to their failures to subtract the later ones.
    """
    # An explicit non-null filter on the key lets both uses of `deliveries` share one shuffle.
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in _ATTEMPT_KEY)
    completed = ledger.filter(has_key).filter(f"status = 'failed' OR {IS_SUCCESS}")
    attempts = completed.selectExpr(
        *_ATTEMPT_KEY,
        "status = 'failed' AS failed",
        f"coalesce(unix_micros(sent_at), {_MIN_TIME_SENTINEL}L) AS moment",
    )
    deliveries = aggregate_by_key(
        attempts,
        _ATTEMPT_KEY,
        "count_if(failed) + if(bool_and(failed), 0, 1) AS tries",
        "min(if(failed, NULL, moment)) AS first_success",
        "max(if(failed, moment, NULL)) AS last_failure",
    )
    no_late_failures = deliveries.filter(
        "(last_failure > first_success) IS NOT TRUE"
    ).selectExpr("platform", "tries", "first_success IS NOT NULL AS succeeded")
    failed_after_success = deliveries.filter("last_failure > first_success")
    matched_failures = salted_join(
        attempts.filter("failed"), failed_after_success, _ATTEMPT_KEY
    )
    # Grouping by the raw key columns would reuse the join's partitioning and prevent skew splitting.
    corrected = aggregate_totals(
        matched_failures.filter("moment > first_success"),
        ["platform", struct(*_ATTEMPT_KEY)],
        tries="max(tries) - count(*)",
    )
    return no_late_failures.union(corrected.selectExpr("platform", "tries", "true"))


def retry_outcomes(ledger: DataFrame) -> DataFrame:
    """Compute attempts, successes and success rate per platform and attempt number."""
    attempt_histogram = aggregate_totals(
        _attempts_until_success(ledger),
        ["platform", "tries"],
        deliveries="count(*)",
        succeeded="count_if(succeeded)",
    )
    numbered_attempts = (
        attempt_histogram.selectExpr(
            "*", f"explode(sequence(1L, tries, {_BLOCK_SIZE})) AS start"
        )
        .repartition("start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(tries, start + {_BLOCK_SIZE - 1}))) AS number",
        )
    )
    return aggregate_totals(
        numbered_attempts,
        ["platform", "start", "number"],
        attempts="sum(deliveries)",
        successes="sum(if(number = tries, succeeded, 0))",
    ).selectExpr(
        "platform",
        "int(number) AS attempt_no",
        "attempts",
        "successes",
        "successes / attempts AS success_rate",
    )
