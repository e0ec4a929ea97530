"""Monitoring plans that compute delivery metrics using only the ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickledger.options import SyncOptions
from clickledger.plans.snapshot import SNAPSHOT_OPTIONS, Tables, open_tables
from clickledger.reports import estimates, failures, runs


def ledger_status_report(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Count attempts in the last 24 hours by status, platform and event type."""
    since = options.run_time - timedelta(hours=24)
    return failures.status_counts(open_tables(spark, tables).ledger, since)


def recent_failures(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 20 most recent failed attempts with their error messages."""
    return failures.recent_failures(open_tables(spark, tables).ledger)


def failure_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count failed attempts by event, platform and family, the grain of the retry limit."""
    return failures.failure_counts(open_tables(spark, tables).ledger)


def run_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionise attempts into runs by inactivity gap and summarise each run."""
    return runs.run_history(open_tables(spark, tables).ledger)


def run_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise the latest run in the ledger, including total failures across both platforms."""
    return runs.latest_run(open_tables(spark, tables).ledger)


def retry_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute success rates by platform and attempt number, for tuning the retry limit."""
    return failures.retry_outcomes(open_tables(spark, tables).ledger)


def failure_reasons(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate failed attempts by platform and error message pattern."""
    return failures.failure_counts_by_pattern(open_tables(spark, tables).ledger)


def outage_periods(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find periods of consecutive days on which most of a platform's attempts failed."""
    return failures.outage_periods(open_tables(spark, tables).ledger)


def approx_reached_users(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct users reported to each platform, per day and over 30 days."""
    return estimates.estimate_reached_users(open_tables(spark, tables).ledger)


def approx_delivery_latency(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the median and tail latency from an event to its first successful delivery."""
    return estimates.estimate_delivery_latency(open_tables(spark, tables).ledger)


def approx_heavy_click_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find click IDs with at least 0.1% of all attempts, such as internal accounts and placeholders."""
    return estimates.estimate_frequent_click_ids(open_tables(spark, tables).ledger)
