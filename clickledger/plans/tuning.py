"""Reports for tuning sync options and finding data quality issues in the inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import identity
from clickledger.operators.clicks import merge_user_records
from clickledger.operators.eligibility import add_delivery_state, get_due_conversions
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    FIRST_FULL_DAY,
    SNAPSHOT_OPTIONS,
    Tables,
    open_backlog,
    open_tables,
)
from clickledger.reports import coverage, open_items


def delivery_funnel(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Count conversions in the lookback window per platform: no click ID, sent, exhausted or pending."""
    events_with_state = open_backlog(spark, tables, options).assessed_events()
    return open_items.delivery_funnel(events_with_state, options.failure_cap)


def daily_backlog(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    first_date: date = FIRST_FULL_DAY,
) -> DataFrame:
    """Count pending deliveries per platform as of midnight each day."""
    backlog = open_backlog(spark, tables, options)
    return open_items.daily_backlog(
        backlog.all_events(),
        backlog.users(),
        backlog.tables.ledger,
        options,
        first_date,
    )


def option_sweep(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Compare the next run's deliveries across lookback windows, failure caps and renewal settings."""
    backlog = open_backlog(spark, tables, options)
    trials = backlog.tables.trials
    payments = backlog.tables.payments
    return open_items.option_sweep(
        trials, payments, backlog.users(), backlog.past().states(), options.run_time
    )


def late_arrivals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report ingestion delays for trials and payments, to size the lookback window for late data."""
    warehouse = open_tables(spark, tables)
    return coverage.count_late_arrivals(warehouse.trials, warehouse.payments)


def click_id_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report click ID coverage by platform and source, including IDs shadowed by an empty string."""
    warehouse = open_tables(spark, tables)
    return coverage.compute_click_id_coverage(
        merge_user_records(warehouse.user_profiles, warehouse.attribution)
    )


def identifier_coverage(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Count due conversions that have a hashed email or an address and so are likely to match."""
    backlog = open_backlog(spark, tables, options)
    users = coverage.with_identifier_flags(
        backlog.users(personal=True), options.dotless_domains
    )
    events_with_state = add_delivery_state(
        backlog.recent_events(), users, backlog.past().states()
    )
    return coverage.identifier_coverage(get_due_conversions(events_with_state, options))


def shared_click_ids(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Find resolved click IDs shared by multiple users, with their attributed conversion totals."""
    backlog = open_backlog(spark, tables, options)
    return coverage.find_shared_click_ids(backlog.all_events(), backlog.users())


def identity_clusters(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Cluster accounts transitively linked by hashed emails or click IDs to find repeat sign-ups."""
    warehouse = open_tables(spark, tables)
    return identity.identity_clusters(
        warehouse.user_profiles, warehouse.attribution, options.dotless_domains
    )
