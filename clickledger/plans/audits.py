"""Audit plans that validate the conversions and retractions reported to the ad platforms."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_backlog,
    open_tables,
)
from clickledger.reports import audits
from clickledger.reports.open_items import pending_deliveries
from clickledger.sources.store import materialize


def missed_conversions(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return unsent conversions that left the lookback window without exhausting their retries."""
    backlog = open_backlog(spark, tables, options)
    expired_events = backlog.all_events().filter(
        col("conversion_time") < lit(options.window_start)
    )
    return pending_deliveries(
        replace(backlog, offered=expired_events).assessed_events(), options.failure_cap
    )


def duplicate_sends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return conversions sent to the same platform more than once, with the over-reported value."""
    return audits.find_duplicate_sends(open_tables(spark, tables).ledger)


def retraction_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag delivered retractions whose original conversion is missing, later, a trial or shared."""
    return audits.retraction_audit(open_tables(spark, tables).ledger)


def refund_originals_as_of(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Compare each pending refund's matched original with the latest paid conversion as of the refund."""
    backlog = open_backlog(spark, tables, options)
    retractions = materialize(backlog.retractions(), "retractions")
    return audits.match_prior_purchases(
        retractions, backlog.tables.ledger, options.window_start
    )


def revenue_reconciliation(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Reconcile warehouse and reported conversion counts and values by day and platform."""
    backlog = open_backlog(spark, tables, options)
    events = backlog.all_events()
    users = backlog.users()
    return audits.reconcile_revenue(events, users, backlog.tables.ledger)


def ledger_source_mismatches(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return reported conversions that were later cancelled or corrected in the warehouse.

    Renewals are always included, since an earlier run may have had them enabled.
    """
    backlog = open_backlog(spark, tables, replace(options, renewals=True))
    return audits.find_source_mismatches(backlog.all_events(), backlog.tables.ledger)


def net_reported_value(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the reported, retracted and net value by platform, month and event type."""
    return audits.compute_net_reported_value(open_tables(spark, tables).ledger)


def event_id_collisions(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return conversions blocked because an event from another family was sent with the same ID."""
    backlog = open_backlog(spark, tables, options)
    return audits.find_id_collisions(
        backlog.all_events(), backlog.users(), backlog.tables.ledger
    )
