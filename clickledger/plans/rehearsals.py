"""End-to-end sync simulations using a scratch ledger and a fake sender.

They follow the same code path as a live run, including persisted requests, responses and ledger
appends, and show how a run, a restart or an outage would affect the ledger.
"""

from dataclasses import replace
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivery.stand_in import FakeSender
from clickledger.jobs.requeue import run_requeued
from clickledger.jobs.run import CONVERSIONS, REFUNDS, Step, SyncRun, SyncSetup
from clickledger.jobs.sync import catch_up, run_sync, settle
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_tables,
    create_simulated_setup,
)
from clickledger.reports.runs import STATUSES
from clickledger.sources.folders import scratch_folder
from clickledger.vocabulary import FAMILIES, MICROSOFT

# Options for a backfill run; each value overrides its default.
BACKFILL = replace(
    SNAPSHOT_OPTIONS,
    lookback_days=90,
    renewals=True,
    max_retries=5,
    currency_code="EUR",
    enhanced_conversions=False,
)


def _run_sync_or_raise(setup: SyncSetup, options: SyncOptions, **how: Any) -> SyncRun:
    """Run the sync, then raise if any stage failed so that the plan cannot return partial results."""
    run = run_sync(setup, options, **how)
    run.raise_errors()
    return run


def full_sync(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Run the daily sync of new conversions and refund retractions, and summarise it per platform."""
    return _run_sync_or_raise(create_simulated_setup(spark, tables), options).summary()


def sync_family_report(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Run the daily sync and count pending, blocked, accepted and failed items by family and platform."""
    return (
        _run_sync_or_raise(create_simulated_setup(spark, tables), options)
        .report()
        .drop("error")
    )


def sync_sound_families(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Run the daily sync, skipping families with source table errors, and return the attempts."""
    run = run_sync(create_simulated_setup(spark, tables), options)
    if not set(run.errors) <= set(FAMILIES):
        run.raise_errors()
    return run.attempts()


def requeued_sync(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Retry requeued items and return the attempts.

    Covers items that exhausted their retries in an outage or got no response in an interrupted run.
    """
    return run_requeued(create_simulated_setup(spark, tables), options).attempts()


def sync_conversions(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Deliver pending trials and purchases in batches and return the logged attempts."""
    return _run_sync_or_raise(
        create_simulated_setup(spark, tables), options, stages=[CONVERSIONS]
    ).attempts()


def sync_refunds(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Deliver each pending retraction to its original conversion's platform and return the attempts."""
    return _run_sync_or_raise(
        create_simulated_setup(spark, tables), options, stages=[REFUNDS]
    ).attempts()


def first_sync(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Run the initial sync with no existing ledger and return the ledger it creates."""
    return _run_sync_or_raise(
        create_simulated_setup(spark, tables, with_ledger=False), options
    ).setup.ledger.read()


def backfill_sync(
    spark: SparkSession, tables: Tables, options: SyncOptions = BACKFILL
) -> DataFrame:
    """Backfill 90 days of conversions with renewals, a higher retry limit and no PII."""
    return sync_conversions(spark, tables, options)


def digested_sync(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Run the daily sync using compact digest tables instead of the full ledger, and return the attempts.

    This first run builds the tables. Later runs incrementally merge in newly appended ledger rows.
    """
    setup = replace(
        create_simulated_setup(spark, tables), digest=scratch_folder(spark, "digest")
    )
    return _run_sync_or_raise(setup, options).attempts()


def sync_restart(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Simulate a daily sync that is interrupted twice and resumes from persisted state only.

    The run stops after the conversion responses are persisted but before they are logged, stops
    again before the refunds, and is rerun once after completing. Returns the attempts from all
    four invocations, which match those of a single uninterrupted run.
    """
    setup = create_simulated_setup(spark, tables)
    for stop_after in [(CONVERSIONS, Step.SENT), (CONVERSIONS, Step.LOGGED), None]:
        _run_sync_or_raise(setup, options, stop_after=stop_after)
    return _run_sync_or_raise(setup, options).attempts()


def sync_platform_outage(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Simulate a daily sync in which every Microsoft request times out, and return the attempts."""
    setup = replace(
        create_simulated_setup(spark, tables), sender=FakeSender(down=(MICROSOFT,))
    )
    return _run_sync_or_raise(setup, options).attempts()


def dry_run(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Count the items the next run would deliver, without sending or writing anything."""
    setup = create_simulated_setup(spark, tables)
    return run_sync(setup, replace(options, dry_run=True)).summary()


def dry_run_without_ledger(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Summarise a dry run with no ledger, where all attributable events but no refunds are pending."""
    setup = create_simulated_setup(spark, tables, with_ledger=False)
    return run_sync(setup, replace(options, dry_run=True)).summary()


def dry_run_preview(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return a dry-run preview of the first three pending conversions per family and platform."""
    setup = create_simulated_setup(spark, tables)
    return run_sync(setup, replace(options, dry_run=True)).preview()


def daily_sync_series(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    days: int = 3,
) -> DataFrame:
    """Backfill the most recent missed daily runs sequentially and return all their attempts.

    The first run starts from the ledger as of `days` days before the run time.
    """
    warehouse = open_tables(spark, tables)
    ledger = warehouse.ledger
    cutoff_time = options.run_time - timedelta(days=days)
    initial_ledger = ledger.filter(
        ledger.sent_at.isNull() | (ledger.sent_at < cutoff_time)
    )
    run_times = [cutoff_time + timedelta(days=day) for day in range(1, days + 1)]
    runs = catch_up(
        create_simulated_setup(spark, warehouse.replace(ledger=initial_ledger)),
        options,
        run_times,
    )
    return reduce(DataFrame.union, [run.attempts() for run in runs])


def sync_until_settled(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Repeat the sync until no items are left to attempt, and summarise each run per platform."""
    summaries = [
        run.summary().selectExpr(f"{run_number} AS run_no", "platform", *STATUSES)
        for run_number, run in enumerate(
            settle(create_simulated_setup(spark, tables), options), start=1
        )
    ]
    return reduce(DataFrame.union, summaries)
