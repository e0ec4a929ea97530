"""Plans that replay the stored tables through the streaming jobs in several increments.

Each job is stopped after every increment and resumed from its checkpoint for the next.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_tables,
    create_simulated_setup,
)
from clickledger.sources.folders import scratch_folder
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.feeds import increment_number, replay
from clickledger.streaming.monitors import (
    LatestSentConversions,
    RetryCapAlerts,
    StatusCounts,
)
from clickledger.streaming.outcomes import UploadOutcomes
from clickledger.streaming.sync import IncrementalSync


def _split_into_increments(
    warehouse: Warehouse, options: SyncOptions, **arrival_columns: str
) -> dict[str, tuple[DataFrame, Column]]:
    """Split the named tables into three increments: before the lookback window, and each half of it."""
    window_start = options.window_start
    boundaries = [window_start, window_start + (options.run_time - window_start) / 2]
    return {
        table: (warehouse.table(table), increment_number(arrival_column, boundaries))
        for table, arrival_column in arrival_columns.items()
    }


def incremental_sync(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Deliver conversions as trials and payments arrive, then refunds; return the attempts."""
    setup = create_simulated_setup(spark, tables)
    job = IncrementalSync(setup, options)
    replay(
        job,
        _split_into_increments(
            setup.tables, options, trials="loaded_at", payments="loaded_at"
        ),
    )
    run = job.finish()
    run.raise_errors()
    return run.attempts()


def stream_status_counts(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Aggregate the ledger stream into daily attempt counts by status, platform and event type."""
    job = StatusCounts(scratch_folder(spark, "status-counts"))
    replay(
        job,
        _split_into_increments(open_tables(spark, tables), options, ledger="sent_at"),
    )
    return job.read()


def stream_retry_cap_alerts(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Emit one alert per delivery as soon as its failure count reaches the cap."""
    job = RetryCapAlerts(scratch_folder(spark, "alerts"), options.failure_cap)
    replay(
        job,
        _split_into_increments(open_tables(spark, tables), options, ledger="sent_at"),
    )
    return job.read()


def stream_latest_originals(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Track the latest sent conversion per user and platform from the ledger stream."""
    job = LatestSentConversions(scratch_folder(spark, "originals"))
    replay(
        job,
        _split_into_increments(open_tables(spark, tables), options, ledger="sent_at"),
    )
    return job.read().select(
        "user_id",
        "platform",
        "event_id",
        "conversion_time",
        "click_id",
        "conversion_action",
        "sent_at",
    )


def stream_upload_outcomes(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Join the item and response streams, writing each item's ledger status once both arrive."""
    job = UploadOutcomes(scratch_folder(spark, "outcomes"))
    warehouse = open_tables(spark, tables)
    arrival_columns = {
        "upload_items": "requested_at",
        "upload_responses": "received_at",
    }
    replay(job, _split_into_increments(warehouse, options, **arrival_columns))
    return job.read()
