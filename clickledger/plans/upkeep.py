"""Maintenance plans for the input tables and the ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickledger.jobs.archive import archive_resolved_failures
from clickledger.jobs.digest import delivery_state_table
from clickledger.jobs.validation import validate_sources
from clickledger.operators.history import to_delivery_states
from clickledger.operators.payloads import ITEM_COLUMNS
from clickledger.operators.totals import aggregate_totals
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_tables,
    get_output_store,
    create_working_ledger,
)
from clickledger.reports import failures
from clickledger.sources.folders import scratch_folder
from clickledger.sources.ledger import Ledger, repartition_by_day
from clickledger.sources.schemas import REQUIRED_LEDGER_COLUMNS
from clickledger.sources.store import materialize
from clickledger.streaming.feeds import increment_number
from clickledger.vocabulary import CONVERSION_TYPES


def source_validation(
    spark: SparkSession, tables: Tables, store: str | None = None
) -> DataFrame:
    """Validate the four input schemas, quarantine invalid rows, and count duplicates and conflicts."""
    return validate_sources(open_tables(spark, tables), get_output_store(spark, store))


def ledger_load(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Load the attempt history into a new day-partitioned ledger and return its row counts.

    Simulates a scheduled loader with three batches: the attempts before the lookback window,
    an empty batch, and the remaining attempts.
    """
    history = open_tables(spark, tables).ledger
    ledger = Ledger(scratch_folder(spark, "ledger"))
    is_recent = increment_number("sent_at", [options.window_start]) == 1
    batches = {
        "earlier": history.filter(~is_recent),
        "idle": history.limit(0),
        "recent": history.filter(is_recent),
    }
    for name, batch in batches.items():
        ledger.create()
        ledger.append(repartition_by_day(batch), f"load.{name}", verbatim=True)
    group_keys = ["sent_date", "event_type", "platform", "status"]
    return aggregate_totals(ledger.read(), group_keys, attempts="count(*)")


def ledger_append_defaults(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Append two batches with partial schemas and return the stored rows with defaults applied.

    The first batch has only the required columns of earlier attempts. The second, an hour later,
    has the items of errored or rejected requests with their untruncated response text.
    """
    warehouse = open_tables(spark, tables)
    ledger = Ledger(scratch_folder(spark, "ledger"))
    ledger.append(
        warehouse.ledger.select(*REQUIRED_LEDGER_COLUMNS), "bare", at=options.run_time
    )

    error_responses = warehouse.upload_responses.filter(
        "exception_text IS NOT NULL OR http_status > 200"
    )
    failed_items = warehouse.upload_items.join(
        error_responses.drop("platform"), "batch_id"
    ).selectExpr(
        *ITEM_COLUMNS,
        "'failed' AS status",
        "body AS api_response",
        "exception_text AS error_message",
    )
    ledger.append(failed_items, "refused", at=options.run_time + timedelta(hours=1))
    return ledger.read().drop("sent_date")


def ledger_compaction(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load a ledger one event type at a time, compact it, and count rows and files per day.

    The last append is replayed after compaction to simulate a loader restart, and is a no-op.
    """
    history = open_tables(spark, tables).ledger
    ledger = Ledger(scratch_folder(spark, "ledger"))
    batch_filters = {name: col("event_type") == name for name in CONVERSION_TYPES}
    batch_filters["others"] = ~col("event_type").isin(*CONVERSION_TYPES)

    def load_batch(name: str) -> None:
        ledger.append(
            repartition_by_day(history.filter(batch_filters[name])), name, verbatim=True
        )

    for name in batch_filters:
        load_batch(name)
    files_before = materialize(
        ledger.layout().selectExpr("sent_date", "files AS before"), "layout"
    )
    ledger.compact()
    load_batch("others")

    files_after = ledger.layout().selectExpr("sent_date", "files AS after")
    file_counts = files_before.unionByName(files_after, allowMissingColumns=True)
    return aggregate_totals(
        ledger.read().unionByName(file_counts, allowMissingColumns=True),
        ["sent_date"],
        attempts="count(status)",
        failures="count_if(status = 'failed')",
        events="count(DISTINCT event_id)",
        files_before="max(before)",
        files_after="max(after)",
    )


def delivery_state_merge(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Build the delivery state table, then upsert two daily increments into it.

    The last increment is submitted twice to simulate a job retry, and is applied only once.
    """
    ledger = open_tables(spark, tables).ledger
    state_table = delivery_state_table(scratch_folder(spark, "states"))
    increment_col = increment_number(
        "sent_at", [options.run_time - timedelta(days=n) for n in (2, 1)]
    )
    for increment in (0, 1, 2, 2):
        state_table.upsert(
            f"increment{increment}",
            to_delivery_states(ledger.filter(increment_col == increment)),
        )
    return state_table.read()


def ledger_archive(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Archive old failures of events that were eventually sent, and count rows in both stores."""
    live = create_working_ledger(spark, open_tables(spark, tables))
    archive = Ledger(scratch_folder(spark, "archive"))
    archive_resolved_failures(live, archive, before=options.window_start)
    all_attempts = (
        live.read()
        .withColumn("store", lit("live"))
        .union(archive.read().withColumn("store", lit("archive")))
    )
    return aggregate_totals(
        all_attempts, ["store", "platform", "status"], attempts="count(*)"
    )


def exhausted_deliveries(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Publish deliveries that exhausted their retries as dead letters, with their last error."""
    exhausted = failures.exhausted_deliveries(
        open_tables(spark, tables).ledger, options.failure_cap
    )
    return get_output_store(spark, store).publish("dead_letters", exhausted)


def outage_requeue(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Requeue deliveries that reached the failure cap only because of an outage."""
    retryable = failures.deliveries_exhausted_by_outages(
        open_tables(spark, tables).ledger, options
    )
    return get_output_store(spark, store).publish("retry_queue", retryable)
