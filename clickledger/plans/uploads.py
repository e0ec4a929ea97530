"""Plans that parse stored upload responses and use them to recover interrupted runs."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs.recovery import UploadRecovery
from clickledger.operators import outcomes
from clickledger.operators.replies import decode_replies, explode_reply_errors
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_tables,
    get_output_store,
    create_working_ledger,
)
from clickledger.reports import uploads
from clickledger.sources.folders import scratch_folder
from clickledger.sources.warehouse import Warehouse
from clickledger.vocabulary import GOOGLE, MICROSOFT


def _get_response_errors(warehouse: Warehouse, platform: str) -> DataFrame:
    responses = warehouse.upload_responses.filter(f"platform = '{platform}'")
    return explode_reply_errors(decode_replies(responses))


def google_response_errors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return errors from stored Google responses. A null `idx` marks a request-level error."""
    return _get_response_errors(open_tables(spark, tables), GOOGLE)


def microsoft_response_errors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return errors from stored Microsoft responses. A null `idx` marks a request-level error."""
    return _get_response_errors(open_tables(spark, tables), MICROSOFT)


def attach_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each item's outcome for requests with a response, matching errors by item index."""
    warehouse = open_tables(spark, tables)
    decoded = decode_replies(warehouse.upload_responses)
    return outcomes.attach_outcomes(warehouse.upload_items, decoded).select(
        "batch_id", "idx", "event_id", "event_type", "platform", "success", "message"
    )


def batch_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count accepted, failed and total items for each partially failed Microsoft request."""
    warehouse = open_tables(spark, tables)
    return uploads.partial_failures(warehouse.upload_items, warehouse.upload_responses)


def outcome_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count accepted, failed and unanswered items in stored requests, per family and platform."""
    warehouse = open_tables(spark, tables)
    return uploads.outcome_counts(warehouse.upload_items, warehouse.upload_responses)


def record_upload_outcomes(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Record interrupted runs' answered requests in a working ledger and return the new rows."""
    warehouse = open_tables(spark, tables)
    recovery = UploadRecovery(
        create_working_ledger(spark, warehouse), scratch_folder(spark, "recovery")
    )
    recovery.record(warehouse.upload_items, warehouse.upload_responses, options)
    return recovery.attempts()


def unanswered_uploads(
    spark: SparkSession, tables: Tables, store: str | None = None
) -> DataFrame:
    """Requeue upload items that have neither a response nor a confirmed delivery in the ledger."""
    warehouse = open_tables(spark, tables)
    unanswered = outcomes.get_unanswered_items(
        warehouse.upload_items, warehouse.upload_responses, warehouse.ledger
    )
    return get_output_store(spark, store).publish("resend_queue", unanswered)
