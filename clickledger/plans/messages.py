"""Plans that build outbound data: hashed identifiers, payloads, batches and request bodies."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivery.outbox import Outbox
from clickledger.functions.hashing import hashed_email
from clickledger.operators import batching, payloads
from clickledger.operators.identifiers import ADDRESS_COLUMNS, build_identifier_rows
from clickledger.operators.keyed import get_max_row_per_key
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_backlog,
    open_tables,
    get_output_folder,
    get_output_store,
)
from clickledger.reports import uploads
from clickledger.sources.store import materialize
from clickledger.vocabulary import GOOGLE, MICROSOFT


def hash_user_emails(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Normalise and hash the email address in each profile row, as both platforms require."""
    email_hash = hashed_email("email", options.dotless_domains).alias("hashed_email")
    return open_tables(spark, tables).user_profiles.select("user_id", email_hash)


def user_identifiers(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Build each user's first-party identifiers: hashed email, and hashed names with an address."""
    profiles = open_tables(spark, tables).user_profiles.filter("user_id IS NOT NULL")
    return build_identifier_rows(
        get_max_row_per_key(profiles, ["user_id"], profiles.columns[1:]), options
    )


def resolve_action_resources(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Resolve the next run's Google conversion actions and count items blocked by unknown ones."""
    backlog = open_backlog(spark, tables, options)
    return uploads.needed_actions(backlog.items(), backlog.tables.action_catalog)


def _get_google_items(items: DataFrame, action_catalog: DataFrame) -> DataFrame:
    resolved_items = payloads.with_action_resources(items, action_catalog)
    return resolved_items.filter(f"platform = '{GOOGLE}' AND NOT held_back")


def _get_microsoft_items(items: DataFrame) -> DataFrame:
    return items.filter(f"platform = '{MICROSOFT}'")


def _export_and_read_json(
    messages: DataFrame, name: str, store: str | None
) -> DataFrame:
    """Write a struct column of messages as JSON Lines and read it back."""
    message_fields = messages.toDF("message").select("message.*")
    return get_output_store(messages.sparkSession, store).publish(
        name, message_fields, file_format="json"
    )


def google_conversion_payloads(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Export pending Google click conversions as JSON and return the flattened payloads."""
    backlog = open_backlog(spark, tables, options)
    items = _get_google_items(
        backlog.hashed_conversion_items(), backlog.tables.action_catalog
    )
    messages = items.select(payloads.build_google_conversion(options))
    return _export_and_read_json(messages, "google_conversions", store).selectExpr(
        "order_id",
        "conversion_action",
        "gclid",
        "conversion_date_time",
        "conversion_value",
        "currency_code",
        "consent.*",
        "coalesce(array_size(user_identifiers), 0) AS identifier_count",
        "try_element_at(user_identifiers, 1).hashed_email AS hashed_email",
        *(
            f"try_element_at(user_identifiers, -1).address_info.{c} AS {c}"
            for c in ADDRESS_COLUMNS
        ),
    )


def google_retraction_payloads(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Export Google adjustments for pending refunds as JSON and return them keyed by refund ID."""
    backlog = open_backlog(spark, tables, options)
    items = payloads.to_retraction_items(backlog.retractions())
    messages = _get_google_items(items, backlog.tables.action_catalog).select(
        "event_id", payloads.build_google_retraction().alias("message")
    )
    refund_messages = materialize(messages, "retractions")
    _export_and_read_json(
        refund_messages.select("message"), "google_retractions", store
    )
    return refund_messages.selectExpr("event_id AS refund_id", "message.*")


_MICROSOFT_FIELDS = (
    "eventId AS event_id",
    "eventName AS event_name",
    "eventType AS event_type",
    "eventTime AS event_time",
    "adStorageConsent AS ad_storage_consent",
    "userData.*",
    "customData.value",
    "customData.currency",
)


def microsoft_conversion_payloads(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Export pending Microsoft conversion events as JSON and return the flattened payloads."""
    items = open_backlog(spark, tables, options).hashed_conversion_items()
    messages = _get_microsoft_items(items).select(
        payloads.build_microsoft_conversion(options)
    )
    return _export_and_read_json(messages, "microsoft_conversions", store).selectExpr(
        *_MICROSOFT_FIELDS
    )


def microsoft_retraction_payloads(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Export zero-value Microsoft events for pending refunds as JSON and return them flattened."""
    items = payloads.to_retraction_items(
        open_backlog(spark, tables, options).retractions()
    )
    messages = _get_microsoft_items(items).select(
        payloads.build_microsoft_retraction(options)
    )
    return _export_and_read_json(messages, "microsoft_retractions", store).selectExpr(
        *_MICROSOFT_FIELDS, "customData.transactionId AS transaction_id"
    )


def assign_batches(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Assign each pending conversion and retraction a batch ID and an index within that batch."""
    output_columns = ["event_id", "event_type", "platform", "kind"]
    store = get_output_store(spark)
    items = (
        open_backlog(spark, tables, options)
        .items()
        .select(*output_columns, "conversion_time")
    )
    stored_items = store.publish(
        "items", items, metrics=batching.count_by_platform_kind()
    )
    return batching.assign_batches(stored_items, store.notes("items")).select(
        *output_columns, "batch_id", "idx"
    )


def request_batches(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Write request bodies for all pending items to an outbox and return their item counts."""
    backlog = open_backlog(spark, tables, options)
    outbox = Outbox(get_output_folder(spark, store) / "outbox")
    items = backlog.conversion_payloads().union(backlog.retraction_payloads())
    outbox.fill(items, options.google_customer_id)
    return uploads.request_sizes(outbox.requests())
