"""Extraction plans for conversion events, click IDs, and pending deliveries and retractions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.backlog import Backlog
from clickledger.operators.clicks import resolve_users, with_personal_data
from clickledger.operators.eligibility import (
    DELIVERY_COLUMNS,
    filter_open_on_any_platform,
)
from clickledger.operators.events import build_family_events
from clickledger.operators.history import latest_originals, possible_originals
from clickledger.operators.refunds import RETRACTION_COLUMNS
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_backlog,
    open_tables,
)
from clickledger.sources.schemas import PERSONAL_COLUMNS

UNSENT_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "conversion_time",
    "conversion_value",
    "gclid",
    "msclkid",
    *PERSONAL_COLUMNS,
)


def conversion_events(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return all trials and purchases as deduplicated conversion events with their event types."""
    return open_backlog(spark, tables, options).all_events()


def resolve_click_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve each user's click ID per platform, preferring the conversion click over first touch."""
    warehouse = open_tables(spark, tables)
    return resolve_users(warehouse.user_profiles, warehouse.attribution)


def latest_sent_conversion(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest sent conversion per user and platform, which a refund would retract."""
    latest_conversions = latest_originals(
        possible_originals(open_tables(spark, tables).ledger)
    )
    return latest_conversions.select(
        "user_id",
        "platform",
        "event_id",
        "conversion_time",
        "click_id",
        "conversion_action",
    )


def _get_unsent_events(backlog: Backlog, family: str | None = None) -> DataFrame:
    options = backlog.options
    if family:
        family_events = build_family_events(
            backlog.tables, family, options.renewals, options.window_start
        )
        backlog = replace(backlog, offered=family_events)
    unsent_events = filter_open_on_any_platform(
        backlog.assessed_events(), options.failure_cap
    )
    return with_personal_data(unsent_events, backlog.tables.user_profiles).select(
        *UNSENT_COLUMNS
    )


def unsent_trial_starts(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return trial starts pending on any platform, with click IDs and PII columns."""
    return _get_unsent_events(open_backlog(spark, tables, options), "trial")


def unsent_subscriptions(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return subscriptions pending on any platform, with click IDs and PII columns."""
    return _get_unsent_events(open_backlog(spark, tables, options), "subscription")


def unsent_document_purchases(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return document purchases pending on any platform, with click IDs and PII columns."""
    return _get_unsent_events(open_backlog(spark, tables, options), "document")


def unsent_chat_purchases(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return chat purchases pending on any platform, with click IDs and PII columns."""
    return _get_unsent_events(open_backlog(spark, tables, options), "chat")


def all_conversion_events(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return unsent events for all four families in a single scan of the fact tables."""
    return _get_unsent_events(open_backlog(spark, tables, options))


def unsent_refunds(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return refunds pending retraction, joined to the user's latest sent conversion per platform."""
    return (
        open_backlog(spark, tables, options).retractions().select(*RETRACTION_COLUMNS)
    )


def pending_deliveries(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return pending (event, platform) pairs with their click ID, value and action name."""
    return open_backlog(spark, tables, options).conversions().select(*DELIVERY_COLUMNS)


def pending_deliveries_any_platform(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return deliveries to both platforms for events pending on either, flagging redeliveries."""
    deliveries = open_backlog(
        spark, tables, replace(options, any_platform=True)
    ).conversions()
    return deliveries.select(*DELIVERY_COLUMNS, "already_closed")
