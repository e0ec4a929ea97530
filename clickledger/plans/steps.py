"""Intermediate results of each sync step, for tracing why an event was or was not delivered.

Conversions, in order: `source_scan`, the events of each family, `lookback_filter`,
`enrich_users`, `enrich_attribution`, `attributable_events`, `platform_fanout`, `exclude_sent`,
`exclude_exhausted`, `map_action_names`, `pii_projection` and `deliver_conversions`.

Refunds, in order: `refund_events`, `match_refund_originals`, `exclude_retracted`,
`exclude_exhausted_refunds`, `refund_routing` and `deliver_retractions`.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs.run import Step
from clickledger.jobs.sync import CONVERSIONS, REFUNDS, run_sync
from clickledger.operators import (
    clicks,
    eligibility,
    events,
    identifiers,
    outcomes,
    refunds,
)
from clickledger.operators.backlog import Backlog
from clickledger.operators.events import EVENT_COLUMNS
from clickledger.operators.history import DeliveryHistory
from clickledger.operators.payloads import ITEM_COLUMNS, to_retraction_items
from clickledger.operators.replies import decode_replies
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_backlog,
    open_tables,
    create_simulated_setup,
)
from clickledger.reports.runs import due_counts
from clickledger.sources.schemas import PERSONAL_COLUMNS
from clickledger.sources.warehouse import Warehouse

_SYNC_INPUTS = ("trials", "payments", "user_profiles", "attribution", "ledger")
_PAIR_COLUMNS = (*EVENT_COLUMNS, "platform", "click_id")


def source_scan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate the schema of each sync input table and count its rows and distinct users."""
    warehouse = open_tables(spark, tables)
    table_counts = [
        warehouse.table(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS total_rows",
            "count(DISTINCT user_id) AS users",
        )
        for name in _SYNC_INPUTS
    ]
    return reduce(DataFrame.union, table_counts)


def trial_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return deduplicated trials as zero-value conversions."""
    return events.build_family_events(open_tables(spark, tables), "trial")


def subscription_events(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return deduplicated, completed subscription payments as monthly or yearly conversions."""
    return events.build_family_events(
        open_tables(spark, tables), "subscription", options.renewals
    )


def document_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return deduplicated, completed non-chat orders as conversions."""
    return events.build_family_events(open_tables(spark, tables), "document")


def chat_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return deduplicated, completed chat orders as conversions."""
    return events.build_family_events(open_tables(spark, tables), "chat")


def lookback_filter(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return the conversion events within the lookback window."""
    return open_backlog(spark, tables, options).recent_events()


def _with_user_columns(backlog: Backlog, *columns: str) -> DataFrame:
    include_pii = not set(columns).isdisjoint(PERSONAL_COLUMNS)
    users = clicks.merge_user_records(
        backlog.tables.user_profiles, backlog.tables.attribution, include_pii
    )
    return clicks.with_users(backlog.recent_events(), users).select(
        *EVENT_COLUMNS, *columns
    )


def enrich_users(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Enrich recent events with the user's conversion click IDs and PII columns, if any."""
    backlog = open_backlog(spark, tables, options)
    return _with_user_columns(
        backlog, "conversion_gclid", "conversion_msclkid", *PERSONAL_COLUMNS
    )


def enrich_attribution(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Enrich recent events with the user's first-touch click IDs, if any."""
    backlog = open_backlog(spark, tables, options)
    return _with_user_columns(backlog, "first_touch_gclid", "first_touch_msclkid")


def attributable_events(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return recent events whose user has a click ID, with the resolved ID for each platform."""
    backlog = open_backlog(spark, tables, options)
    attributed = clicks.filter_attributable(
        clicks.with_users(backlog.recent_events(), backlog.users())
    )
    return attributed.select(*EVENT_COLUMNS, "gclid", "msclkid")


def platform_fanout(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Fan out each recent event to one row per platform with a usable click ID."""
    return clicks.route_to_platforms(
        attributable_events(spark, tables, options)
    ).select(*_PAIR_COLUMNS)


def exclude_sent(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return routed event-platform pairs not marked as sent in the ledger, with failure counts."""
    pairs = eligibility.get_routed_pairs(
        open_backlog(spark, tables, options).assessed_events()
    )
    return pairs.filter("NOT sent").select(*_PAIR_COLUMNS, "failures")


def exclude_exhausted(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return routed event-platform pairs under the failure cap, with their `sent` flag."""
    pairs = eligibility.get_routed_pairs(
        open_backlog(spark, tables, options).assessed_events()
    )
    return pairs.filter(pairs.failures < options.failure_cap).select(
        *_PAIR_COLUMNS, "sent"
    )


def open_on_any_platform(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return recent events of all families that are still pending on at least one platform."""
    events_with_state = open_backlog(spark, tables, options).assessed_events()
    pending_events = eligibility.filter_open_on_any_platform(
        events_with_state, options.failure_cap
    )
    return pending_events.select(*EVENT_COLUMNS, "gclid", "msclkid")


def pending_counts(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Count due events and items per family, routing events pending on either platform to both."""
    return due_counts(
        open_backlog(spark, tables, replace(options, any_platform=True)).items()
    )


def map_action_names(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Map each routed event-platform pair to the platform's conversion action or goal name."""
    pairs = platform_fanout(spark, tables, options).select(
        "event_id", "event_type", "platform"
    )
    return pairs.withColumn("conversion_action", eligibility.action_name(options))


def no_ledger_mode(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return the deliveries that are due when no ledger exists yet."""
    setup = create_simulated_setup(spark, tables, with_ledger=False)
    due_conversions = Backlog(
        setup.tables, options, DeliveryHistory.of(setup.ledger.read())
    ).conversions()
    return due_conversions.select(*eligibility.DELIVERY_COLUMNS)


def pii_projection(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return each due conversion with the PII fields included in its platform's payload."""
    include_pii = options.enhanced_conversions
    due_conversions = open_backlog(spark, tables, options).conversions(
        personal=include_pii
    )
    masked = identifiers.mask_disallowed_personal_data(due_conversions, include_pii)
    return masked.select("event_id", "event_type", "platform", *PERSONAL_COLUMNS)


def hash_user_names(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Normalize and hash the first and last name of each profile row."""
    hashed = identifiers.hash_personal_data(
        open_tables(spark, tables).user_profiles, options
    )
    return hashed.select("user_id", "hashed_first_name", "hashed_last_name")


def normalize_addresses(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return each profile row's address as sent to Google: trimmed, unhashed, blanks omitted."""
    hashed = identifiers.hash_personal_data(
        open_tables(spark, tables).user_profiles, options
    )
    return hashed.select("user_id", "city", "state", "country_code", "postal_code")


def refund_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return deduplicated refunds with their negative amounts."""
    return events.deduplicate_events(
        events.get_refund_candidates(open_tables(spark, tables).payments)
    )


def match_refund_originals(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Match each recent refund to the user's latest sent conversion on each platform."""
    matched_refunds = open_backlog(spark, tables, options).assessed_refunds()
    return matched_refunds.select(*refunds.RETRACTION_COLUMNS)


def exclude_retracted(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return matched refunds whose retraction has not been delivered, with failure counts."""
    matched_refunds = open_backlog(spark, tables, options).assessed_refunds()
    return matched_refunds.filter("NOT sent").select(
        *refunds.RETRACTION_COLUMNS, "failures"
    )


def exclude_exhausted_refunds(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return matched refunds under the failure cap, with their `sent` flag."""
    matched_refunds = open_backlog(spark, tables, options).assessed_refunds()
    under_cap = matched_refunds.filter(matched_refunds.failures < options.failure_cap)
    return under_cap.select(*refunds.RETRACTION_COLUMNS, "sent")


def refund_routing(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Return due retractions as items routed to the original conversion's platform and action."""
    items = to_retraction_items(open_backlog(spark, tables, options).retractions())
    return items.select(*ITEM_COLUMNS, "kind")


def _run_delivery_stage(
    spark: SparkSession, tables: Tables, options: SyncOptions, stage: str
) -> DataFrame:
    run = run_sync(
        create_simulated_setup(spark, tables),
        options,
        stages=[stage],
        stop_after=(stage, Step.SENT),
    )
    run.raise_errors()
    delivery_outcomes = run.outbox(stage).outcomes()
    return delivery_outcomes.select(
        "event_id", "event_type", "platform", "success", "message"
    )


def deliver_conversions(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Send due conversions to the fake sender and return the outcomes without updating the ledger."""
    return _run_delivery_stage(spark, tables, options, CONVERSIONS)


def deliver_retractions(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Send due retractions to the fake sender and return the outcomes without updating the ledger."""
    return _run_delivery_stage(spark, tables, options, REFUNDS)


def _build_ledger_rows(
    warehouse: Warehouse, condition: str, options: SyncOptions
) -> DataFrame:
    items = warehouse.upload_items.filter(condition)
    responses = decode_replies(warehouse.upload_responses)
    return outcomes.to_ledger_rows(outcomes.attach_outcomes(items, responses), options)


def conversion_ledger_rows(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Build ledger rows for the stored conversion upload items that have a response."""
    return _build_ledger_rows(
        open_tables(spark, tables), "event_type != 'refund'", options
    )


def retraction_ledger_rows(
    spark: SparkSession, tables: Tables, options: SyncOptions = SNAPSHOT_OPTIONS
) -> DataFrame:
    """Build ledger rows for the stored retraction upload items that have a response."""
    return _build_ledger_rows(
        open_tables(spark, tables), "event_type = 'refund'", options
    )
