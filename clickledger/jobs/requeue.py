"""Retry deliveries that were lost to outages or interrupted runs.

Outages exhaust retries, and an interrupted run leaves requests without a reply. The daily run never
retries the former, and only retries the latter while they are within the lookback window.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickledger.functions.families import event_family
from clickledger.jobs.run import SyncRun, SyncSetup, default_run_id
from clickledger.operators import identifiers
from clickledger.operators.clicks import with_personal_data
from clickledger.operators.history import DELIVERY_KEY
from clickledger.operators.keyed import get_max_row_per_key
from clickledger.operators.outcomes import get_unanswered_items
from clickledger.operators.payloads import ITEM_COLUMNS, with_payloads
from clickledger.operators.totals import aggregate_totals
from clickledger.options import SyncOptions
from clickledger.reports.failures import (
    excused_failures,
    failed_attempts,
    deliveries_exhausted_by_outages,
)
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import Warehouse
from clickledger.vocabulary import CONVERSION, PLATFORMS, REFUND, RETRACTION

log = logging.getLogger(__name__)

REQUEUED = "requeued"

# When deduplicating attempts by delivery key, keep the row that sorts highest by these columns.
_ORDERING_COLUMNS = (
    "offered_at",
    "conversion_time",
    "conversion_value",
    "event_type",
    "click_id",
    "conversion_action",
    "original_event_id",
    "user_id",
)


def get_queued_items(
    tables: Warehouse, ledger: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return the latest item for each delivery that is unanswered or exhausted by outages.

    An item is marked `skipped` if its non-outage failures alone have reached the failure cap.
    """
    key = list(DELIVERY_KEY)
    unanswered = get_unanswered_items(
        tables.upload_items, tables.upload_responses, ledger
    )
    pending = tables.upload_items.join(unanswered, ["batch_id", "idx"], "left_semi")
    pending = pending.select(
        "*", event_family(), col("requested_at").alias("offered_at")
    )

    failed = failed_attempts(ledger).withColumnRenamed("sent_at", "offered_at")
    last_failures = get_max_row_per_key(failed, key, _ORDERING_COLUMNS)
    exhausted = last_failures.join(
        deliveries_exhausted_by_outages(ledger, options), key, "left_semi"
    )

    latest_items = get_max_row_per_key(
        exhausted.union(pending.select(exhausted.columns)), key, _ORDERING_COLUMNS
    )
    failure_counts = aggregate_totals(
        excused_failures(ledger).filter("excused IS NULL"), key, faults="count(*)"
    )
    return latest_items.join(failure_counts, key, "left").selectExpr(
        *ITEM_COLUMNS,
        f"if(event_type = '{REFUND}', '{RETRACTION}', '{CONVERSION}') AS kind",
        f"zeroifnull(faults) >= {options.failure_cap} AS skipped",
    )


def _with_payloads(
    items: DataFrame, tables: Warehouse, options: SyncOptions
) -> DataFrame:
    """Add payloads for the outbox, holding back items without a known platform or required id."""
    has_id = expr(
        f"if(kind = '{CONVERSION}', click_id != '', original_event_id IS NOT NULL)"
    )
    is_deliverable = col("platform").isin(*PLATFORMS) & has_id.eqNullSafe(True)
    deliverable = items.filter(is_deliverable)
    enhanced = options.enhanced_conversions

    conversions = deliverable.filter(col("kind") == CONVERSION)
    if enhanced:
        conversions = with_personal_data(conversions, tables.user_profiles)
    masked = identifiers.mask_disallowed_personal_data(conversions, enhanced)
    items_by_kind = {
        CONVERSION: identifiers.hash_personal_data(masked, options),
        RETRACTION: deliverable.filter(col("kind") == RETRACTION),
    }
    outbox_items = items.filter(~is_deliverable).selectExpr(
        *ITEM_COLUMNS, "kind", "true AS held_back", "string(NULL) AS payload"
    )
    for kind, df in items_by_kind.items():
        outbox_items = outbox_items.unionByName(
            with_payloads(df, kind, tables.action_catalog, options)
        )
    return outbox_items


def _get_queue_store(run: SyncRun) -> TableStore:
    return TableStore(run.folder / "queue")


def run_requeued(
    setup: SyncSetup, options: SyncOptions, run_id: str | None = None
) -> SyncRun:
    """Send each queued item once and log the attempts, or resume the run with the given id.

    The lookback window does not apply. Rejections are logged as normal failures, and existing rows
    are unchanged. Use the result's `held_back` and `get_skipped_items(run)` to list unsent items.
    """
    run = SyncRun(setup, options, run_id or f"{default_run_id(options)}-{REQUEUED}")

    def load_payloads() -> DataFrame:
        queued = get_queued_items(setup.tables, setup.ledger.read(), options)
        stored = _get_queue_store(run).publish(
            "items", queued, metrics=[expr("count_if(skipped) AS n")]
        )
        if skipped_count := _get_queue_store(run).notes("items")["n"]:
            log.warning(
                "Run %s skips %d items that are at the failure cap",
                run.run_id,
                skipped_count,
            )
        return _with_payloads(stored.filter("NOT skipped"), setup.tables, options)

    with setup.ledger.held():
        run.begin()
        run.deliver(REQUEUED, load_payloads)
    return run


def get_skipped_items(run: SyncRun) -> DataFrame:
    """Return the queued items that `run_requeued` skipped because they reached the failure cap."""
    return _get_queue_store(run).read("items").filter("skipped").drop("skipped")
