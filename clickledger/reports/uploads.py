"""Reports on stored upload requests and their responses."""

from pyspark.sql import DataFrame

from clickledger.functions.families import event_family
from clickledger.operators.batching import LIST_FIELDS, case_by_platform_kind
from clickledger.operators.outcomes import attach_outcomes
from clickledger.operators.payloads import with_action_resources
from clickledger.operators.replies import decode_replies
from clickledger.operators.totals import aggregate_totals, aggregate_dense_totals
from clickledger.vocabulary import GOOGLE, KINDS, MICROSOFT, PLATFORMS


def needed_actions(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each Google conversion action in `items` with its resource name and item count."""
    google_items = items.filter(f"platform = '{GOOGLE}'")
    action_counts = aggregate_totals(
        google_items, ["platform", "kind", "conversion_action"], items="count(*)"
    )
    return with_action_resources(action_counts, catalog).selectExpr(
        "kind",
        "conversion_action AS action_name",
        "items",
        "resource_name",
        "held_back",
    )


def request_sizes(requests: DataFrame) -> DataFrame:
    """Count requests and items per platform and kind by parsing the JSON request bodies."""
    size_exprs = {
        platform_kind: f"size(from_json(body, '{field} array<struct<id: string>>').{field})"
        for platform_kind, field in LIST_FIELDS.items()
    }
    return aggregate_dense_totals(
        requests.selectExpr(
            "platform", "kind", f"{case_by_platform_kind(size_exprs)} AS length"
        ),
        {"platform": PLATFORMS, "kind": KINDS},
        items="zeroifnull(sum(length))",
        requests="count(length)",
        largest_request="zeroifnull(max(length))",
    )


def outcome_counts(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Count succeeded, failed and unanswered items per family and platform."""
    return aggregate_totals(
        attach_outcomes(items, decode_replies(responses), how="left"),
        [event_family(), "platform"],
        succeeded="count_if(success)",
        failed="count_if(NOT success)",
        unanswered="count_if(success IS NULL)",
    )


def partial_failures(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return item and error counts for each Microsoft request accepted with item-level errors.

    An error whose index matches no item marks nothing as failed, so the affected item is logged
    as a success. `unmatched_errors` counts these cases.
    """
    errors = decode_replies(responses.filter(f"platform = '{MICROSOFT}'")).selectExpr(
        "batch_id",
        "kind",
        "events_received",
        "explode(coalesce(error_positions, array())) AS idx",
    )
    item_positions = items.selectExpr("batch_id", "idx", "true AS is_item")
    error_counts = aggregate_totals(
        errors.join(item_positions, ["batch_id", "idx"], "left"),
        ["batch_id", "kind", "events_received"],
        failed="count(DISTINCT idx)",
        unmatched_errors="count_if(is_item IS NULL)",
    )
    batch_sizes = aggregate_totals(items, ["batch_id"], size="count(*)")
    return error_counts.join(batch_sizes, "batch_id", "left").selectExpr(
        "batch_id",
        "kind",
        "zeroifnull(size) AS total_items",
        "coalesce(events_received, size, 0) AS accepted",
        "failed",
        "unmatched_errors",
    )
