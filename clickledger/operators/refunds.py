"""Determine which conversions to retract after a refund."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickledger.operators.eligibility import is_closed_sql
from clickledger.operators.history import latest_originals
from clickledger.vocabulary import PLATFORMS

RETRACTION_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "conversion_time",
    "conversion_value",
    "original_event_id",
    "platform",
    "click_id",
    "original_conversion_time",
    "original_conversion_action",
)


def match_originals(refunds: DataFrame, originals: DataFrame) -> DataFrame:
    """Join each refund to the user's latest sent conversion on each platform.

    A refund does not reference the original payment, so the match can be a later purchase, a
    trial, or a conversion that was already retracted.
    """
    latest_conversions = latest_originals(originals).selectExpr(
        "user_id",
        "platform",
        "click_id",
        "event_id AS original_event_id",
        "conversion_time AS original_conversion_time",
        "conversion_action AS original_conversion_action",
    )
    return refunds.join(latest_conversions, "user_id").select(*RETRACTION_COLUMNS)


def add_retraction_state(matched_refunds: DataFrame, states: DataFrame) -> DataFrame:
    """Add `sent` and `failures` to each matched refund.

    A successful attempt of any type with the refund's ID counts as sent; only failed refund
    attempts count as failures.
    """
    pair_states = states.groupBy("event_id", "platform").agg(
        expr("bool_or(has_sent OR has_retracted) AS sent"),
        expr("sum(if(family = 'refund', failures, 0)) AS failures"),
    )
    state_lookup = pair_states.selectExpr(
        "event_id AS id", "platform AS place", "sent", "failures"
    )
    # BETWEEN leaves the ID as the only equi-join key, so states bucketed by ID need no shuffle.
    join_condition = expr("event_id = id AND platform BETWEEN place AND place")
    return matched_refunds.join(state_lookup, join_condition, "left").selectExpr(
        *RETRACTION_COLUMNS,
        "coalesce(sent, false) AS sent",
        "zeroifnull(failures) AS failures",
    )


def get_due_retractions(refunds_with_state: DataFrame, failure_cap: int) -> DataFrame:
    """Return the refunds whose retraction is unsent and still has attempts remaining."""
    return refunds_with_state.filter(f"NOT {is_closed_sql(failure_cap)}")


def filter_supported_platforms(retractions: DataFrame) -> DataFrame:
    """Keep retractions for supported platforms. The ledger may also contain unsupported ones."""
    return retractions.filter(col("platform").isin(*PLATFORMS))
