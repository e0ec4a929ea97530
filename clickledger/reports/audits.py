"""Audits that reconcile what was reported to the platforms with what should have been reported."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc, zeroifnull

from clickledger.functions.families import family_predicate, select_family_column
from clickledger.functions.utc import utc_date
from clickledger.operators.asof import asof_join
from clickledger.operators.clicks import (
    IS_ROUTED,
    filter_attributable,
    route_to_platforms,
    with_users,
)
from clickledger.operators.history import IS_SENT_CONVERSION, IS_SUCCESS
from clickledger.operators.joins import salted_join
from clickledger.operators.keyed import get_max_row_per_key, aggregate_by_key
from clickledger.operators.totals import aggregate_totals
from clickledger.vocabulary import CLICK_ID_NAMES, FAMILIES

_REPORT_KEY = ["event_id", "event_type", "platform"]
_IS_DELIVERED_RETRACTION = f"event_type = 'refund' AND {IS_SUCCESS}"


def get_reported_conversions(ledger: DataFrame) -> DataFrame:
    """Return the conversions accepted by each platform, deduplicated across repeated sends."""
    sent = ledger.filter(IS_SENT_CONVERSION).withColumn(
        "conversion_value", zeroifnull("conversion_value")
    )
    return get_max_row_per_key(
        sent, _REPORT_KEY, ["conversion_time", "conversion_value"]
    )


def find_duplicate_sends(ledger: DataFrame) -> DataFrame:
    """Find conversions sent to the same platform more than once, with the over-reported value.

    Rows with the same `sent_at` are duplicate log entries and count as a single send.
    """
    conversions = aggregate_totals(
        ledger.filter(f"{IS_SENT_CONVERSION} AND sent_at IS NOT NULL"),
        _REPORT_KEY,
        sends="count(DISTINCT sent_at)",
        first_sent_at="min(sent_at)",
        last_sent_at="max(sent_at)",
        value="max(zeroifnull(conversion_value))",
    )
    return conversions.filter("sends > 1").selectExpr(
        "* EXCEPT (value)", "(sends - 1) * value AS excess_value"
    )


def retraction_audit(ledger: DataFrame) -> DataFrame:
    """Return delivered retractions, flagged if the original is missing, later, a trial or shared."""
    join_keys = ["platform", "original_event_id"]
    delivered = ledger.filter(_IS_DELIVERED_RETRACTION)
    retractions = get_max_row_per_key(
        delivered, ["event_id", "platform"], ["conversion_time", "original_event_id"]
    )
    sent_conversions = ledger.filter(IS_SENT_CONVERSION).selectExpr(
        "platform",
        "event_id AS original_event_id",
        "conversion_time",
        "event_type = 'trial_start' AS is_trial",
    )
    retraction_markers = retractions.selectExpr(*join_keys, "true AS withdraws")
    originals = aggregate_by_key(
        sent_conversions.unionByName(retraction_markers, allowMissingColumns=True),
        join_keys,
        "max(conversion_time) AS original_time",
        "bool_or(is_trial) AS is_trial",
        "count(withdraws) AS refunds",
    )
    return salted_join(
        retractions, originals.filter("refunds > 0"), join_keys, "left"
    ).selectExpr(
        "event_id",
        *join_keys,
        "original_time IS NULL AS original_missing",
        "coalesce(original_time > conversion_time, false) AS original_later",
        "coalesce(is_trial, false) AS original_is_trial",
        "zeroifnull(refunds) AS refunds_on_original",
    )


def match_prior_purchases(
    retractions: DataFrame, ledger: DataFrame, since: datetime
) -> DataFrame:
    """Match each pending retraction to the latest reported paid conversion as of the refund time.

    That purchase is the one more likely to have been refunded. `since` is the start of the lookback
    window containing the refunds. `retractions` is read more than once, so materialize it first.
    """
    join_keys = ["user_id", "platform"]
    paid = ledger.filter(
        f"{IS_SENT_CONVERSION} AND conversion_value > 0 AND user_id IS NOT NULL"
    )
    refunded_users = retractions.select(join_keys).distinct()
    paid = paid.select(*join_keys, "conversion_time", "event_id")
    purchases = salted_join(paid, refunded_users, join_keys, "left_semi")
    output_cols = ["event_id", "platform", "user_id", "original_event_id"]
    refunds = retractions.select(*output_cols, "conversion_time")
    matched = asof_join(refunds, purchases, join_keys, "conversion_time", since)
    return matched.selectExpr(
        *output_cols,
        "latest.event_id AS prior_event_id",
        "latest.conversion_time AS prior_conversion_time",
        "coalesce(latest.event_id = original_event_id, false) AS same_original",
    )


def reconcile_revenue(
    events: DataFrame, users: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare attributable and reported conversion counts and values per day and platform."""
    conversion_date = utc_date("conversion_time").alias("conversion_date")
    expected = route_to_platforms(
        filter_attributable(with_users(events, users))
    ).select(conversion_date, "platform", col("conversion_value").alias("expected"))
    reported = get_reported_conversions(ledger).select(
        conversion_date, "platform", col("conversion_value").alias("reported")
    )
    return aggregate_totals(
        expected.unionByName(reported, allowMissingColumns=True),
        ["conversion_date", "platform"],
        expected_events="count(expected)",
        expected_value="zeroifnull(sum(expected))",
        reported_events="count(reported)",
        reported_value="zeroifnull(sum(reported))",
    )


def find_source_mismatches(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find reported conversions that are missing from `events` or differ in value or timestamp."""
    reported = get_reported_conversions(ledger).withColumnsRenamed(
        {"conversion_time": "reported_time", "conversion_value": "reported_value"}
    )
    source = events.selectExpr(
        "event_id",
        "event_type",
        "conversion_time AS source_time",
        "conversion_value AS source_value",
    )
    compared = reported.join(source, ["event_id", "event_type"], "left").selectExpr(
        *_REPORT_KEY,
        """CASE WHEN source_time IS NULL THEN 'missing'
                WHEN source_value != reported_value THEN 'value'
                WHEN source_time != reported_time THEN 'time' END AS problem""",
        "reported_time",
        "reported_value",
        "source_time",
        "source_value",
    )
    return compared.filter("problem IS NOT NULL")


def compute_net_reported_value(ledger: DataFrame) -> DataFrame:
    """Compute reported, retracted and net totals per platform, event type and month."""
    retracted = (
        ledger.filter(_IS_DELIVERED_RETRACTION)
        .selectExpr("original_event_id AS event_id", "platform", "true AS withdrawn")
        .distinct()
    )
    month_start = trunc(utc_date("conversion_time"), "month").alias("month_start")
    return aggregate_totals(
        get_reported_conversions(ledger).join(
            retracted, ["event_id", "platform"], "left"
        ),
        ["platform", "event_type", month_start],
        reported_events="count(*)",
        reported_value="sum(conversion_value)",
        withdrawn_events="count(withdrawn)",
        withdrawn_value="sum(if(withdrawn, conversion_value, 0))",
        net_value="sum(if(withdrawn, 0, conversion_value))",
    )


def find_id_collisions(
    events: DataFrame, users: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find routed event-platform pairs treated as sent only due to a cross-family ID collision."""
    sent = aggregate_by_key(
        ledger.filter("status = 'sent'"),
        ["event_id", "platform"],
        "min(event_type) AS blocked_by",
        *(
            f"bool_or({family_predicate(family)}) AS sent_as_{family}"
            for family in FAMILIES
        ),
    )
    blocked = events.join(sent, "event_id").filter(~select_family_column("sent_as"))
    when_clauses = " ".join(
        f"WHEN '{platform}' THEN {column}"
        for platform, column in CLICK_ID_NAMES.items()
    )
    return (
        filter_attributable(with_users(blocked, users))
        .selectExpr("*", f"CASE platform {when_clauses} END AS click_id")
        .filter(IS_ROUTED)
        .select(
            "event_id",
            "event_type",
            "user_id",
            "conversion_time",
            "conversion_value",
            "platform",
            "blocked_by",
        )
    )
