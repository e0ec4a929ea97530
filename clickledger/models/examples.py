"""Build the labelled examples for each model.

Features use information available at event time. Feature selection happens during training.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lower, substring_index, upper

from clickledger.functions.text import strip_to_null
from clickledger.models.classifier import traits
from clickledger.operators.events import filter_refund_payments
from clickledger.operators.keyed import get_min_row_per_key, aggregate_by_key

# Window after a trial or first purchase in which an outcome counts towards the label.
OUTCOME_PERIOD = timedelta(days=14)

_PERIOD_MICROS = OUTCOME_PERIOD // timedelta(microseconds=1)
_USER_FEATURES = {
    name: name
    for name in ("mail_domain", "country", "gave_name", "google", "microsoft")
}
_TIME_FEATURES = {
    "day_of_week": "pmod(unix_seconds(example_at) div 86400, 7)",
    "quarter_of_day": "pmod(unix_seconds(example_at) div 21600, 4)",
}


def _with_user_features(examples: DataFrame, users: DataFrame) -> DataFrame:
    """Add user features, deriving them before the join to keep its input narrow."""
    user_features = users.select(
        "user_id",
        substring_index(lower(strip_to_null("email")), "@", -1).alias("mail_domain"),
        upper(strip_to_null("country")).alias("country"),
        coalesce(strip_to_null("first_name"), strip_to_null("last_name"))
        .isNotNull()
        .alias("gave_name"),
        expr("(gclid != '') IS TRUE AS google"),
        expr("(msclkid != '') IS TRUE AS microsoft"),
    )
    return examples.join(user_features, "user_id", "left")


def _label_by_outcome(
    examples: DataFrame, outcomes: DataFrame, least_delay_micros: int
) -> DataFrame:
    """Label each example by whether its user has an `outcome_at` within the outcome period.

    Outcomes are grouped into time buckets as long as the period. A period then spans the end of
    one bucket and the start of the next, so only each bucket's first and last outcome matter.
    This reduces even a hot key, such as a house account, to a few dozen timestamps per year.
    """
    buckets = (
        outcomes.selectExpr("user_id", "unix_micros(outcome_at) AS instant")
        .groupBy("user_id", expr(f"instant - pmod(instant, {_PERIOD_MICROS})"))
        .agg(expr("array(min(instant), max(instant)) AS ends"))
    )
    user_outcomes = aggregate_by_key(
        buckets, ["user_id"], "flatten(collect_list(ends)) AS instants"
    )
    in_period = f"instant - unix_micros(example_at) BETWEEN {least_delay_micros} AND {_PERIOD_MICROS}"
    return examples.join(user_outcomes, "user_id", "left").selectExpr(
        *examples.columns,
        f"if(exists(instants, instant -> {in_period}), 1, 0) AS label",
    )


def build_delivery_examples(ledger: DataFrame, failure_cap: int) -> DataFrame:
    """Label finished conversion deliveries: 0 if sent, 1 if abandoned at the failure cap.

    Click IDs are nearly unique, so the features describe their format rather than their value.
    """
    deliveries = aggregate_by_key(
        ledger.filter("event_type != 'refund'"),
        ["event_id", "event_type", "platform"],
        "min(conversion_time) AS example_at",
        "max(click_id) AS click_id",
        f"""CASE WHEN bool_or(status = 'sent') THEN 0
                 WHEN count_if(status = 'failed') >= {failure_cap} THEN 1 END AS label""",
    )
    is_well_formed = "click_id RLIKE '\\\\A[A-Za-z0-9_-]+\\\\z'"
    return deliveries.filter("label IS NOT NULL").select(
        "event_id",
        "event_type",
        "platform",
        "example_at",
        "label",
        traits(
            platform="platform",
            product="event_type",
            **_TIME_FEATURES,
            clean=is_well_formed,
            short="length(click_id) < 20",
            form=f"struct(platform, least(length(click_id) div 4, 32), {is_well_formed})",
        ),
    )


def build_first_purchase_examples(
    events: DataFrame, payments: DataFrame, users: DataFrame
) -> DataFrame:
    """Label each user's first purchase: 1 if they received a refund within the outcome period."""
    purchases = events.filter("family != 'trial' AND user_id IS NOT NULL")
    first_purchases = get_min_row_per_key(
        purchases.withColumnRenamed("conversion_time", "example_at"),
        ["user_id"],
        ["example_at", "event_id", "event_type", "conversion_value"],
    )
    refunds = filter_refund_payments(payments).selectExpr(
        "user_id", "payment_at AS outcome_at"
    )
    examples = _with_user_features(
        _label_by_outcome(first_purchases, refunds, least_delay_micros=1), users
    )
    price_band = "least(floor(log2(conversion_value + 1)), 8)"
    return examples.select(
        "user_id",
        "event_id",
        "example_at",
        "label",
        traits(
            product="event_type",
            price_band=price_band,
            **_USER_FEATURES,
            **_TIME_FEATURES,
        ),
    )


def build_trial_examples(events: DataFrame, users: DataFrame) -> DataFrame:
    """Label each user's first trial: 1 if they subscribed immediately or in the outcome period."""
    trials = events.filter("family = 'trial' AND user_id IS NOT NULL")
    first_trials = aggregate_by_key(
        trials, ["user_id"], "min(conversion_time) AS example_at"
    )
    subscriptions = events.filter("family = 'subscription'").selectExpr(
        "user_id", "conversion_time AS outcome_at"
    )
    examples = _with_user_features(
        _label_by_outcome(first_trials, subscriptions, least_delay_micros=0), users
    )
    features = traits(**_USER_FEATURES, **_TIME_FEATURES)
    return examples.select("user_id", "example_at", "label", features)
