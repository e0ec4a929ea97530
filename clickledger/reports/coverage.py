"""Data quality reports for attribution inputs: click IDs, user identifiers and timeliness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from clickledger.functions.hashing import normalize_email
from clickledger.functions.text import strip_to_null
from clickledger.functions.utc import SECONDS_PER_DAY
from clickledger.operators.clicks import (
    filter_attributable,
    explode_by_platform,
    route_to_platforms,
)
from clickledger.operators.keyed import get_min_row_per_key, aggregate_by_key
from clickledger.operators.totals import aggregate_totals
from clickledger.vocabulary import GOOGLE


def compute_click_id_coverage(user_records: DataFrame) -> DataFrame:
    """Compute the count and share of users by click ID origin for each platform.

    The origin `hidden` means that an empty conversion click ID masks a valid first-touch ID.
    """
    origins = explode_by_platform(
        user_records,
        origin="""CASE WHEN conversion_{click} != '' THEN 'conversion'
                       WHEN first_touch_{click} != ''
                           THEN if(conversion_{click} IS NULL, 'first_touch', 'hidden')
                       ELSE 'none' END""",
    )
    total_users = F.sum("users").over(Window.partitionBy("platform"))
    counts = aggregate_totals(origins, ["platform", "origin"], users="count(*)")
    return counts.withColumn("user_share", col("users") / total_users)


def with_identifier_flags(
    users: DataFrame, dotless_domains: Sequence[str]
) -> DataFrame:
    """Return users' click IDs, replacing PII columns with `has_email` and `has_name` flags."""
    return users.select(
        "user_id",
        "gclid",
        "msclkid",
        normalize_email("email", dotless_domains).isNotNull().alias("has_email"),
        coalesce(strip_to_null("first_name"), strip_to_null("last_name"))
        .isNotNull()
        .alias("has_name"),
    )


def identifier_coverage(conversions: DataFrame) -> DataFrame:
    """Count pending conversions by available identifier, using the `with_identifier_flags` columns."""
    return aggregate_totals(
        conversions.selectExpr(
            "*", f"has_name AND platform = '{GOOGLE}' AS has_address"
        ),
        ["platform", "event_type"],
        items="count(*)",
        users="count(DISTINCT user_id)",
        with_email="count_if(has_email)",
        with_address="count_if(has_address)",
        click_only="count_if(NOT (has_email OR has_address))",
    )


def find_shared_click_ids(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find click IDs shared by multiple users, with their attributed conversion totals."""
    user_totals = aggregate_totals(
        events, ["user_id"], conversions="count(*)", value="sum(conversion_value)"
    )
    click_ids = aggregate_by_key(
        route_to_platforms(
            filter_attributable(users).join(user_totals, "user_id", "left")
        ),
        ["platform", "click_id"],
        "count(*) AS users",
        "min(user_id) AS first_user_id",
        "zeroifnull(sum(conversions)) AS conversions",
        "zeroifnull(sum(value)) AS total_value",
    )
    return click_ids.filter("users > 1")


def count_late_arrivals(trials: DataFrame, payments: DataFrame) -> DataFrame:
    """Count IDs per fact table by the delay, in whole days, from event time to first load."""
    loads = trials.selectExpr(
        "'trials' AS table_name",
        "event_id AS id",
        "trial_started_at AS happened_at",
        "loaded_at",
    ).union(payments.selectExpr("'payments'", "payment_id", "payment_at", "loaded_at"))
    first_loads = get_min_row_per_key(
        loads.filter("id IS NOT NULL AND happened_at IS NOT NULL"),
        ["id", "table_name"],
        ["loaded_at", "happened_at"],
    )
    delay_micros = "greatest(unix_micros(loaded_at) - unix_micros(happened_at), 0)"
    delay_days = expr(
        f"int({delay_micros} div {SECONDS_PER_DAY * 1_000_000}) AS delay_days"
    )
    delays = aggregate_totals(
        first_loads, ["table_name", delay_days], events="count(*)"
    )
    table_window = Window.partitionBy("table_name")
    running_total = F.sum("events").over(table_window.orderBy("delay_days"))
    return delays.withColumn(
        "cumulative_share", running_total / F.sum("events").over(table_window)
    )
