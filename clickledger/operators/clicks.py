"""Attribute events to ad clicks by user."""

from pyspark.sql import DataFrame

from clickledger.operators.key_filter import KeyBloomFilter
from clickledger.operators.keyed import get_max_row_per_key, aggregate_by_key
from clickledger.sources.schemas import PERSONAL_COLUMNS
from clickledger.sources.store import materialize
from clickledger.vocabulary import CLICK_ID_NAMES

# An event is routed to a platform only if its click ID is neither null nor empty.
IS_ROUTED = "click_id != ''"


def _has_click_id(prefix: str = "") -> str:
    return " OR ".join(
        f"{prefix}{name} IS NOT NULL" for name in CLICK_ID_NAMES.values()
    )


def merge_user_records(
    profiles: DataFrame, attribution: DataFrame, personal: bool = False
) -> DataFrame:
    """Return one row per user found in either table, with the columns of both.

    Each table is deduplicated by keeping its maximum row per user. A union followed by one
    aggregation replaces two aggregations and a join. Personal data columns sort after the click
    IDs, so they only need to be read when `personal` is set.
    """
    profile_columns = ["conversion_gclid", "conversion_msclkid"]
    if personal:
        profile_columns += PERSONAL_COLUMNS
    profile_expr = f"struct({', '.join(profile_columns)}) AS profile"
    touch_expr = "struct(first_touch_gclid, first_touch_msclkid) AS touch"
    rows = profiles.selectExpr("user_id", profile_expr).unionByName(
        attribution.selectExpr("user_id", touch_expr), allowMissingColumns=True
    )
    valid_rows = rows.filter("user_id IS NOT NULL")
    users = aggregate_by_key(
        valid_rows, ["user_id"], "max(profile) AS profile", "max(touch) AS touch"
    )
    return users.select("user_id", "profile.*", "touch.*")


def resolve_users(
    profiles: DataFrame, attribution: DataFrame, personal: bool = False
) -> DataFrame:
    """Resolve each user's `gclid` and `msclkid`, preferring the conversion click to first touch.

    IDs are not normalized, so an empty conversion ID still overrides the first touch. If
    `personal` is set, the profile's seven personal data columns are included.
    """
    click_id_exprs = [
        f"coalesce(conversion_{name}, first_touch_{name}) AS {name}"
        for name in CLICK_ID_NAMES.values()
    ]
    users = merge_user_records(profiles, attribution, personal)
    return users.selectExpr(
        "user_id", *click_id_exprs, *(PERSONAL_COLUMNS if personal else ())
    )


def get_users_with_clicks(
    profiles: DataFrame, attribution: DataFrame, personal: bool = False
) -> DataFrame:
    """Return the rows of `resolve_users` that have a click ID, which are all attribution needs.

    A row without IDs sorts below the user's other rows and contributes no ID, so it is filtered
    out before the shuffle unless its personal data columns are requested.
    """
    if not personal:
        profiles = profiles.filter(_has_click_id("conversion_"))
    touches = attribution.filter(_has_click_id("first_touch_"))
    return filter_attributable(resolve_users(profiles, touches, personal))


def with_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Left join user columns onto events. Events with a null or unmatched user get nulls.

    Each side has its own shuffle, so adaptive query execution can split a skewed user's events
    by map task. This has the effect of salting without having to count the keys first.
    """
    return events.join(users, "user_id", "left")


def filter_to_matching_users(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter `df` to the users that appear in `rows`.

    The semi join does not shuffle a table that is bucketed by user. The result is rebalanced
    because a later join could not split skewed partitions of a side already partitioned by user.
    """
    return df.join(rows.select("user_id").distinct(), "user_id", "left_semi").hint(
        "rebalance"
    )


def with_personal_data(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add personal data columns from each user's maximum profile row, or nulls if there is none.

    The items are materialized first because they are read twice: for the join, and to build a
    Bloom filter that drops other users' profiles at scan time.
    """
    items = materialize(items, "due")
    sort_columns = ("conversion_gclid", "conversion_msclkid", *PERSONAL_COLUMNS)
    filtered_profiles = KeyBloomFilter.of(items, "user_id").narrow(profiles)
    users = get_max_row_per_key(filtered_profiles, ["user_id"], sort_columns)
    return with_users(items, users.select("user_id", *PERSONAL_COLUMNS))


def filter_attributable(rows: DataFrame) -> DataFrame:
    """Keep users or events with at least one non-null click ID, even if it is empty."""
    return rows.filter(_has_click_id())


def explode_by_platform(rows: DataFrame, **columns: str) -> DataFrame:
    """Explode each row into one row per platform, adding `platform` and the given columns.

    Each column is a SQL expression template, where `{platform}` is replaced with the platform
    and `{click}` with its click ID column name.
    """
    fields = ", ".join(
        ["'{platform}' AS platform", *(f"{v} AS {k}" for k, v in columns.items())]
    )
    platform_structs = [
        f"struct({fields.format(platform=platform, click=click_id_name)})"
        for platform, click_id_name in CLICK_ID_NAMES.items()
    ]
    return rows.selectExpr("*", f"inline(array({', '.join(platform_structs)}))")


def route_to_platforms(rows: DataFrame) -> DataFrame:
    """Emit one row per platform with a non-empty click ID, adding `platform` and `click_id`."""
    return explode_by_platform(rows, click_id="{click}").filter(IS_ROUTED)
