"""Determine which conversions are due for delivery to each platform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, expr, lit, try_element_at, zeroifnull

from clickledger.functions.families import select_family_column
from clickledger.operators.clicks import (
    IS_ROUTED,
    filter_attributable,
    explode_by_platform,
    with_users,
)
from clickledger.options import SyncOptions
from clickledger.vocabulary import CLICK_ID_NAMES, CONVERSION_TYPES, FAMILIES, PLATFORMS

DELIVERY_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "conversion_time",
    "conversion_value",
    "platform",
    "click_id",
    "conversion_action",
)


def add_delivery_state(
    events: DataFrame, users: DataFrame, states: DataFrame
) -> DataFrame:
    """Add the user columns, `<platform>_sent` and `<platform>_failures` to each event.

    A sent attempt of any type marks the event ID as sent; failures count only within the event's
    family. States are pre-aggregated to one narrow row per event ID, so repeated attempts cannot
    cause join fan-out and a single join covers all platforms and families. This join runs before
    the user join, while both sides are still partitioned by event ID.
    """
    agg_exprs, state_columns = {}, {}
    for platform in PLATFORMS:
        platform_filter = f"platform = '{platform}'"
        agg_exprs[f"{platform}_any_sent"] = f"bool_or({platform_filter} AND has_sent)"
        for family in FAMILIES:
            agg_exprs[f"{platform}_{family}"] = (
                f"sum(if(failures > 0 AND {platform_filter} AND family = '{family}', failures, 0))"
            )
        state_columns[f"{platform}_sent"] = expr(
            f"coalesce({platform}_any_sent, false)"
        )
        state_columns[f"{platform}_failures"] = zeroifnull(
            select_family_column(platform)
        )
    event_states = states.groupBy("event_id").agg(
        *(expr(f"{v} AS {k}") for k, v in agg_exprs.items())
    )
    events_with_state = (
        events.join(event_states, "event_id", "left")
        .withColumns(state_columns)
        .drop(*agg_exprs)
    )
    return with_users(events_with_state, users)


def is_closed_sql(failure_cap: int, prefix: str = "") -> str:
    """Return the SQL predicate for a closed delivery: already sent or out of retries."""
    return f"({prefix}sent OR {prefix}failures >= {failure_cap})"


def filter_open_on_any_platform(
    events_with_state: DataFrame, failure_cap: int
) -> DataFrame:
    """Keep events still open on any platform where they have a click ID, even an empty one."""
    conditions = [
        f"({click_id_name} IS NOT NULL AND NOT {is_closed_sql(failure_cap, f'{platform}_')})"
        for platform, click_id_name in CLICK_ID_NAMES.items()
    ]
    return events_with_state.filter(" OR ".join(conditions))


def platform_pairs(events_with_state: DataFrame) -> DataFrame:
    """Explode each event into one row per platform, with `click_id`, `sent` and `failures`."""
    return explode_by_platform(
        events_with_state,
        click_id="{click}",
        sent="{platform}_sent",
        failures="{platform}_failures",
    )


def get_routed_pairs(events_with_state: DataFrame) -> DataFrame:
    """Return the `platform_pairs` rows that have a usable click ID."""
    return platform_pairs(filter_attributable(events_with_state)).filter(IS_ROUTED)


def action_name(options: SyncOptions) -> Column:
    """Look up the configured action or goal name for the row's `platform` and `event_type`."""
    map_entries = [
        lit(text)
        for platform in PLATFORMS
        for event_type in CONVERSION_TYPES
        for text in (
            f"{platform}/{event_type}",
            options.action_name(platform, event_type),
        )
    ]
    return try_element_at(
        create_map(*map_entries), expr("platform || '/' || event_type")
    )


def get_due_conversions(
    events_with_state: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return the event-platform pairs to deliver, with `conversion_action` and `already_closed`.

    `already_closed` flags redeliveries and can be true only with the `any_platform` option.
    """
    failure_cap = options.failure_cap
    pairs = get_routed_pairs(
        filter_open_on_any_platform(events_with_state, failure_cap)
    ).withColumns(
        {
            "conversion_action": action_name(options),
            "already_closed": expr(is_closed_sql(failure_cap)),
        }
    )
    return pairs if options.any_platform else pairs.filter("NOT already_closed")
