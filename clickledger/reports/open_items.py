"""Reports on what is still open: now, in the past, and under other options."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from clickledger.functions.families import select_family_column
from clickledger.functions.utc import utc_day_number
from clickledger.operators.clicks import (
    IS_ROUTED,
    filter_attributable,
    route_to_platforms,
    with_users,
)
from clickledger.operators.eligibility import (
    add_delivery_state,
    is_closed_sql,
    platform_pairs,
    get_routed_pairs,
)
from clickledger.operators.events import (
    build_conversion_events,
    deduplicate_events,
    get_purchase_candidates,
)
from clickledger.operators.history import DELIVERY_KEY
from clickledger.operators.totals import aggregate_totals, aggregate_dense_totals
from clickledger.options import SyncOptions
from clickledger.reports.failures import failed_attempts
from clickledger.vocabulary import CONVERSION_TYPES, FAMILIES, PLATFORMS

_EPOCH = date(1970, 1, 1)


def delivery_funnel(events_with_state: DataFrame, failure_cap: int) -> DataFrame:
    """Count events by type, platform and outcome: no click ID, sent, exhausted or pending."""
    classified = platform_pairs(events_with_state).selectExpr(
        "*",
        f"""CASE WHEN ({IS_ROUTED}) IS NOT TRUE THEN 'no_click_id'
                 WHEN sent THEN 'sent'
                 WHEN failures >= {failure_cap} THEN 'exhausted'
                 ELSE 'pending' END AS fate""",
    )
    outcomes = ("no_click_id", "sent", "exhausted", "pending")
    return aggregate_totals(
        classified,
        ["event_type", "platform"],
        events="count(*)",
        **{outcome: f"count_if(fate = '{outcome}')" for outcome in outcomes},
        pending_value="sum(if(fate = 'pending', conversion_value, 0))",
    )


def pending_deliveries(events_with_state: DataFrame, failure_cap: int) -> DataFrame:
    """Return unsent routed event-platform pairs below the failure cap, with failure counts."""
    pending_pairs = get_routed_pairs(events_with_state).filter(
        f"NOT {is_closed_sql(failure_cap)}"
    )
    return pending_pairs.select(
        "event_id",
        "event_type",
        "user_id",
        "conversion_time",
        "conversion_value",
        "platform",
        "click_id",
        "failures",
    )


def _delivery_close_dates(
    ledger: DataFrame, failure_cap: int, undated: int
) -> DataFrame:
    """Return the day each delivery was sent or reached the failure cap.

    The result has one row per event ID and platform, with a `closes_<family>` column per family.
    Each task keeps only a delivery's first `failure_cap` failures before the window shuffle.
    """
    attempts = ledger.withColumn(
        "day", coalesce(utc_day_number("sent_at"), lit(undated))
    )
    sent = attempts.filter("status = 'sent'").select("event_id", "platform", "day")
    exhausted = (
        failed_attempts(attempts)
        .filter(col("event_type").isin(*CONVERSION_TYPES))
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(*DELIVERY_KEY).orderBy("day")),
        )
        .filter(f"number = {failure_cap}")
        .select(*DELIVERY_KEY, "day")
    )
    return aggregate_totals(
        sent.unionByName(exhausted, allowMissingColumns=True),
        ["event_id", "platform"],
        **{
            f"closes_{family}": f"min(day) FILTER (WHERE family IS NULL OR family = '{family}')"
            for family in FAMILIES
        },
    )


def daily_backlog(
    events: DataFrame,
    users: DataFrame,
    ledger: DataFrame,
    options: SyncOptions,
    start_date: date,
) -> DataFrame:
    """Compute the delivery backlog at each midnight from `start_date` to the run date.

    An event-platform pair is open for one contiguous date range: from the day after its event
    until it is sent, reaches the failure cap or leaves the lookback window. Pairs are aggregated
    by range before the ranges are exploded into days, so the cost per pair does not grow with the
    number of days. An attempt with a null `sent_at` is treated as preceding `start_date`.
    """
    start_day = (start_date - _EPOCH).days
    end_day = (options.run_time.date() - _EPOCH).days
    if start_day > end_day:
        raise ValueError(f"{start_date} is after the day of the run")
    close_dates = _delivery_close_dates(
        ledger, options.failure_cap, undated=start_day - 1
    )
    pairs = (
        route_to_platforms(filter_attributable(with_users(events, users)))
        .join(close_dates, ["event_id", "platform"], "left")
        .withColumn("closed_on", select_family_column("closes"))
        .withColumn("day", utc_day_number("conversion_time"))
        .selectExpr(
            "*",
            f"greatest(day + 1, {start_day}) AS opens",
            f"least(day + {options.lookback_days}, closed_on, {end_day}) AS ends",
        )
    )
    range_totals = aggregate_totals(
        pairs.filter("opens <= ends"),
        ["platform", "opens", "ends"],
        items="count(*)",
        value="sum(conversion_value)",
        oldest="min(conversion_time)",
    )
    daily_totals = aggregate_dense_totals(
        range_totals.selectExpr("*", "explode(sequence(opens, ends)) AS day"),
        {"day": sequence(lit(start_day), lit(end_day)), "platform": PLATFORMS},
        open_items="zeroifnull(sum(items))",
        open_value="zeroifnull(sum(value))",
        oldest_open="min(oldest)",
    )
    return daily_totals.selectExpr(
        "date_from_unix_date(day) AS backlog_date", "* EXCEPT (day)"
    )


def events_by_renewal_setting(
    trials: DataFrame, payments: DataFrame, since: datetime
) -> DataFrame:
    """Build events for both renewal settings, listing those that apply to a row in `settings`.

    Only subscriptions depend on the setting, so only they are emitted once per setting.
    """
    base_events = build_conversion_events(trials, payments, renewals=False, since=since)
    subscriptions = get_purchase_candidates(payments, renewals=True).filter(
        "family = 'subscription'"
    )
    return base_events.selectExpr(
        "*", "if(family = 'subscription', array(false), array(false, true)) AS settings"
    ).union(
        deduplicate_events(subscriptions, since).selectExpr(
            "*", "array(true) AS settings"
        )
    )


def option_sweep(
    trials: DataFrame,
    payments: DataFrame,
    users: DataFrame,
    states: DataFrame,
    run_time: datetime,
    lookbacks: Sequence[int] = (7, 30, 90),
    retry_limits: Sequence[int] = (0, 3, 5),
) -> DataFrame:
    """Compute the item count and value a run would deliver for each combination of options.

    Delivery state is computed once, for the longest lookback, and pre-aggregated by age and
    failure count. Combinations are evaluated on that small aggregate, so adding more is cheap.
    """
    lookbacks, retry_limits = sorted(set(lookbacks)), sorted(set(retry_limits))
    cutoffs = {days: run_time - timedelta(days=days) for days in lookbacks}
    events = events_by_renewal_setting(trials, payments, min(cutoffs.values()))
    shortest_lookback = coalesce(
        *(
            when(col("conversion_time") >= lit(cutoff), days)
            for days, cutoff in cutoffs.items()
        )
    )
    unsent = aggregate_totals(
        get_routed_pairs(add_delivery_state(events, users, states)).filter("NOT sent"),
        [
            "platform",
            "settings",
            "failures",
            shortest_lookback.alias("shortest_lookback"),
        ],
        items="count(*)",
        value="sum(conversion_value)",
    )
    due = (
        unsent.withColumn("renewals", explode("settings"))
        .withColumn("lookback_days", explode(lit(lookbacks)))
        .withColumn("max_retries", explode(lit(retry_limits)))
        .filter(
            "lookback_days >= shortest_lookback AND failures < greatest(max_retries, 1)"
        )
    )
    return aggregate_dense_totals(
        due,
        {
            "lookback_days": lookbacks,
            "max_retries": retry_limits,
            "renewals": (False, True),
            "platform": PLATFORMS,
        },
        items="zeroifnull(sum(items))",
        total_value="zeroifnull(sum(value))",
    )
