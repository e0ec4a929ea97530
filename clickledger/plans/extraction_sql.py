"""DuckDB SQL equivalents of the `extraction` plans, and fragments shared with other SQL modules."""

RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
WINDOW_START = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"
BOTH_PLATFORMS = "unnest(['google_ads', 'microsoft_ads']) AS platforms(platform)"

FAMILY = """CASE WHEN event_type = 'trial_start' THEN 'trial'
    WHEN event_type IN ('monthly_subscription', 'yearly_subscription') THEN 'subscription'
    WHEN event_type = 'document_purchase' THEN 'document'
    WHEN event_type = 'chat_purchase' THEN 'chat' END"""
FAMILY_OR_TYPE = f"coalesce({FAMILY}, event_type)"


def utc_date(timestamp_expr: str) -> str:
    """Build a SQL expression that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS date)"


def events(renewals: bool = False, loaded: str = "true", rank_first: str = "") -> str:
    """Build SQL for deduplicated conversion events from rows matching the `loaded` predicate."""
    return f"""
    SELECT event_id, family, event_type, user_id, conversion_time, conversion_value
    FROM (
        SELECT *, {FAMILY} AS family FROM (
            SELECT event_id, 'trial_start' AS event_type, user_id,
                trial_started_at AS conversion_time, 0::double AS conversion_value, loaded_at
            FROM trials
            UNION ALL
            SELECT payment_id,
                CASE WHEN payment_source = 'subscription' AND (payment_type = 'initial_subscription'
                        OR ({renewals} AND payment_type = 'renewal'))
                    THEN CASE billing_frequency WHEN 'annual' THEN 'yearly_subscription'
                        ELSE 'monthly_subscription' END
                    WHEN payment_source = 'order' AND payment_type = 'order'
                    THEN CASE plan_code WHEN '10' THEN 'chat_purchase' ELSE 'document_purchase' END
                END,
                user_id, payment_at, amount, loaded_at
            FROM payments WHERE payment_status = 'completed' AND amount > 0))
    WHERE event_id IS NOT NULL AND conversion_time IS NOT NULL AND family IS NOT NULL AND {loaded}
    QUALIFY 1 = row_number() OVER (PARTITION BY event_id, family ORDER BY {rank_first}
        conversion_time DESC, conversion_value DESC, user_id DESC NULLS LAST, event_type DESC)
    """


CONVERSION_EVENTS = events()
RECENT_EVENTS = (
    f"SELECT * FROM ({CONVERSION_EVENTS}) WHERE conversion_time >= {WINDOW_START}"
)

PERSONAL_COLUMNS_SQL = "email, first_name, last_name, city, state, country, zip_code"


def _max_row_per_user_sql(table: str, columns: str) -> str:
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in columns.split(", "))
    return f"""SELECT * FROM {table} WHERE user_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY {order_by})"""


PROFILE_ROWS = _max_row_per_user_sql(
    "user_profiles", f"conversion_gclid, conversion_msclkid, {PERSONAL_COLUMNS_SQL}"
)
ATTRIBUTION_ROWS = _max_row_per_user_sql(
    "attribution", "first_touch_gclid, first_touch_msclkid"
)
USER_ROWS = (
    f"SELECT * FROM ({PROFILE_ROWS}) FULL JOIN ({ATTRIBUTION_ROWS}) USING (user_id)"
)

RESOLVE_CLICK_IDS = f"""
SELECT user_id, coalesce(conversion_gclid, first_touch_gclid) AS gclid,
    coalesce(conversion_msclkid, first_touch_msclkid) AS msclkid
FROM ({USER_ROWS})
"""


def event_platform_pairs_sql(events_sql: str, ledger: str = "ledger") -> str:
    """Build SQL for every (event, platform) pair, with `click_id`, `sent` and `failures` columns."""
    return f"""
    SELECT e.*, platforms.platform,
        if(platforms.platform = 'google_ads', gclid, msclkid) AS click_id,
        EXISTS (FROM {ledger} l WHERE l.event_id = e.event_id AND l.platform = platforms.platform
            AND l.status = 'sent') AS sent,
        (SELECT count(*) FROM (SELECT *, {FAMILY} AS family FROM {ledger}) l
            WHERE l.event_id = e.event_id AND l.platform = platforms.platform
            AND l.family = e.family AND l.status = 'failed') AS failures
    FROM ({events_sql}) e LEFT JOIN ({RESOLVE_CLICK_IDS}) u ON e.user_id = u.user_id,
        {BOTH_PLATFORMS}
    """


RECENT_PAIRS = event_platform_pairs_sql(RECENT_EVENTS)
ALL_ROUTED_PAIRS = f"SELECT * FROM ({event_platform_pairs_sql(CONVERSION_EVENTS)}) WHERE click_id <> ''"

ACTION_NAME = """format(if(platform = 'google_ads', '{} DWH', 'UET {}'), CASE event_type
    WHEN 'trial_start' THEN 'Trial Start'
    WHEN 'monthly_subscription' THEN 'Monthly Subscription'
    WHEN 'yearly_subscription' THEN 'Yearly Subscription'
    WHEN 'document_purchase' THEN 'Document Purchase'
    WHEN 'chat_purchase' THEN 'Chat Purchase' END)"""

_DELIVERY_COLUMNS_SQL = f"""event_id, event_type, user_id, conversion_time, conversion_value, platform,
    click_id, {ACTION_NAME} AS conversion_action"""


def pending(pairs_sql: str, cap: int = 3) -> str:
    """Build SQL that filters an `event_platform_pairs_sql` query to pending deliveries."""
    return f"""SELECT {_DELIVERY_COLUMNS_SQL} FROM ({pairs_sql})
        WHERE click_id <> '' AND NOT sent AND (failures = 0 OR failures < {cap})"""


PENDING_DELIVERIES = pending(RECENT_PAIRS)

_PAIRS_OF_OPEN_EVENTS = f"""
SELECT * FROM ({RECENT_PAIRS})
QUALIFY bool_or(click_id IS NOT NULL AND NOT sent AND failures < 3)
    OVER (PARTITION BY event_id, family)
"""

PENDING_DELIVERIES_ANY_PLATFORM = f"""
SELECT {_DELIVERY_COLUMNS_SQL}, sent OR failures >= 3 AS already_closed
FROM ({_PAIRS_OF_OPEN_EVENTS}) WHERE click_id <> ''
"""

OPEN_EVENTS = f"""
SELECT DISTINCT event_id, family, event_type, user_id, conversion_time, conversion_value,
    gclid, msclkid
FROM ({_PAIRS_OF_OPEN_EVENTS}) JOIN ({RESOLVE_CLICK_IDS}) USING (user_id)
"""

ALL_CONVERSION_EVENTS = f"""
SELECT e.* EXCLUDE (family), {PERSONAL_COLUMNS_SQL}
FROM ({OPEN_EVENTS}) e LEFT JOIN ({PROFILE_ROWS}) p ON e.user_id = p.user_id
"""

UNSENT_TRIAL_STARTS = f"{ALL_CONVERSION_EVENTS} WHERE family = 'trial'"
UNSENT_SUBSCRIPTIONS = f"{ALL_CONVERSION_EVENTS} WHERE family = 'subscription'"
UNSENT_DOCUMENT_PURCHASES = f"{ALL_CONVERSION_EVENTS} WHERE family = 'document'"
UNSENT_CHAT_PURCHASES = f"{ALL_CONVERSION_EVENTS} WHERE family = 'chat'"


def originals(ledger: str = "ledger") -> str:
    """Build SQL for the latest sent conversion per user and platform."""
    return f"""
    SELECT user_id, platform, event_id, conversion_time, click_id, conversion_action, sent_at
    FROM {ledger} WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, platform
        ORDER BY conversion_time DESC, event_id DESC, sent_at DESC NULLS LAST,
            click_id DESC NULLS LAST, conversion_action DESC NULLS LAST)
    """


LATEST_SENT_CONVERSION = f"SELECT * EXCLUDE (sent_at) FROM ({originals()})"


def refunds(loaded: str = "true") -> str:
    """Build SQL for deduplicated refunds from payments matching the `loaded` predicate."""
    return f"""
    SELECT payment_id AS event_id, 'refund' AS family, 'refund' AS event_type, user_id,
        payment_at AS conversion_time, amount AS conversion_value
    FROM payments
    WHERE payment_type IN ('refund', 'order_refund') AND amount < 0
        AND payment_id IS NOT NULL AND payment_at IS NOT NULL AND {loaded}
    QUALIFY 1 = row_number() OVER (PARTITION BY payment_id
        ORDER BY payment_at DESC, amount DESC, user_id DESC NULLS LAST)
    """


def refund_pairs_sql(
    ledger: str = "ledger", since: str = WINDOW_START, loaded: str = "true"
) -> str:
    """Build SQL joining recent refunds to their original conversions, with `sent` and `failures`."""
    matching_attempts_sql = (
        f"FROM {ledger} l WHERE l.event_id = r.event_id AND l.platform = o.platform"
    )
    return f"""
    SELECT r.* EXCLUDE (family), o.event_id AS original_event_id, o.platform, o.click_id,
        o.conversion_time AS original_conversion_time,
        o.conversion_action AS original_conversion_action,
        EXISTS ({matching_attempts_sql} AND l.status IN ('sent', 'retracted')) AS sent,
        (SELECT count(*) {matching_attempts_sql} AND l.status = 'failed' AND l.event_type = 'refund')
            AS failures
    FROM ({refunds(loaded)}) r JOIN ({originals(ledger)}) o ON r.user_id = o.user_id
    WHERE r.conversion_time >= {since}
    """


def due_retractions_sql(pairs_sql: str) -> str:
    """Build SQL that filters a `refund_pairs_sql` query to pending retractions."""
    return f"SELECT * EXCLUDE (sent, failures) FROM ({pairs_sql}) WHERE NOT sent AND failures < 3"


UNSENT_REFUNDS = due_retractions_sql(refund_pairs_sql())

DUE_ITEMS = f"""
SELECT event_id, event_type, platform, 'conversion' AS kind, conversion_action AS action_name
FROM ({PENDING_DELIVERIES})
UNION ALL
SELECT event_id, event_type, platform, 'retraction', original_conversion_action
FROM ({UNSENT_REFUNDS}) WHERE platform IN ('google_ads', 'microsoft_ads')
"""
