"""DuckDB SQL equivalents of the `tuning` plans."""

from clickledger.plans import extraction_sql as due
from clickledger.plans.extraction_sql import BOTH_PLATFORMS
from clickledger.plans.messages_sql import (
    ADDRESS_IDENTIFIERS,
    EMAIL_IDENTIFIERS,
    with_hashed_email_sql,
)

DELIVERY_FUNNEL = f"""
SELECT event_type, platform, count(*) AS events,
    count(*) FILTER (NOT routed) AS no_click_id,
    count(*) FILTER (routed AND p.sent) AS sent,
    count(*) FILTER (routed AND NOT p.sent AND failures >= 3) AS exhausted,
    count(*) FILTER (routed AND NOT p.sent AND failures < 3) AS pending,
    coalesce(sum(conversion_value) FILTER (routed AND NOT p.sent AND failures < 3), 0)
        AS pending_value
FROM (SELECT *, coalesce(click_id, '') <> '' AS routed FROM ({due.RECENT_PAIRS})) p
GROUP BY event_type, platform
"""

DAILY_BACKLOG = f"""
WITH days AS (
    SELECT midnight::date AS backlog_date, epoch_us(midnight) AS t
    FROM generate_series(TIMESTAMP '2025-03-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)
        AS series(midnight)),
open_pairs AS (
    SELECT backlog_date, p.platform, p.conversion_time, p.conversion_value
    FROM days JOIN ({due.ALL_ROUTED_PAIRS}) p
            ON epoch_us(p.conversion_time) BETWEEN t - 30 * 86400000000 AND t - 1
        LEFT JOIN (SELECT *, {due.FAMILY} AS family FROM ledger) l
            ON l.event_id = p.event_id AND l.platform = p.platform
            AND (l.sent_at IS NULL OR epoch_us(l.sent_at) < t)
    GROUP BY backlog_date, p.event_id, p.family, p.platform, p.conversion_time, p.conversion_value
    HAVING count(*) FILTER (status = 'sent') = 0
        AND count(*) FILTER (status = 'failed' AND l.family = p.family) < 3)
SELECT backlog_date, platform, count(conversion_time) AS open_items,
    coalesce(sum(conversion_value), 0) AS open_value, min(conversion_time) AS oldest_open
FROM (FROM days, {BOTH_PLATFORMS}) LEFT JOIN open_pairs USING (backlog_date, platform)
GROUP BY backlog_date, platform
"""

OPTION_SWEEP = f"""
WITH combinations AS (
    FROM unnest([7, 30, 90]) AS lookbacks(lookback_days), unnest([0, 3, 5]) AS caps(max_retries),
        unnest([false, true]) AS settings(renewals), {BOTH_PLATFORMS}),
pairs AS (
    SELECT *, false AS renewals FROM ({due.event_platform_pairs_sql(due.events(renewals=False))})
    UNION ALL
    SELECT *, true FROM ({due.event_platform_pairs_sql(due.events(renewals=True))}))
SELECT c.*, count(event_id) AS items, coalesce(sum(conversion_value), 0) AS total_value
FROM combinations c LEFT JOIN pairs p
    ON p.renewals = c.renewals AND p.platform = c.platform AND click_id <> '' AND NOT sent
    AND (failures = 0 OR failures < max_retries)
    AND epoch_us(conversion_time) >= epoch_us({due.RUN_TIME}) - lookback_days * 86400000000
GROUP BY ALL
"""

LATE_ARRIVALS = """
WITH loads AS (
    SELECT 'trials' AS table_name, event_id AS id, trial_started_at AS time, loaded_at FROM trials
    UNION ALL
    SELECT 'payments', payment_id, payment_at, loaded_at FROM payments),
delays AS (
    SELECT table_name,
        greatest((epoch_us(loaded_at) - epoch_us(time)) // 86400000000, 0)::int AS delay_days
    FROM loads WHERE id IS NOT NULL AND time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY table_name, id ORDER BY loaded_at, time))
SELECT DISTINCT table_name, delay_days,
    count(*) OVER (PARTITION BY table_name, delay_days) AS events,
    cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS cumulative_share
FROM delays
"""

CLICK_ID_COVERAGE = f"""
WITH ids AS (
    SELECT platform, if(platform = 'google_ads', conversion_gclid, conversion_msclkid) AS latest,
        if(platform = 'google_ads', first_touch_gclid, first_touch_msclkid) AS earliest
    FROM ({due.USER_ROWS}), {BOTH_PLATFORMS})
SELECT platform, CASE WHEN latest <> '' THEN 'conversion'
        WHEN latest IS NULL AND earliest <> '' THEN 'first_touch'
        WHEN latest = '' AND earliest <> '' THEN 'hidden' ELSE 'none' END AS origin,
    count(*) AS users, count(*) / (SELECT count(*) FROM ({due.USER_ROWS})) AS user_share
FROM ids GROUP BY platform, origin
"""

IDENTIFIER_COVERAGE = f"""
SELECT platform, event_type, count(*) AS items, count(DISTINCT user_id) AS users,
    count(*) FILTER (email) AS with_email, count(*) FILTER (address) AS with_address,
    count(*) FILTER (NOT email AND NOT address) AS click_only
FROM (
    SELECT *, user_id IN (SELECT user_id FROM ({EMAIL_IDENTIFIERS})) AS email,
        platform = 'google_ads' AND user_id IN (SELECT user_id FROM ({ADDRESS_IDENTIFIERS}))
            AS address
    FROM ({due.PENDING_DELIVERIES}))
GROUP BY platform, event_type
"""

SHARED_CLICK_IDS = f"""
SELECT platform, if(platform = 'google_ads', gclid, msclkid) AS click_id,
    count(DISTINCT user_id) AS users, min(user_id) AS first_user_id,
    count(event_id) AS conversions, coalesce(sum(conversion_value), 0) AS total_value
FROM ({due.RESOLVE_CLICK_IDS}) LEFT JOIN ({due.CONVERSION_EVENTS}) USING (user_id), {BOTH_PLATFORMS}
WHERE click_id <> '' GROUP BY platform, click_id HAVING users >= 2
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE clicks AS (
    SELECT user_id, conversion_gclid AS gclid, conversion_msclkid AS msclkid FROM user_profiles
    UNION SELECT user_id, first_touch_gclid, first_touch_msclkid FROM attribution),
tokens AS (
    SELECT user_id, 'email' AS sort, hashed_email AS token
    FROM ({with_hashed_email_sql("FROM user_profiles")}) WHERE hashed_email IS NOT NULL
    UNION SELECT user_id, 'google', gclid FROM clicks WHERE length(gclid) >= 20
    UNION SELECT user_id, 'microsoft', msclkid FROM clicks WHERE length(msclkid) >= 20),
spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY sort, token) AS hub
    FROM tokens WHERE user_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT user_id AS here, hub AS there FROM spokes UNION SELECT hub, user_id FROM spokes),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM clicks WHERE user_id IS NOT NULL
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id WHERE there > origin)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id)
"""
