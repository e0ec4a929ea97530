"""DuckDB SQL equivalents of the `audits` plans."""

from clickledger.plans.extraction_sql import (
    ALL_ROUTED_PAIRS,
    FAMILY,
    UNSENT_REFUNDS,
    WINDOW_START,
    events,
    utc_date,
)

_SENT_CONVERSIONS = "FROM ledger WHERE status = 'sent' AND event_type <> 'refund'"
_DELIVERED_RETRACTIONS = (
    "FROM ledger WHERE event_type = 'refund' AND status IN ('retracted', 'sent')"
)

_REPORTED_CONVERSIONS = f"""
SELECT event_id, event_type, platform, conversion_time AS reported_time,
    coalesce(conversion_value, 0) AS reported_value
{_SENT_CONVERSIONS}
QUALIFY 1 = row_number() OVER (PARTITION BY event_id, event_type, platform
    ORDER BY reported_time DESC, reported_value DESC)
"""

MISSED_CONVERSIONS = f"""
SELECT * EXCLUDE (family, sent) FROM ({ALL_ROUTED_PAIRS})
WHERE conversion_time < {WINDOW_START} AND NOT sent AND failures < 3
"""

DUPLICATE_SENDS = f"""
SELECT event_id, event_type, platform, count(DISTINCT sent_at) AS sends,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    (sends - 1) * max(coalesce(conversion_value, 0)) AS excess_value
{_SENT_CONVERSIONS} AND sent_at IS NOT NULL
GROUP BY event_id, event_type, platform HAVING sends >= 2
"""

RETRACTION_AUDIT = f"""
WITH retractions AS (
    {_DELIVERED_RETRACTIONS}
    QUALIFY 1 = row_number() OVER (PARTITION BY event_id, platform
        ORDER BY conversion_time DESC, original_event_id DESC NULLS LAST)),
counted AS (
    SELECT *, count(original_event_id) OVER (PARTITION BY platform, original_event_id) AS sharing
    FROM retractions)
SELECT r.event_id, r.platform, r.original_event_id, count(o.event_id) = 0 AS original_missing,
    count(*) FILTER (o.conversion_time > r.conversion_time) > 0 AS original_later,
    count(*) FILTER (o.event_type = 'trial_start') > 0 AS original_is_trial,
    sharing AS refunds_on_original
FROM counted r LEFT JOIN ({_SENT_CONVERSIONS}) o ON o.platform = r.platform AND o.event_id = r.original_event_id
GROUP BY r.event_id, r.platform, r.original_event_id, sharing
"""

REFUND_ORIGINALS_AS_OF = f"""
SELECT r.event_id, r.platform, r.user_id, r.original_event_id, c.event_id AS prior_event_id,
    c.conversion_time AS prior_conversion_time,
    coalesce(c.event_id = r.original_event_id, false) AS same_original
FROM ({UNSENT_REFUNDS}) r LEFT JOIN ({_SENT_CONVERSIONS} AND conversion_value > 0) c
    ON c.user_id = r.user_id AND c.platform = r.platform AND c.conversion_time <= r.conversion_time
QUALIFY 1 = row_number() OVER (PARTITION BY r.event_id, r.platform
    ORDER BY c.conversion_time DESC, c.event_id DESC)
"""

REVENUE_RECONCILIATION = f"""
WITH expected AS (
    SELECT {utc_date("conversion_time")} AS conversion_date, platform, count(*) AS n,
        sum(conversion_value) AS value
    FROM ({ALL_ROUTED_PAIRS}) GROUP BY ALL),
reported AS (
    SELECT {utc_date("reported_time")} AS conversion_date, platform, count(*) AS n,
        sum(reported_value) AS value
    FROM ({_REPORTED_CONVERSIONS}) GROUP BY ALL)
SELECT conversion_date, platform,
    coalesce(expected.n, 0) AS expected_events, coalesce(expected.value, 0) AS expected_value,
    coalesce(reported.n, 0) AS reported_events, coalesce(reported.value, 0) AS reported_value
FROM expected FULL JOIN reported USING (conversion_date, platform)
"""

LEDGER_SOURCE_MISMATCHES = f"""
SELECT event_id, event_type, platform,
    CASE WHEN family IS NULL THEN 'missing' WHEN conversion_value <> reported_value THEN 'value'
        WHEN conversion_time <> reported_time THEN 'time' END AS problem,
    reported_time, reported_value, conversion_time AS source_time, conversion_value AS source_value
FROM ({_REPORTED_CONVERSIONS}) LEFT JOIN ({events(renewals=True)}) USING (event_id, event_type)
WHERE problem IS NOT NULL
"""

NET_REPORTED_VALUE = f"""
SELECT platform, event_type, date_trunc('month', {utc_date("reported_time")})::date AS month_start,
    count(*) AS reported_events, sum(value) AS reported_value,
    count(*) FILTER (withdrawn) AS withdrawn_events,
    coalesce(sum(value) FILTER (withdrawn), 0) AS withdrawn_value,
    coalesce(sum(value) FILTER (NOT withdrawn), 0) AS net_value
FROM (
    SELECT *, reported_value AS value,
        EXISTS ({_DELIVERED_RETRACTIONS} AND platform = r.platform AND original_event_id = r.event_id)
            AS withdrawn
    FROM ({_REPORTED_CONVERSIONS}) r)
GROUP BY ALL
"""

EVENT_ID_COLLISIONS = f"""
SELECT p.event_id, p.event_type, p.user_id, p.conversion_time, p.conversion_value, p.platform,
    min(l.event_type) AS blocked_by
FROM ({ALL_ROUTED_PAIRS}) p JOIN (SELECT *, {FAMILY} AS family FROM ledger WHERE status = 'sent') l
    ON l.event_id = p.event_id AND l.platform = p.platform
GROUP BY ALL HAVING count(*) FILTER (l.family = p.family) = 0
"""
