"""DuckDB SQL for the holdout sets of the `scoring` plans, with every column except the score."""

from clickledger.plans.extraction_sql import CONVERSION_EVENTS, WINDOW_START

_IN_HOLDOUT_WINDOW = """conversion_time >= TIMESTAMPTZ '2025-05-15 00:00:00+00'
    AND conversion_time < TIMESTAMPTZ '2025-06-17 00:00:00+00'"""

HELD_OUT_DELIVERIES = f"""
SELECT event_id, event_type, platform, (count(*) FILTER (status = 'sent') = 0)::int AS label
FROM ledger WHERE event_type <> 'refund' GROUP BY event_id, event_type, platform
HAVING min(conversion_time) >= {WINDOW_START}
    AND (label = 0 OR count(*) FILTER (status = 'failed') >= 3)
"""


def _first_events_sql(condition: str) -> str:
    return f"""
    FROM ({CONVERSION_EVENTS}) WHERE user_id IS NOT NULL AND {condition}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY conversion_time, event_id, event_type)
    """


HELD_OUT_FIRST_PURCHASES = f"""
SELECT user_id, event_id, EXISTS (
    FROM payments p WHERE p.user_id = e.user_id AND payment_type IN ('refund', 'order_refund')
        AND amount < 0 AND payment_at > conversion_time
        AND payment_at <= conversion_time + INTERVAL 336 HOURS)::int AS label
FROM ({_first_events_sql("family <> 'trial'")}) e WHERE {_IN_HOLDOUT_WINDOW}
"""

HELD_OUT_TRIALS = f"""
SELECT user_id, conversion_time AS trial_started_at, EXISTS (
    FROM ({CONVERSION_EVENTS}) s WHERE s.user_id = e.user_id AND s.family = 'subscription'
        AND s.conversion_time BETWEEN e.conversion_time
            AND e.conversion_time + INTERVAL 336 HOURS)::int AS label
FROM ({_first_events_sql("family = 'trial'")}) e WHERE {_IN_HOLDOUT_WINDOW}
"""
