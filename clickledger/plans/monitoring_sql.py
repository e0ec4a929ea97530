"""DuckDB SQL equivalents of the `monitoring` plans, excluding the approximate ones."""

from clickledger.plans.extraction_sql import BOTH_PLATFORMS, FAMILY_OR_TYPE, utc_date


def summary(attempts_sql: str) -> str:
    """Build SQL that counts a run's sent, retracted and failed attempts per platform."""
    return f"""
    SELECT platform, count(*) FILTER (status = 'sent') AS sent,
        count(*) FILTER (status = 'retracted') AS retracted,
        count(*) FILTER (status = 'failed') AS failed
    FROM {BOTH_PLATFORMS} LEFT JOIN ({attempts_sql}) USING (platform) GROUP BY platform
    """


FAILED_ATTEMPTS = (
    f"SELECT *, {FAMILY_OR_TYPE} AS family FROM ledger WHERE status = 'failed'"
)

LEDGER_STATUS_REPORT = """
SELECT status, platform, event_type, count(*) AS attempts
FROM ledger WHERE sent_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' GROUP BY ALL ORDER BY ALL
"""

RECENT_FAILURES = f"""
SELECT event_id, event_type, platform, error_message, sent_at FROM ({FAILED_ATTEMPTS})
ORDER BY sent_at DESC NULLS LAST, event_id, platform, event_type, error_message NULLS LAST LIMIT 20
"""

FAILURE_COUNTS = f"""
SELECT event_id, platform, family, count(*) AS failures FROM ({FAILED_ATTEMPTS}) GROUP BY ALL
"""

RUN_HISTORY = f"""
WITH instants AS (
    SELECT sent_at, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (ORDER BY sent_at) AS pause
    FROM (SELECT DISTINCT sent_at FROM ledger WHERE sent_at IS NOT NULL)),
runs AS (
    SELECT sent_at, max(sent_at) FILTER (pause IS NULL OR pause > 1800000000)
        OVER (ORDER BY sent_at) AS run_start
    FROM instants)
SELECT run_start, platforms.platform, max(sent_at) AS run_end,
    count(*) FILTER (l.platform = platforms.platform AND status = 'sent') AS sent,
    count(*) FILTER (l.platform = platforms.platform AND status = 'retracted') AS retracted,
    count(*) FILTER (l.platform = platforms.platform AND status = 'failed') AS failed
FROM runs JOIN ledger l USING (sent_at), {BOTH_PLATFORMS}
GROUP BY run_start, platforms.platform
"""

_LATEST_ATTEMPTS = (
    f"FROM ledger WHERE sent_at >= (SELECT max(run_start) FROM ({RUN_HISTORY}))"
)

RUN_SUMMARY = f"""
SELECT *, (sum(failed) OVER ())::bigint AS total_failed FROM ({summary(_LATEST_ATTEMPTS)})
"""

RETRY_OUTCOMES = """
WITH numbered AS (
    SELECT *, status <> 'failed' AS success, row_number() OVER (
        PARTITION BY event_id, event_type, platform ORDER BY sent_at NULLS FIRST, success) AS n
    FROM ledger WHERE status IN ('failed', 'sent', 'retracted')),
kept AS (
    FROM numbered
    QUALIFY n <= coalesce(
        min(n) FILTER (success) OVER (PARTITION BY event_id, event_type, platform), n))
SELECT platform, n::int AS attempt_no, count(*) AS attempts,
    count(*) FILTER (success) AS successes, successes / attempts AS success_rate
FROM kept GROUP BY platform, n
"""

FAILURE_REASONS = """
SELECT platform,
    regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g')
        AS reason,
    count(*) AS failures, count(DISTINCT event_id) AS events,
    min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM ledger WHERE status = 'failed' GROUP BY ALL
"""

OUTAGE_PERIODS = f"""
WITH bad_days AS (
    SELECT platform, {utc_date("sent_at")} AS day, count(*) AS attempts,
        count(*) FILTER (status = 'failed') AS failures
    FROM ledger WHERE sent_at IS NOT NULL GROUP BY ALL HAVING failures > attempts / 2),
marked AS (
    SELECT *, day - lag(day) OVER (PARTITION BY platform ORDER BY day) AS step FROM bad_days),
periods AS (
    SELECT *, max(day) FILTER (step IS DISTINCT FROM 1)
        OVER (PARTITION BY platform ORDER BY day) AS first_day
    FROM marked)
SELECT platform, first_day, max(day) AS last_day, sum(attempts)::bigint AS attempts,
    sum(failures)::bigint AS failures
FROM periods GROUP BY platform, first_day
"""
