"""DuckDB SQL equivalents of the `upkeep` plans."""

from clickledger.plans.extraction_sql import FAMILY_OR_TYPE, WINDOW_START, utc_date
from clickledger.plans.monitoring_sql import FAILED_ATTEMPTS, OUTAGE_PERIODS


def _data_quality_sql(table: str, key: str, time_col: str | None = None) -> str:
    valid_rows = (
        f"FROM {table} WHERE {key} IS NOT NULL AND {time_col or key} IS NOT NULL"
    )
    compare_cols = "* EXCLUDE (loaded_at)" if time_col else "*"
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
        (SELECT count(*) FROM {table}) - (SELECT count(*) {valid_rows}) AS quarantined_rows,
        (SELECT count(*) {valid_rows}) - (SELECT count(*) FROM (SELECT DISTINCT * {valid_rows}))
            AS exact_repeats,
        (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT {compare_cols} {valid_rows})
            GROUP BY {key} HAVING count(*) > 1)) AS conflicting_keys
    """


SOURCE_VALIDATION = f"""
{_data_quality_sql("trials", "event_id", "trial_started_at")}
UNION ALL {_data_quality_sql("payments", "payment_id", "payment_at")}
UNION ALL {_data_quality_sql("user_profiles", "user_id")}
UNION ALL {_data_quality_sql("attribution", "user_id")}
"""

LEDGER_LOAD = f"""
SELECT {utc_date("sent_at")} AS sent_date, event_type, platform, status, count(*) AS attempts
FROM ledger GROUP BY ALL
"""

DELIVERY_STATE_MERGE = f"""
SELECT event_id, platform, {FAMILY_OR_TYPE} AS family, count(*) AS attempts,
    count(*) FILTER (status = 'failed') AS failures, bool_or(status = 'sent') AS has_sent,
    bool_or(status = 'retracted') AS has_retracted, max(sent_at) AS last_attempt_at
FROM ledger GROUP BY ALL
"""

LEDGER_ARCHIVE = f"""
SELECT store, platform, status, count(*) AS attempts
FROM (
    SELECT *, CASE WHEN status = 'failed' AND sent_at < {WINDOW_START} AND EXISTS (
        FROM ledger s WHERE s.event_id = l.event_id AND s.platform = l.platform
            AND s.status = 'sent') THEN 'archive' ELSE 'live' END AS store
    FROM ledger l)
GROUP BY ALL
"""

EXHAUSTED_DELIVERIES = f"""
SELECT event_id, platform, family, count(*) AS failures, min(sent_at) AS first_failed_at,
    max(sent_at) AS last_failed_at,
    first(error_message ORDER BY sent_at DESC NULLS LAST, error_message DESC NULLS LAST)
        AS last_error
FROM ({FAILED_ATTEMPTS})
    ANTI JOIN (FROM ledger WHERE status IN ('sent', 'retracted')) USING (event_id, platform)
GROUP BY event_id, platform, family HAVING count(*) >= 3
"""

OUTAGE_REQUEUE = f"""
SELECT event_id, f.platform, family, count(*) AS failures, count(first_day) AS excused_failures,
    max(conversion_time) >= {WINDOW_START} AS inside_lookback
FROM (FROM ({FAILED_ATTEMPTS})
        SEMI JOIN ({EXHAUSTED_DELIVERIES}) USING (event_id, platform, family)) f
    LEFT JOIN ({OUTAGE_PERIODS}) o
        ON f.platform = o.platform AND {utc_date("sent_at")} BETWEEN first_day AND last_day
GROUP BY event_id, f.platform, family HAVING count(*) - count(first_day) < 3
"""

LEDGER_APPEND_DEFAULTS = """
SELECT * REPLACE ('USD' AS currency_code, sent_at AS created_at) FROM (
    (FROM ledger LIMIT 0)
    UNION ALL BY NAME
    SELECT event_id, event_type, platform, conversion_time, status, 0 AS conversion_value,
        TIMESTAMPTZ '2025-07-01 00:00:00+00' AS sent_at
    FROM ledger
    UNION ALL BY NAME
    SELECT i.* EXCLUDE (batch_id, idx, requested_at), 'failed' AS status,
        if(length(body) > 1000, body[:997] || '...', body) AS api_response,
        if(length(exception_text) > 2000, exception_text[:1997] || '...', exception_text)
            AS error_message,
        TIMESTAMPTZ '2025-07-01 01:00:00+00' AS sent_at
    FROM upload_items i JOIN upload_responses USING (batch_id)
    WHERE exception_text IS NOT NULL OR http_status > 200)
"""

# The columns of `ledger_compaction` that do not depend on the file layout.
ATTEMPTS_PER_DAY = """
SELECT timezone('UTC', sent_at)::date AS sent_date, count(*) AS attempts,
    count(*) FILTER (status = 'failed') AS failures, count(DISTINCT event_id) AS events
FROM ledger GROUP BY ALL
"""
