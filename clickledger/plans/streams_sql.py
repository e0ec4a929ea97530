"""DuckDB SQL for the final results of the `streams` plans."""

from clickledger.plans.extraction_sql import WINDOW_START, events, originals, utc_date
from clickledger.plans.monitoring_sql import FAILURE_COUNTS
from clickledger.plans.rehearsals_sql import sync_attempts_sql
from clickledger.plans.uploads_sql import ITEM_OUTCOMES

INCREMENTAL_SYNC = sync_attempts_sql(
    events=events(loaded=f"conversion_time >= {WINDOW_START}", rank_first="loaded_at,")
)

STREAM_STATUS_COUNTS = f"""
SELECT {utc_date("sent_at")} AS sent_date, status, platform, event_type, count(*) AS attempts,
    sum(coalesce(conversion_value, 0)) AS total_value
FROM ledger WHERE sent_at IS NOT NULL GROUP BY ALL
"""

STREAM_RETRY_CAP_ALERTS = f"""
SELECT event_id, platform, family FROM ({FAILURE_COUNTS}) WHERE failures >= 3
"""

STREAM_LATEST_ORIGINALS = originals()

STREAM_UPLOAD_OUTCOMES = f"""
SELECT batch_id, idx, event_id, platform, status, message, received_at FROM ({ITEM_OUTCOMES})
"""
