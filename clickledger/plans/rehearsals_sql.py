"""DuckDB SQL equivalents of the `rehearsals` plans."""

from clickledger.plans import extraction_sql as due
from clickledger.plans.extraction_sql import BOTH_PLATFORMS, FAMILY_OR_TYPE, RUN_TIME
from clickledger.plans.messages_sql import EPOCH_SECONDS
from clickledger.plans.monitoring_sql import OUTAGE_PERIODS, summary
from clickledger.plans.upkeep_sql import OUTAGE_REQUEUE
from clickledger.plans.uploads_sql import UNANSWERED_UPLOADS

EMPTY_LEDGER = "(FROM ledger WHERE false)"

_STUB_SENDER_ERROR = f"CASE WHEN {EPOCH_SECONDS} % 10 = 0 THEN 'time: rejected' END"
_OUTAGE_ERROR = f"""CASE WHEN platform = 'google_ads' THEN {_STUB_SENDER_ERROR}
    WHEN event_type = 'refund' THEN 'timeout' ELSE 'CAPI request timed out' END"""


def _attempts_sql(items: str, run_time: str, error: str, currency: str = "USD") -> str:
    return f"""
    SELECT event_id, event_type, platform, click_id, conversion_time, conversion_value,
        conversion_action, '{currency}' AS currency_code,
        CASE WHEN problem IS NOT NULL THEN 'failed' WHEN event_type = 'refund' THEN 'retracted'
            ELSE 'sent' END AS status,
        CASE WHEN problem IS NULL THEN 'OK' END AS api_response, problem AS error_message,
        original_event_id, user_id, {run_time} AS sent_at, {run_time} AS created_at
    FROM (SELECT *, {error} AS problem FROM ({items}))
    WHERE platform = 'microsoft_ads' OR (platform = 'google_ads'
        AND conversion_action IN (SELECT action_name FROM action_catalog))
    """


def _conversion_items_sql(pending: str) -> str:
    return f"SELECT *, NULL::varchar AS original_event_id FROM ({pending})"


def _retraction_items_sql(due_retractions: str) -> str:
    return f"SELECT *, original_conversion_action AS conversion_action FROM ({due_retractions})"


def sync_attempts_sql(
    ledger: str = "ledger",
    run_time: str = RUN_TIME,
    loaded: str = "true",
    error: str = _STUB_SENDER_ERROR,
    events: str | None = None,
) -> str:
    """Return SQL for the rows that a full sync at `run_time` appends to `ledger`."""
    window_start = f"{run_time} - INTERVAL 720 HOURS"
    recent_events = f"FROM ({events or due.events(loaded=loaded)}) WHERE conversion_time >= {window_start}"
    conversions = _conversion_items_sql(
        due.pending(due.event_platform_pairs_sql(recent_events, ledger))
    )
    retractions = _retraction_items_sql(
        due.due_retractions_sql(due.refund_pairs_sql("halfway", window_start, loaded))
    )
    return f"""
    WITH conversions AS MATERIALIZED ({_attempts_sql(conversions, run_time, error)}),
        halfway AS MATERIALIZED (FROM {ledger} UNION ALL FROM conversions)
    FROM conversions UNION ALL ({_attempts_sql(retractions, run_time, error)})
    """


SYNC_CONVERSIONS = _attempts_sql(
    _conversion_items_sql(due.PENDING_DELIVERIES), RUN_TIME, _STUB_SENDER_ERROR
)
SYNC_REFUNDS = _attempts_sql(
    _retraction_items_sql(due.UNSENT_REFUNDS), RUN_TIME, _STUB_SENDER_ERROR
)
SYNC_RESTART = sync_attempts_sql()
DIGESTED_SYNC = sync_attempts_sql()
SYNC_SOUND_FAMILIES = sync_attempts_sql()
SYNC_PLATFORM_OUTAGE = sync_attempts_sql(error=_OUTAGE_ERROR)
FIRST_SYNC = (
    f"SELECT *, DATE '2025-07-01' AS sent_date FROM ({sync_attempts_sql(EMPTY_LEDGER)})"
)

FULL_SYNC = f"""
SELECT *, (sum(failed) OVER ())::bigint AS total_failed FROM ({summary(sync_attempts_sql())})
"""

SYNC_FAMILY_REPORT = f"""
WITH halfway AS MATERIALIZED (FROM ledger UNION ALL ({SYNC_CONVERSIONS})),
fates AS (
    SELECT event_type, platform, 'due' AS fate FROM ({due.PENDING_DELIVERIES})
    UNION ALL
    SELECT event_type, platform, 'due' FROM ({due.due_retractions_sql(due.refund_pairs_sql("halfway"))})
    UNION ALL
    SELECT event_type, platform, status FROM ({sync_attempts_sql()}))
SELECT family, platform, count(*) FILTER (fate = 'due') AS due,
    due - count(*) FILTER (fate <> 'due') AS held_back,
    count(*) FILTER (fate IN ('sent', 'retracted')) AS accepted,
    count(*) FILTER (fate = 'failed') AS failed
FROM unnest(['trial', 'subscription', 'document', 'chat', 'refund']) AS families(family)
    CROSS JOIN {BOTH_PLATFORMS}
    LEFT JOIN (SELECT *, {FAMILY_OR_TYPE} AS family FROM fates) USING (family, platform)
GROUP BY family, platform
"""

_REQUEUED_ITEMS = f"""
WITH failures AS (SELECT *, {FAMILY_OR_TYPE} AS family FROM ledger WHERE status = 'failed'),
unexcused AS (
    FROM failures f WHERE NOT EXISTS (
        FROM ({OUTAGE_PERIODS}) o WHERE o.platform = f.platform
            AND {due.utc_date("f.sent_at")} BETWEEN first_day AND last_day)),
offers AS (
    SELECT *, {FAMILY_OR_TYPE} AS family, requested_at AS offered_at
    FROM upload_items SEMI JOIN ({UNANSWERED_UPLOADS}) USING (batch_id, idx)
    UNION ALL BY NAME
    SELECT *, sent_at AS offered_at
    FROM failures SEMI JOIN ({OUTAGE_REQUEUE}) USING (event_id, platform, family)),
items AS (
    FROM offers QUALIFY 1 = row_number() OVER (PARTITION BY event_id, platform, family
        ORDER BY offered_at DESC, conversion_time DESC, conversion_value DESC, event_type DESC,
            click_id DESC, conversion_action DESC, original_event_id DESC, user_id DESC))
SELECT * REPLACE (coalesce(conversion_value, 0) AS conversion_value) FROM items i
WHERE if(event_type = 'refund', original_event_id IS NOT NULL, click_id <> '')
    AND 3 > (SELECT count(*) FROM unexcused u
        WHERE u.event_id = i.event_id AND u.platform = i.platform AND u.family = i.family)
"""
REQUEUED_SYNC = _attempts_sql(_REQUEUED_ITEMS, RUN_TIME, _STUB_SENDER_ERROR)

_BACKFILL_EVENTS = f"""
SELECT * FROM ({due.events(renewals=True)})
WHERE conversion_time >= TIMESTAMPTZ '2025-04-02 00:00:00+00'
"""
BACKFILL_SYNC = _attempts_sql(
    _conversion_items_sql(
        due.pending(due.event_platform_pairs_sql(_BACKFILL_EVENTS), cap=5)
    ),
    RUN_TIME,
    _STUB_SENDER_ERROR,
    "EUR",
)


def _daily_run_sql(ledger: str, day: str) -> str:
    run_time = f"TIMESTAMPTZ '{day} 00:00:00+00'"
    return sync_attempts_sql(ledger, run_time, loaded=f"loaded_at < {run_time}")


DAILY_SYNC_SERIES = f"""
WITH start AS (FROM ledger WHERE sent_at IS NULL OR sent_at < TIMESTAMPTZ '2025-06-28 00:00:00+00'),
    day1 AS MATERIALIZED ({_daily_run_sql("start", "2025-06-29")}),
    after1 AS (FROM start UNION ALL FROM day1),
    day2 AS MATERIALIZED ({_daily_run_sql("after1", "2025-06-30")}),
    after2 AS (FROM after1 UNION ALL FROM day2),
    day3 AS MATERIALIZED ({_daily_run_sql("after2", "2025-07-01")})
FROM day1 UNION ALL FROM day2 UNION ALL FROM day3
"""


def due_counts_sql(items: str) -> str:
    """Return SQL that counts distinct events and per-platform items for each family."""
    return f"""
    SELECT family, count(DISTINCT event_id) AS events,
        count(*) FILTER (platform = 'google_ads') AS google_items,
        count(*) FILTER (platform = 'microsoft_ads') AS microsoft_items
    FROM unnest(['trial', 'subscription', 'document', 'chat', 'refund']) AS families(family)
        LEFT JOIN (SELECT *, {FAMILY_OR_TYPE} AS family FROM ({items})) USING (family)
    GROUP BY family
    """


PENDING_WITHOUT_LEDGER = due.pending(
    due.event_platform_pairs_sql(due.RECENT_EVENTS, EMPTY_LEDGER)
)

DRY_RUN = due_counts_sql(due.DUE_ITEMS)
DRY_RUN_WITHOUT_LEDGER = due_counts_sql(PENDING_WITHOUT_LEDGER)

DRY_RUN_PREVIEW = f"""
SELECT {FAMILY_OR_TYPE} AS family, platform,
    (row_number() OVER (PARTITION BY family, platform ORDER BY conversion_time, event_id))::int
        AS preview_rank,
    event_id, click_id, conversion_value
FROM ({due.PENDING_DELIVERIES}) QUALIFY preview_rank <= 3
"""
