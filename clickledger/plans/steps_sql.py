"""DuckDB SQL equivalents of the `steps` plans."""

from clickledger.plans import extraction_sql as due
from clickledger.plans import messages_sql, rehearsals_sql
from clickledger.plans.uploads_sql import RECORD_UPLOAD_OUTCOMES

SOURCE_SCAN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows, count(DISTINCT user_id) AS users
        FROM {table}"""
    for table in ("trials", "payments", "user_profiles", "attribution", "ledger")
)

TRIAL_EVENTS = f"FROM ({due.CONVERSION_EVENTS}) WHERE family = 'trial'"
SUBSCRIPTION_EVENTS = f"FROM ({due.CONVERSION_EVENTS}) WHERE family = 'subscription'"
DOCUMENT_EVENTS = f"FROM ({due.CONVERSION_EVENTS}) WHERE family = 'document'"
CHAT_EVENTS = f"FROM ({due.CONVERSION_EVENTS}) WHERE family = 'chat'"
LOOKBACK_FILTER = due.RECENT_EVENTS


def _enrich_events_sql(users: str) -> str:
    return f"FROM ({due.RECENT_EVENTS}) LEFT JOIN ({users}) USING (user_id)"


ENRICH_USERS = _enrich_events_sql(due.PROFILE_ROWS)
ENRICH_ATTRIBUTION = _enrich_events_sql(due.ATTRIBUTION_ROWS)
ATTRIBUTABLE_EVENTS = f"""
{_enrich_events_sql(due.RESOLVE_CLICK_IDS)} WHERE coalesce(gclid, msclkid) IS NOT NULL
"""

_ROUTED_PAIRS = f"FROM ({due.RECENT_PAIRS}) WHERE click_id <> ''"

PLATFORM_FANOUT = f"SELECT * EXCLUDE (sent, failures) {_ROUTED_PAIRS}"
EXCLUDE_SENT = f"SELECT * EXCLUDE (sent) {_ROUTED_PAIRS} AND NOT sent"
EXCLUDE_EXHAUSTED = f"SELECT * EXCLUDE (failures) {_ROUTED_PAIRS} AND failures < 3"
OPEN_ON_ANY_PLATFORM = due.OPEN_EVENTS
NO_LEDGER_MODE = rehearsals_sql.PENDING_WITHOUT_LEDGER

PENDING_COUNTS = rehearsals_sql.due_counts_sql(f"""
SELECT event_id, event_type, platform FROM ({due.PENDING_DELIVERIES_ANY_PLATFORM})
UNION ALL SELECT event_id, event_type, platform FROM ({due.DUE_ITEMS}) WHERE kind = 'retraction'
""")

MAP_ACTION_NAMES = f"""
SELECT event_id, event_type, platform, {due.ACTION_NAME} AS conversion_action {_ROUTED_PAIRS}
"""

PII_PROJECTION = f"""
SELECT event_id, event_type, platform, anyone.email,
    google.first_name, google.last_name, google.city, google.state, google.country, google.zip_code
FROM ({due.PENDING_DELIVERIES}) p
    LEFT JOIN ({due.PROFILE_ROWS}) anyone ON anyone.user_id = p.user_id
    LEFT JOIN ({due.PROFILE_ROWS}) google ON google.user_id = p.user_id AND platform = 'google_ads'
"""

HASH_USER_NAMES = f"""
SELECT user_id, {messages_sql.hash_name_sql("first_name")} AS hashed_first_name,
    {messages_sql.hash_name_sql("last_name")} AS hashed_last_name
FROM user_profiles
"""

NORMALIZE_ADDRESSES = (
    f"SELECT user_id, {messages_sql.ADDRESS_COLUMNS_SQL} FROM user_profiles"
)

_MATCHED_REFUNDS = f"FROM ({due.refund_pairs_sql()})"

REFUND_EVENTS = due.refunds()
MATCH_REFUND_ORIGINALS = f"SELECT * EXCLUDE (sent, failures) {_MATCHED_REFUNDS}"
EXCLUDE_RETRACTED = f"SELECT * EXCLUDE (sent) {_MATCHED_REFUNDS} WHERE NOT sent"
EXCLUDE_EXHAUSTED_REFUNDS = (
    f"SELECT * EXCLUDE (failures) {_MATCHED_REFUNDS} WHERE failures < 3"
)

REFUND_ROUTING = f"""
SELECT event_id, event_type, user_id, conversion_time, conversion_value, platform, click_id,
    original_conversion_action AS conversion_action, original_event_id, 'retraction' AS kind
FROM ({due.UNSENT_REFUNDS}) WHERE platform IN ('google_ads', 'microsoft_ads')
"""

_OUTCOME = """SELECT event_id, event_type, platform, status <> 'failed' AS success,
    coalesce(error_message, api_response) AS message"""

DELIVER_CONVERSIONS = f"{_OUTCOME} FROM ({rehearsals_sql.SYNC_CONVERSIONS})"
DELIVER_RETRACTIONS = f"{_OUTCOME} FROM ({rehearsals_sql.SYNC_REFUNDS})"

CONVERSION_LEDGER_ROWS = f"FROM ({RECORD_UPLOAD_OUTCOMES}) WHERE event_type <> 'refund'"
RETRACTION_LEDGER_ROWS = f"FROM ({RECORD_UPLOAD_OUTCOMES}) WHERE event_type = 'refund'"
