"""DuckDB SQL equivalents of the `uploads` plans."""

from clickledger.plans.extraction_sql import FAMILY_OR_TYPE, RUN_TIME

_REPLIES = """
SELECT * EXCLUDE (json), if(json_type(json) = 'OBJECT', json, NULL) AS object,
    coalesce(http_status, 0) AS status, substr(coalesce(body, ''), 1, 200) AS head
FROM (SELECT *, if(json_valid(body), body, 'null')::json AS json FROM upload_responses)
"""

GOOGLE_RESPONSE_ERRORS = f"""
WITH replies AS (
    SELECT *, timed_out OR exception_text IS NOT NULL AS broke,
        json_extract(object, '$.errors[*]') AS errors
    FROM ({_REPLIES}) WHERE platform = 'google_ads'),
entries AS (
    SELECT batch_id, unnest(errors) AS entry, generate_subscripts(errors, 1) AS entry_no
    FROM replies WHERE NOT broke),
steps AS (
    SELECT batch_id, entry, entry_no, unnest(path) AS step, generate_subscripts(path, 1) AS step_no
    FROM (SELECT *, json_extract(entry, '$.location.field_path_elements[*]') AS path FROM entries)),
placed AS (
    SELECT batch_id, entry_no, coalesce((step ->> 'index')::int, 0) AS idx,
        coalesce(entry ->> 'message', '') AS message
    FROM steps WHERE (step ->> 'field_name') IN ('conversions', 'conversion_adjustments')
    QUALIFY step_no = min(step_no) OVER (PARTITION BY batch_id, entry_no))
SELECT batch_id, idx, arg_max(message, entry_no) AS message FROM placed GROUP BY batch_id, idx
UNION ALL
SELECT batch_id, NULL, coalesce(exception_text, '') FROM replies WHERE broke
"""

_MICROSOFT_REPLIES = f"""
SELECT *, json_extract(object, '$.error.details[*]') AS details, CASE
    WHEN timed_out AND (kind <> 'retraction' OR exception_text IS NULL)
        THEN 'CAPI request timed out'
    WHEN exception_text IS NOT NULL THEN exception_text
    WHEN status = 401 AND kind <> 'retraction'
        THEN 'CAPI authentication failed (invalid or expired token)'
    WHEN status NOT IN (200, 400, 401) THEN 'HTTP ' || status || ': ' || head
    WHEN head <> '' AND object IS NULL THEN 'Invalid JSON'
    WHEN status IN (400, 401) THEN coalesce(object ->> '$.error.message', head)
    END AS request_error
FROM ({_REPLIES}) WHERE platform = 'microsoft_ads'
"""

_MICROSOFT_DETAILS = f"""
SELECT *, (detail ->> 'index')::int AS idx FROM (
    SELECT batch_id, kind, (object ->> 'eventsReceived')::bigint AS received,
        unnest(details) AS detail, generate_subscripts(details, 1) AS detail_no
    FROM ({_MICROSOFT_REPLIES}) WHERE request_error IS NULL)
"""

MICROSOFT_RESPONSE_ERRORS = f"""
SELECT batch_id, idx, arg_max(coalesce(detail ->> 'propertyName', '') || ': '
    || coalesce(detail ->> 'errorMessage', 'Unknown validation error'), detail_no) AS message
FROM ({_MICROSOFT_DETAILS}) WHERE idx IS NOT NULL GROUP BY batch_id, idx
UNION ALL
SELECT batch_id, NULL, request_error FROM ({_MICROSOFT_REPLIES}) WHERE request_error IS NOT NULL
"""

ITEM_OUTCOMES = f"""
SELECT i.*, r.received_at, e.message IS NULL AS success, coalesce(e.message, 'OK') AS message,
    CASE WHEN e.message IS NOT NULL THEN 'failed' WHEN event_type = 'refund' THEN 'retracted'
        ELSE 'sent' END AS status
FROM upload_items i
    JOIN upload_responses r
        ON i.batch_id = r.batch_id AND r.platform IN ('google_ads', 'microsoft_ads')
    LEFT JOIN (({GOOGLE_RESPONSE_ERRORS}) UNION ALL ({MICROSOFT_RESPONSE_ERRORS})) e
        ON i.batch_id = e.batch_id AND (e.idx IS NULL OR e.idx = i.idx)
"""

ATTACH_OUTCOMES = f"""
SELECT batch_id, idx, event_id, event_type, platform, success, message FROM ({ITEM_OUTCOMES})
"""

BATCH_COUNTS = f"""
SELECT batch_id, kind, total_items, coalesce(received, total_items) AS accepted,
    count(DISTINCT idx) AS failed, count(*) FILTER (NOT matched) AS unmatched_errors
FROM (
    SELECT d.*, (SELECT count(*) FROM upload_items i WHERE i.batch_id = d.batch_id) AS total_items,
        EXISTS (FROM upload_items i WHERE i.batch_id = d.batch_id AND i.idx = d.idx) AS matched
    FROM ({_MICROSOFT_DETAILS}) d)
GROUP BY ALL
"""

OUTCOME_COUNTS = f"""
SELECT {FAMILY_OR_TYPE} AS family, platform, count(*) FILTER (success) AS succeeded,
    count(*) FILTER (NOT success) AS failed, count(*) FILTER (success IS NULL) AS unanswered
FROM upload_items
    LEFT JOIN (SELECT batch_id, idx, success FROM ({ITEM_OUTCOMES})) USING (batch_id, idx)
GROUP BY ALL
"""

RECORD_UPLOAD_OUTCOMES = f"""
SELECT event_id, event_type, platform, click_id, conversion_time,
    coalesce(conversion_value, 0) AS conversion_value, conversion_action, 'USD' AS currency_code,
    status, CASE WHEN success THEN 'OK' END AS api_response,
    CASE WHEN success THEN NULL WHEN length(message) > 2000 THEN substr(message, 1, 1997) || '...'
        ELSE message END AS error_message,
    original_event_id, user_id, {RUN_TIME} AS sent_at, {RUN_TIME} AS created_at
FROM ({ITEM_OUTCOMES})
"""

UNANSWERED_UPLOADS = """
SELECT event_id, event_type, platform, count(*) OVER delivery AS open_items,
    batch_id, idx, requested_at
FROM upload_items i
WHERE batch_id NOT IN (SELECT batch_id FROM upload_responses)
    AND NOT EXISTS (FROM ledger l WHERE l.event_id = i.event_id AND l.platform = i.platform
        AND l.status IN ('sent', 'retracted'))
WINDOW delivery AS (PARTITION BY event_id, event_type, platform)
QUALIFY 1 = row_number() OVER (delivery ORDER BY requested_at DESC, batch_id DESC, idx DESC)
"""
