"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first = page_id, 'response', 'revisit') AS record_type,
       nullif(first, page_id) AS refers_to
FROM firsts
"""

URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS p
    FROM pages
),
urls AS (
    SELECT page_id, p.path,
           translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
),
ruled AS (
    SELECT page_id, host, path,
        CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
             WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
             WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/'
             WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
             WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/' END AS rule
    FROM urls
)
SELECT *,
    CASE WHEN rule IN ('org/', 'com/fr/') THEN 'allow'
         WHEN rule IS NOT NULL
           OR regexp_matches(host, '(^|\.)((ads|casino)[.-]|(adserver|tracker|tracking)\.)')
           OR regexp_matches(path, '^/((wp-admin|cgi-bin|cart|checkout|.*/adclick)/|wp-login\.php)')
         THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""

# The `license_notices` columns that depend only on the four base license families.
BASE_LICENSE_NOTICES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
places AS (
    SELECT doc_id, place,
        CASE WHEN (list(word) OVER four) = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
             WHEN (list(word) OVER four)[:2] = ['apache', 'license'] THEN 'apache'
             WHEN (list(word) OVER four)[:2] = ['cc', 'by'] THEN 'cc-by'
             WHEN (list(word) OVER four)[:2] = ['mit', 'license'] THEN 'mit' END AS label
    FROM numbered
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
