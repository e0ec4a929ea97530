"""DuckDB SQL equivalents of the `messages` plans."""

from clickledger.plans.extraction_sql import (
    DUE_ITEMS,
    PENDING_DELIVERIES,
    PROFILE_ROWS,
    UNSENT_REFUNDS,
)

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x1F\x85\pZ]"


def strip_sql(expr: str) -> str:
    """Build a SQL expression that trims whitespace and converts blank strings to null."""
    return f"nullif(regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def _lowercase_sql(expr: str) -> str:
    """Build a SQL expression that lowercases a string.

    DuckDB uses one-to-one case mapping, so dotted I and final sigma are handled explicitly.
    """
    final_sigma = (
        rf"regexp_replace({expr}, '([\p{{Lu}}\p{{Ll}}])Σ($|[^\pL.])', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def hash_name_sql(expr: str) -> str:
    """Build a SQL expression for the SHA-256 hash of a trimmed, lowercased name."""
    return f"sha256({_lowercase_sql(strip_sql(expr))})"


ADDRESS_COLUMNS_SQL = f"""{strip_sql("city")} AS city, {strip_sql("state")} AS state,
    upper(replace({strip_sql("country")}, 'ß', 'ss')) AS country_code,
    {strip_sql("zip_code")} AS postal_code"""


def with_hashed_email_sql(profiles_sql: str) -> str:
    """Build SQL that adds a `hashed_email` column to profile rows."""
    return f"""
    SELECT * EXCLUDE (address, local_part, domain), CASE WHEN domain <> '' THEN sha256(
        if(domain IN ('gmail.com', 'googlemail.com', 'dotmail.example', 'dotpost.example'),
            replace(split_part(local_part, '+', 1), '.', ''), local_part) || '@' || domain)
        END AS hashed_email
    FROM (
        SELECT *, {_lowercase_sql(strip_sql("email"))} AS address,
            split_part(address, '@', 1) AS local_part,
            substr(address, length(local_part) + 2) AS domain
        FROM ({profiles_sql}))
    """


HASH_USER_EMAILS = (
    f"SELECT user_id, hashed_email FROM ({with_hashed_email_sql('FROM user_profiles')})"
)

EMAIL_IDENTIFIERS = f"""
SELECT user_id, hashed_email FROM ({with_hashed_email_sql(PROFILE_ROWS)}) WHERE hashed_email IS NOT NULL
"""

ADDRESS_IDENTIFIERS = f"""
SELECT * FROM (
    SELECT user_id, {hash_name_sql("first_name")} AS hashed_first_name,
        {hash_name_sql("last_name")} AS hashed_last_name, {ADDRESS_COLUMNS_SQL}
    FROM ({PROFILE_ROWS}))
WHERE hashed_first_name IS NOT NULL OR hashed_last_name IS NOT NULL
"""

USER_IDENTIFIERS = f"""
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY hashed_email NULLS LAST) - 1)::int
        AS identifier_no,
    'FIRST_PARTY' AS user_identifier_source, * EXCLUDE (user_id)
FROM (({EMAIL_IDENTIFIERS}) UNION ALL BY NAME ({ADDRESS_IDENTIFIERS}))
"""

_ACTION_RESOURCES = """
SELECT action_name, min(resource_name) AS resource_name FROM action_catalog GROUP BY action_name
"""

RESOLVE_ACTION_RESOURCES = f"""
SELECT kind, action_name, count(*) AS items, resource_name, resource_name IS NULL AS held_back
FROM ({DUE_ITEMS}) LEFT JOIN ({_ACTION_RESOURCES}) USING (action_name)
WHERE platform = 'google_ads' GROUP BY ALL
"""

_FORMATTED_CONVERSION_TIME = "strftime(make_timestamp(epoch_us(conversion_time)), '%Y-%m-%d %H:%M:%S') || '+00:00'"
EPOCH_SECONDS = "floor(epoch_us(conversion_time) / 1000000)::bigint"

GOOGLE_CONVERSION_PAYLOADS = f"""
SELECT event_id AS order_id, resource_name AS conversion_action, click_id AS gclid,
    {_FORMATTED_CONVERSION_TIME} AS conversion_date_time, conversion_value, 'USD' AS currency_code,
    'GRANTED' AS ad_user_data, 'GRANTED' AS ad_personalization,
    (e.user_id IS NOT NULL)::int + (a.user_id IS NOT NULL)::int AS identifier_count,
    hashed_email, a.* EXCLUDE (user_id)
FROM ({PENDING_DELIVERIES}) p JOIN ({_ACTION_RESOURCES}) ON action_name = p.conversion_action
    LEFT JOIN ({EMAIL_IDENTIFIERS}) e ON e.user_id = p.user_id
    LEFT JOIN ({ADDRESS_IDENTIFIERS}) a ON a.user_id = p.user_id
WHERE platform = 'google_ads'
"""

GOOGLE_RETRACTION_PAYLOADS = f"""
SELECT event_id AS refund_id, resource_name AS conversion_action, 'RETRACTION' AS adjustment_type,
    original_event_id AS order_id, {_FORMATTED_CONVERSION_TIME} AS adjustment_date_time
FROM ({UNSENT_REFUNDS}) JOIN ({_ACTION_RESOURCES}) ON action_name = original_conversion_action
WHERE platform = 'google_ads'
"""

MICROSOFT_CONVERSION_PAYLOADS = f"""
SELECT event_id, conversion_action AS event_name, 'custom' AS event_type,
    {EPOCH_SECONDS} AS event_time, 'G' AS ad_storage_consent, click_id AS msclkid,
    hashed_email AS em, conversion_value AS value, 'USD' AS currency
FROM ({PENDING_DELIVERIES}) LEFT JOIN ({EMAIL_IDENTIFIERS}) USING (user_id)
WHERE platform = 'microsoft_ads'
"""

MICROSOFT_RETRACTION_PAYLOADS = f"""
SELECT event_id, original_conversion_action AS event_name, 'custom' AS event_type,
    {EPOCH_SECONDS} AS event_time, 'G' AS ad_storage_consent, nullif(click_id, '') AS msclkid,
    0::double AS value, 'USD' AS currency, 'retract_' || event_id AS transaction_id
FROM ({UNSENT_REFUNDS}) WHERE platform = 'microsoft_ads'
"""
