"""Build the first-party identifiers that platforms use to match a conversion to a person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode, upper

from clickledger.functions.hashing import hashed_email, hash_name
from clickledger.functions.text import strip_to_null
from clickledger.options import SyncOptions
from clickledger.sources.schemas import PERSONAL_COLUMNS
from clickledger.vocabulary import GOOGLE

# Fields of Google's address identifier. Only the first and last names are hashed.
ADDRESS_COLUMNS = (
    "hashed_first_name",
    "hashed_last_name",
    "city",
    "state",
    "country_code",
    "postal_code",
)
HAS_ADDRESS = "coalesce(hashed_first_name, hashed_last_name) IS NOT NULL"


def mask_disallowed_personal_data(
    items: DataFrame, enhanced_conversions: bool
) -> DataFrame:
    """Null out the PII columns that an item's platform is not allowed to receive.

    Google may receive all seven columns and Microsoft only the email. With enhanced conversions
    disabled, all are set to null and may be absent from the input.
    """
    if not enhanced_conversions:
        return items.withColumns(
            dict.fromkeys(PERSONAL_COLUMNS, lit(None).cast("string"))
        )
    google_only_columns = [name for name in PERSONAL_COLUMNS if name != "email"]
    return items.withColumns(
        {
            name: expr(f"if(platform = '{GOOGLE}', {name}, NULL)")
            for name in google_only_columns
        }
    )


def hash_personal_data(df: DataFrame, options: SyncOptions) -> DataFrame:
    """Replace the seven PII columns with `hashed_email` and the `ADDRESS_COLUMNS`."""
    normalized_columns = {
        "hashed_email": hashed_email("email", options.dotless_domains),
        "hashed_first_name": hash_name("first_name"),
        "hashed_last_name": hash_name("last_name"),
        "city": strip_to_null("city"),
        "state": strip_to_null("state"),
        "country_code": upper(strip_to_null("country")),
        "postal_code": strip_to_null("zip_code"),
    }
    columns_to_drop = [
        name for name in PERSONAL_COLUMNS if name not in normalized_columns
    ]
    return df.withColumns(normalized_columns).drop(*columns_to_drop)


def build_identifier_array() -> Column:
    """Build Google's identifier array from the `hash_personal_data` columns, or null if empty.

    The email comes first. An address without a name cannot identify a user, so it is omitted.
    """
    source_sql = "'FIRST_PARTY' AS user_identifier_source"
    email_sql = f"struct({source_sql}, hashed_email, NULL AS address_info)"
    address_sql = (
        f"struct({source_sql}, NULL AS hashed_email,"
        f" struct({', '.join(ADDRESS_COLUMNS)}) AS address_info)"
    )
    return expr(
        f"""CASE WHEN hashed_email IS NOT NULL AND {HAS_ADDRESS} THEN array({email_sql}, {address_sql})
                 WHEN hashed_email IS NOT NULL THEN array({email_sql})
                 WHEN {HAS_ADDRESS} THEN array({address_sql}) END"""
    )


def build_identifier_rows(users: DataFrame, options: SyncOptions) -> DataFrame:
    """Explode each user's identifiers into flat rows, numbered in payload order."""
    exploded = hash_personal_data(users, options).select(
        "user_id",
        posexplode(build_identifier_array()).alias("identifier_no", "identifier"),
    )
    return exploded.select(
        "user_id",
        "identifier_no",
        "identifier.user_identifier_source",
        "identifier.hashed_email",
        "identifier.address_info.*",
    )
