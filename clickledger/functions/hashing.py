"""Normalize and hash PII according to the ad platforms' matching rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    replace,
    sha2,
    substr,
    substring_index,
    when,
)

from clickledger.functions.text import WHITESPACE, strip_to_null


def normalize_email(email: Column | str, dotless_domains: Sequence[str]) -> Column:
    """Trim and lowercase an email address, returning null if it has no domain after the first "@".

    For `dotless_domains`, also remove the plus suffix and dots from the local part so that all
    aliases of a mailbox normalize to the same address.
    """
    address = lower(btrim(email, lit(WHITESPACE)))
    local_part = substring_index(address, "@", 1)
    domain = substr(address, length(local_part) + 2)
    canonical_local_part = replace(substring_index(local_part, "+", 1), lit("."))
    canonical_address = concat(canonical_local_part, lit("@"), domain)
    return when(domain.isin(*dotless_domains), canonical_address).when(
        domain != "", address
    )


def hashed_email(email: Column | str, dotless_domains: Sequence[str]) -> Column:
    """Return the lowercase hex SHA-256 of the normalized email, or null if there is none."""
    return sha2(normalize_email(email, dotless_domains), 256)


def hash_name(name: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the trimmed, lowercased name, or null if it is blank."""
    return sha2(lower(strip_to_null(name)), 256)
