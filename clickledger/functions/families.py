"""Expressions for event families, the groups of event types used to count failed attempts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickledger.vocabulary import FAMILIES, FAMILY_OF_TYPE


def event_family() -> Column:
    """Map `event_type` to its family, falling back to the event type itself if unmapped."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{family}'" for name, family in FAMILY_OF_TYPE.items()
    )
    return expr(f"CASE event_type {cases} ELSE event_type END AS family")


def family_predicate(family: str) -> str:
    """Build a SQL predicate matching rows whose `event_type` is a conversion type in `family`."""
    event_types = [
        name for name, type_family in FAMILY_OF_TYPE.items() if type_family == family
    ]
    return f"event_type IN ({', '.join(map(repr, event_types))})"


def select_family_column(prefix: str) -> Column:
    """Select the `<prefix>_<family>` column for each row's family, e.g. `<prefix>_trial`."""
    cases = " ".join(f"WHEN '{family}' THEN {prefix}_{family}" for family in FAMILIES)
    return expr(f"CASE family {cases} END")
