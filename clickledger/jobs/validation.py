"""Validate the warehouse input tables before a run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json

from clickledger.operators.totals import aggregate_totals, aggregate_dense_totals
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import Warehouse, conform_to_schema

# The columns that must be non-null for a row to be valid. The first is the table's key.
REQUIRED_COLUMNS = {
    "trials": ("event_id", "trial_started_at"),
    "payments": ("payment_id", "payment_at"),
    "user_profiles": ("user_id",),
    "attribution": ("user_id",),
}

QUARANTINE = "quarantine"

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _invalid_reason(table_name: str) -> Column:
    """Build a column listing a row's null required columns, or an empty string if it is valid."""
    checks = (
        f"if({column} IS NULL, 'no {column}', NULL)"
        for column in REQUIRED_COLUMNS[table_name]
    )
    return expr(f"concat_ws(', ', {', '.join(checks)})")


def _valid_row_predicate(table_name: str) -> str:
    return " AND ".join(
        f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS[table_name]
    )


def find_invalid_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Return rows with a null required column, each with a `reason` and its values as JSON."""
    return df.filter(f"NOT ({_valid_row_predicate(table_name)})").select(
        _invalid_reason(table_name).alias("reason"),
        to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("row"),
        lit(table_name).alias("table_name"),
    )


def _fingerprint_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Project each row to its key (null if the row is invalid), content hash and load time.

    Hashes are only compared within a key, so 64 bits are enough. Spark's hash skips
    nulls, so each column's null indicator is hashed as well.
    """
    hash_inputs = ", ".join(f"{c}, isnull({c})" for c in df.columns if c != "loaded_at")
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"if({_valid_row_predicate(table_name)}, {REQUIRED_COLUMNS[table_name][0]}, NULL) AS key",
        f"xxhash64({hash_inputs}) AS content",
        f"{'loaded_at' if 'loaded_at' in df.columns else 'NULL'} AS loaded_at",
    )


def compute_quality_metrics(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, invalid rows, exact duplicates and conflicting keys per table.

    A key conflicts if its valid rows differ in any column other than `loaded_at`.
    All tables are projected to narrow rows and unioned, so they share the same two shuffles.
    """
    fingerprints = reduce(
        DataFrame.union, [_fingerprint_rows(df, name) for name, df in sources.items()]
    )
    key_stats = aggregate_totals(
        aggregate_totals(fingerprints, fingerprints.columns, copies="count(*)"),
        ["table_name", "key"],
        copies="sum(copies)",
        repeats="sum(copies - 1)",
        conflicts="min(content) != max(content)",
    )
    return aggregate_dense_totals(
        key_stats,
        {"table_name": list(sources)},
        total_rows="zeroifnull(sum(copies))",
        quarantined_rows="zeroifnull(sum(copies) FILTER (WHERE key IS NULL))",
        exact_repeats="zeroifnull(sum(repeats) FILTER (WHERE key IS NOT NULL))",
        conflicting_keys="count_if(key IS NOT NULL AND conflicts)",
    )


def validate_sources(tables: Warehouse, store: TableStore) -> DataFrame:
    """Write invalid input rows to the quarantine table and return quality metrics per table.

    Raises:
        SchemaError: If a table does not match its declared schema. Nothing is written in that case.
    """
    sources = {
        name: conform_to_schema(tables.table(name), name) for name in REQUIRED_COLUMNS
    }
    invalid_dfs = [find_invalid_rows(df, name) for name, df in sources.items()]
    store.write(
        QUARANTINE, reduce(DataFrame.union, invalid_dfs), partition_by=["table_name"]
    )
    return compute_quality_metrics(sources)
