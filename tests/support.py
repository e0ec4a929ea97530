"""Helpers for building small tables and comparing results. All test data is synthetic."""

import math
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger import SyncOptions, Warehouse
from clickledger.sources.schemas import SCHEMAS
from clickledger.vocabulary import CONVERSION_TYPES, GOOGLE

NOW = datetime(2025, 7, 1, tzinfo=UTC)
OPTIONS = SyncOptions(run_time=NOW, google_customer_id="42")
MICROSECOND = timedelta(microseconds=1)

# Disable automatic broadcast joins so small tables use the same query plans as large ones.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}

CATALOG = [
    {
        "resource_name": f"actions/{name}",
        "action_name": OPTIONS.action_name(GOOGLE, name),
    }
    for name in CONVERSION_TYPES
]


def ago(days: float, second: int = 1) -> datetime:
    """Return a timestamp before the run. FakeSender accepts it unless `second` is a multiple of 10."""
    return NOW - timedelta(days=days) + timedelta(seconds=second)


def trial(event_id: str | None, user_id: str | None = "u", **overrides) -> dict:
    """Build a row for a recent trial."""
    row = {"event_id": event_id, "user_id": user_id}
    return row | {"trial_started_at": ago(5), "loaded_at": ago(4)} | overrides


def order(payment_id: str | None, user_id: str | None = "u", **overrides) -> dict:
    """Build a payment row for a recent, completed document order."""
    return {
        "payment_id": payment_id,
        "user_id": user_id,
        "payment_at": ago(5),
        "amount": 9.5,
        "payment_type": "order",
        "payment_source": "order",
        "payment_status": "completed",
        "loaded_at": ago(4),
    } | overrides


def subscription(payment_id: str, user_id: str | None = "u", **overrides) -> dict:
    """Build a row for a recent initial subscription payment."""
    defaults = {
        "payment_type": "initial_subscription",
        "payment_source": "subscription",
    }
    return order(payment_id, user_id, **defaults | overrides)


def refund(payment_id: str, user_id: str | None = "u", **overrides) -> dict:
    """Build a payment row for a recent refund."""
    defaults = {
        "payment_type": "refund",
        "amount": -9.5,
        "payment_at": ago(2),
        "loaded_at": ago(1),
    }
    return order(payment_id, user_id, **defaults | overrides)


def profile(
    user_id: str | None = "u",
    gclid: str | None = "g",
    msclkid: str | None = "m",
    **overrides,
) -> dict:
    """Build a user profile row with a click ID for each platform."""
    return {
        "user_id": user_id,
        "conversion_gclid": gclid,
        "conversion_msclkid": msclkid,
    } | overrides


def make_attempt(
    event_id: str | None, status: str = "sent", platform: str = GOOGLE, **overrides
) -> dict:
    """Build a ledger row for a document purchase."""
    return {
        "event_id": event_id,
        "event_type": "document_purchase",
        "platform": platform,
        "click_id": "g",
        "conversion_time": ago(5),
        "conversion_value": 9.5,
        "conversion_action": "Document Purchase DWH",
        "status": status,
        "user_id": "u",
        "sent_at": ago(3),
    } | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of table `name`. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def warehouse(spark: SparkSession, **tables: list[dict]) -> Warehouse:
    """Build a warehouse from rows. By default the action catalog is full and other tables are empty."""
    tables = {"action_catalog": CATALOG} | tables
    return Warehouse(lambda name: make_df(spark, name, tables.get(name, [])))


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Write all declared tables to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def _sort_key(row: tuple) -> list[str]:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [
        value.astimezone(UTC).isoformat()
        for value in row
        if isinstance(value, datetime)
    ]
    return [
        *exact_values,
        *timestamps,
        *(f"{value + 0.0:.6f}" for value in row if isinstance(value, float)),
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in deterministic order with UTC timestamps, optionally selecting `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in deterministic order."""
    return [value for (value,) in rows(df, name)]


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_same_value, left, right)), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
