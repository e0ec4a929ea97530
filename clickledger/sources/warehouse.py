"""Read the input tables and validate them against their declared schemas."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from clickledger.sources.schemas import SCHEMAS

# Maps each declared type to the other source types that may be cast to it.
_COMPATIBLE_TYPES = {
    DoubleType: (NumericType,),
    LongType: (IntegralType,),
    IntegerType: (IntegralType,),
    StringType: (IntegralType,),
    TimestampType: (TimestampNTZType,),
}


class SchemaError(ValueError):
    """A declared column is missing from a table or has an incompatible type."""


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    return isinstance(
        actual, (type(declared), NullType, *_COMPATIBLE_TYPES.get(type(declared), ()))
    )


def _cast_to_declared_type(name: str, actual: DataType, declared: DataType) -> str:
    if isinstance(actual, TimestampNTZType):
        micros = (
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {name})"
        )
        return f"timestamp_micros({micros}) AS {name}"
    return f"CAST({name} AS {declared.simpleString()}) AS {name}"


def conform_to_schema(df: DataFrame, name: str, keep_others: bool = False) -> DataFrame:
    """Select the declared columns of table `name` and cast them to their declared types.

    Decimal amounts and integer IDs are cast. Timestamps without a time zone are treated as UTC.

    Raises:
        SchemaError: If any columns are missing or incompatible. The message lists all of them.
    """
    if df.schema == SCHEMAS[name]:
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    casts = [
        _cast_to_declared_type(f.name, actual_types[f.name], f.dataType)
        for f in SCHEMAS[name]
    ]
    extra_columns = (
        [f"* EXCEPT ({', '.join(SCHEMAS[name].names)})"] if keep_others else []
    )
    return df.selectExpr(*casts, *extra_columns)


def _table(name: str) -> property:
    return property(lambda warehouse: warehouse.table(name), doc=f"The table `{name}`.")


class Warehouse:
    """The input tables by name. Tables are loaded lazily, so a job requires only those it uses."""

    trials = _table("trials")
    payments = _table("payments")
    user_profiles = _table("user_profiles")
    attribution = _table("attribution")
    ledger = _table("ledger")
    action_catalog = _table("action_catalog")
    upload_items = _table("upload_items")
    upload_responses = _table("upload_responses")

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table
        self.table = cache(open_table)

    def prefetched(self, *names: str) -> Self:
        """Prefetch the schemas of the given tables concurrently and return this warehouse.

        A table that cannot be opened raises its error only when it is used.
        """
        with ThreadPoolExecutor(len(names)) as pool:
            for name in names:
                pool.submit(self.table, name)
        return self

    def reopened(self) -> Self:
        """Return a refreshed warehouse, since open tables keep their original file listing."""
        return type(self)(self._open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a warehouse from tables stored as `<folder>/<name>.parquet`."""
        return cls(
            lambda name: conform_to_schema(
                spark.read.parquet(f"{folder}/{name}.parquet"), name
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: Mapping[str, str]) -> Self:
        """Create a warehouse from tables or views in any Spark catalog.

        `names` maps logical table names to catalog names.
        """
        return cls(
            lambda name: conform_to_schema(spark.table(names.get(name, name)), name)
        )

    def replace(self, **tables: DataFrame) -> Self:
        """Return a warehouse with the named tables overridden by the given DataFrames.

        Overrides are validated like any table, but keep extra columns such as partition columns.
        """

        def open_table(name: str) -> DataFrame:
            if name in tables:
                return conform_to_schema(tables[name], name, keep_others=True)
            return self._open_table(name)

        return type(self)(open_table)

    def fault(self, name: str) -> Exception | None:
        """Open and fully scan a table. Return the resulting exception, or None on success."""
        try:
            self.table(name).write.save(format="noop", mode="overwrite")
        except Exception as error:
            return error
        return None
