"""Skew-tolerant aggregations that reduce a table to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column | str
) -> DataFrame:
    """Compute the given aggregates per key, with map-side partial aggregation.

    A hash of the key is the first grouping column, for two reasons. String aggregates are
    sort-based, and the hash is a better sort prefix than IDs that share a common prefix. It also
    gives a downstream join its own shuffle, without which adaptive query execution could neither
    measure that side nor split a skewed partition.
    """
    agg_columns = [expr(agg) if isinstance(agg, str) else agg for agg in aggregates]
    key_hash = xxhash64(*keys).alias("key_hash")
    return df.groupBy(key_hash, *keys).agg(*agg_columns).drop("key_hash")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order_by` columns of the maximum row for each key.

    Rows are compared by `order_by` from left to right, with nulls lowest and strings ordered by
    code point, so the result does not depend on input order. Each task shuffles only its maximum
    row per key.
    """
    max_row_sql = f"max(struct({', '.join(order_by)})) AS greatest"
    return aggregate_by_key(df, keys, max_row_sql).select(*keys, "greatest.*")


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row for each key. See `get_max_row_per_key` for columns and ordering."""
    min_row_sql = f"min(struct({', '.join(order_by)})) AS least"
    return aggregate_by_key(df, keys, min_row_sql).select(*keys, "least.*")
