"""Aggregations that output every expected group, including empty ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit


def aggregate_totals(
    rows: DataFrame, keys: Sequence[Column | str], **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    agg_columns = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*agg_columns)


def aggregate_dense_totals(
    rows: DataFrame, dimensions: Mapping[str, Sequence | Column], **aggregates: str
) -> DataFrame:
    """Run `aggregate_totals` by `dimensions`, with a row for every combination of their values.

    The input is padded with one row per combination, with all other columns null so that column
    aggregates ignore it. Each dimension is a list of literals or a constant array column.
    """
    grid = rows.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        values_array = values if isinstance(values, Column) else lit(list(values))
        grid = grid.withColumn(name, explode(values_array))
    padded = rows.unionByName(grid.select(*dimensions), allowMissingColumns=True)
    return aggregate_totals(padded, list(dimensions), **aggregates)
