"""Sampling utilities for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod


def hash_sample(df: DataFrame, row_hash: Column, size: int, total: int) -> DataFrame:
    """Sample about `size` of `total` rows, never more, independent of order and partitioning.

    Each task filters its rows before the global sort and limit, which also bounds network traffic.
    """
    return (
        df.filter(pmod(row_hash, lit(max(total, 1))) < size)
        .orderBy(row_hash)
        .limit(size)
    )
