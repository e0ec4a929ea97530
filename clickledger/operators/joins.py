"""Salted joins for large tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col

# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
PIECES_PER_PARTITION = 4


def _keys_not_null_sql(keys: list[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys whose rows exceed one salt bucket, with the number of `salts` each needs.

    There cannot be more hot keys than buckets, so the result is small regardless of input size.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.filter(_keys_not_null_sql(keys)).groupBy(keys).count()
    bucket_size = key_counts.select(
        F.sum("count") / (PIECES_PER_PARTITION * num_partitions)
    ).scalar()
    return key_counts.select(
        *keys, ceil(col("count") / bucket_size).alias("salts")
    ).filter("salts > 1")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute `rows.join(lookup, keys, how)`, salting hot keys to distribute them across tasks.

    `lookup` should have few rows per key, and `how` must be inner or any left join type. Lookup
    rows for a hot key are replicated once per salt. `rows` is salted by partition ID, so exact
    duplicates are also distributed and task retries produce the same salts. Rows with a null key
    never match and are always salted.
    """
    keys = list(keys)
    hot_keys = broadcast(_find_hot_keys(rows, keys))
    salt_sql = f"if({_keys_not_null_sql(keys)}, spark_partition_id() % coalesce(salts, 1), spark_partition_id())"
    salted_rows = rows.join(hot_keys, keys, "left").selectExpr(
        *rows.columns, f"{salt_sql} AS salt"
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").selectExpr(
        *lookup.columns, "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
