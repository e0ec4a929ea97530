"""An as-of join that handles key skew by partitioning on time buckets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, floor, greatest, lit, struct, unix_seconds

TIME_BUCKET_SECONDS = 600


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, since: datetime
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time.

    The match is added as the struct `latest`. Right rows are ordered by `time`, with their other
    columns as tiebreakers. No left row may be older than `since`, which allows all older right
    rows to be reduced to one per key before any shuffle.

    A running maximum over a key's whole timeline would send a hot key to a single task, so the
    timeline is split into time buckets. Each bucket is scanned independently, seeded with the
    latest right row from earlier buckets. Computing the seeds takes only one row per bucket.
    """
    value_columns = [name for name in right.columns if name not in (*keys, time)]
    deduplicated_right = (
        right.groupBy(*keys, greatest(time, lit(since)).alias(time))
        .agg(F.max(struct(time, *value_columns)).alias("latest"))
        .withColumn("is_probe", lit(False))
    )
    timeline = deduplicated_right.unionByName(
        left.withColumn("is_probe", lit(True)), allowMissingColumns=True
    ).withColumn("slice", floor(unix_seconds(time) / TIME_BUCKET_SECONDS))

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        timeline.groupBy(*keys, "slice")
        .agg(F.max("latest").alias("best"), bool_or("is_probe").alias("probed"))
        .withColumn("latest", F.max("best").over(preceding_buckets))
        .filter("probed")
        .select(*keys, "slice", "latest")
    )

    # Seeds have a null time and sort first; on equal times, right rows sort before left rows.
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(time, "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(seeds, allowMissingColumns=True)
        .withColumn("latest", F.max("latest").over(running_window))
        .filter("is_probe")
        .select(*left.columns, "latest")
    )
