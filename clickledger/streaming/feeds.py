"""Streaming sources for landing folders, and replay of stored tables through them."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from clickledger.sources.folders import Folder, scratch_folder
from clickledger.sources.schemas import SCHEMAS
from clickledger.streaming.job import StreamJob


def read_landing(
    folder: Folder, table: str, increment_bytes: int | None = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the declared schema of `table`.

    `increment_bytes` limits the size of a micro-batch. With None, a backlog is read all at once.
    """
    reader = folder.spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if increment_bytes:
        reader = reader.option("maxBytesPerTrigger", increment_bytes)
    return reader.parquet(folder.path)


def increment_number(time_column: str, cutoffs: Sequence[datetime]) -> Column:
    """Return each row's batch ID: the number of cutoffs at or before its timestamp, 0 if null."""
    flags = (
        when(col(time_column) >= lit(cutoff), 1).otherwise(0) for cutoff in cutoffs
    )
    return sum(flags, lit(0))


def _stage_increments(df: DataFrame, batch_id: Column, folder: Folder) -> list[str]:
    """Write one partition per batch in a single pass. An empty table yields one empty batch."""
    df.withColumn("increment", batch_id).write.parquet(
        folder.path, partitionBy="increment"
    )
    if partitions := [name for name in folder.names() if name.startswith("increment=")]:
        return partitions
    df.write.parquet((folder / "increment=0").path)
    return ["increment=0"]


def replay(job: StreamJob, tables: Mapping[str, tuple[DataFrame, Column]]) -> None:
    """Replay stored tables through a streaming job, for backfills or testing.

    `tables` maps each declared table name to a DataFrame and its batch ID expression, in the
    order of the job's inputs. Batches land sequentially. For each one, the job resumes from
    its checkpoint, processes the batch and stops.
    """
    root = scratch_folder(job.folder.spark, "replay")
    staging = root / "staged"
    landing = root / "landing"
    partitions_by_batch = defaultdict(list)
    for table, (df, batch_id) in tables.items():
        (landing / table).create()
        for partition in _stage_increments(
            df.select(*SCHEMAS[table].fieldNames()), batch_id, staging / table
        ):
            partitions_by_batch[int(partition.partition("=")[2])].append(
                (table, partition)
            )

    streams = [
        read_landing(landing / table, table, increment_bytes=None) for table in tables
    ]
    for _, partitions in sorted(partitions_by_batch.items()):
        for table, partition in partitions:
            (staging / table / partition).move_to(landing / table / partition)
        job.drain(*streams)
