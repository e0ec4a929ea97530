"""Parquet folders bucketed by a key, so joins and aggregations on that key avoid a shuffle.

Spark supports bucketing only for catalog tables, so a temporary external table is registered over
the folder while the write or read is planned. No shared catalog is needed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickledger.sources.folders import Folder


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"clickledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """The bucketing column and the number of buckets."""

    key: str
    count: int

    @classmethod
    def for_session(cls, spark: SparkSession, key: str) -> Self:
        """Create a spec with one bucket per shuffle partition."""
        return cls(key, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each bucket is written as a single file."""
        return rows.repartition(self.count, self.key)

    def write(self, rows: DataFrame, folder: Folder) -> None:
        """Write `rows` to a new folder as bucketed Parquet."""
        writer = rows.write.bucketBy(self.count, self.key).sortBy(self.key)
        with _temporary_table(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder.uri())

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        """Read a folder created by `write` as a bucketed table."""
        with _temporary_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {folder.uri()!r}"
            )
            return folder.spark.table(table_name)
