"""Base class for streaming jobs with checkpointing and an idempotent sink."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickledger.session import session_settings
from clickledger.sources.folders import Folder

STATE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in `folder`.

    On restart, Spark replays the uncommitted micro-batch under the same name. Sinks use that
    name as an idempotency key, which makes the output exactly-once.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def settings(self) -> dict[str, str]:
        """Return the session settings for this query only. The query copies them on start.

        State grows with the data, so it is stored off-heap in RocksDB unless the session
        overrides the provider.
        """
        spark = self.folder.spark
        defaults = _ROCKSDB_SETTINGS | {
            STATE_PARTITIONS: str(spark.sparkContext.defaultParallelism)
        }
        return {key: spark.conf.get(key, default) for key, default in defaults.items()}

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        """Write one micro-batch to the sink. Must be idempotent."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, by default running until it is stopped."""
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(
                lambda df, batch_id: self.store(f"increment{batch_id:08d}", df)
            )
        )
        with session_settings(self.folder.spark, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all input available since the last checkpoint, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
