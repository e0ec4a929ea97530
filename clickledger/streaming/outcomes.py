"""Stream-stream join of request items and their replies."""

from pyspark.sql import DataFrame

from clickledger.operators.outcomes import attach_outcomes
from clickledger.operators.replies import decode_replies
from clickledger.sources.folders import Folder
from clickledger.sources.store import TableStore
from clickledger.streaming.job import StreamJob

_ITEM_COLUMNS = ("batch_id", "idx", "event_id", "event_type", "platform")


class UploadOutcomes(StreamJob):
    """Stores each item's outcome as soon as both the item and its reply have arrived.

    Either side can be arbitrarily late, so the join has no watermark and its state retains a few
    columns of every item and decoded reply. The state is keyed by request and stored in RocksDB,
    so a micro-batch accesses only the state of its own requests.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._outcomes = TableStore(folder / "outcomes")

    def plan(self, items: DataFrame, replies: DataFrame) -> DataFrame:
        return attach_outcomes(
            items.select(*_ITEM_COLUMNS), decode_replies(replies)
        ).select(
            "batch_id",
            "idx",
            "event_id",
            "platform",
            "status",
            "message",
            "received_at",
        )

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        """Write the batch, overwriting it on replay because the write also commits the state."""
        self._outcomes.write(batch_name, batch_df)

    def read(self) -> DataFrame:
        """Read the outcome of every item that has received a reply."""
        return self._outcomes.read(*self._outcomes.names())
