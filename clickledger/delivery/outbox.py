"""Persistent storage for the requests and replies of one stage of a run."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickledger.delivery.sender import REPLY_SCHEMA, Sender, send_requests
from clickledger.operators import batching
from clickledger.operators.keyed import get_min_row_per_key
from clickledger.operators.outcomes import with_outcomes
from clickledger.operators.payloads import ITEM_COLUMNS
from clickledger.operators.replies import decode_replies
from clickledger.session import session_settings
from clickledger.sources.commits import new_token
from clickledger.sources.folders import Folder
from clickledger.sources.store import TableStore
from clickledger.vocabulary import BATCH_LIMITS

log = logging.getLogger(__name__)

# Approximate number of shards a task sends before its replies are persisted.
SHARDS_PER_WAVE_TASK = 4

# Each request row is about 1 MB, so use small row groups to keep read batches small.
_FOR_LARGE_ROWS = {
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "2",
}

# Sort-based aggregation holds one batch in memory; hash aggregation would hold 128.
_ONE_BATCH_AT_A_TIME = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

# The v2 commit algorithm keeps the output of completed tasks even if the job never finishes.
_KEEP_FINISHED_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Outbox:
    """Store that persists requests before any are sent and replies before any are read.

    Spark may recompute a plan, so sending runs as a separate job that reads stored requests and
    writes replies. Downstream steps read only those files. The folder contains hashed emails and
    names as well as plaintext addresses, so treat it as PII.
    """

    def __init__(self, folder: Folder) -> None:
        self._store = TableStore(folder)
        self._replies = folder / "replies"
        self._parts = TableStore(folder / "parts")

    def is_filled(self) -> bool:
        """Return whether the last `fill` completed."""
        last_table = self._store.last_written()
        return last_table == "requests" or (
            self._store.names() == ["items"] and self.size() == 0
        )

    def _reply_folders(self) -> list[str]:
        """Return the output path of each wave (send job) that wrote Parquet files."""
        folders = [self._replies / name for name in self._replies.names()]
        return [
            folder.path
            for folder in folders
            if any(n.endswith(".parquet") for n in folder.names())
        ]

    def has_replies(self) -> bool:
        """Return whether any replies may have been stored."""
        return bool(self._reply_folders())

    def fill(
        self,
        items: DataFrame,
        google_customer_id: str,
        *,
        notes: Mapping[str, Any] | None = None,
        limits: Mapping[str, int] = BATCH_LIMITS,
    ) -> None:
        """Write items with payloads as one request per batch, partitioned by platform.

        Calling this again overwrites the contents, or raises if replies already exist.
        `notes` is metadata describing how the items were produced.
        """
        if self.has_replies():
            raise RuntimeError(
                f"requests in {self._store.folder.path} have been answered"
            )
        totals = [
            expr("count_if(NOT held_back) AS ready"),
            expr("count_if(held_back) AS held"),
        ]
        metrics = [*totals, *batching.count_by_platform_kind("NOT held_back")]
        self._store.write("items", items, metrics=metrics, notes=notes)
        if self.size() or "requests" in self._store:
            ready_items = self.items().filter("NOT held_back")
            batched_items = batching.assign_batches(
                ready_items, self._store.notes("items"), limits
            )
            requests = batching.build_requests(batched_items, google_customer_id)
            with session_settings(items.sparkSession, _ONE_BATCH_AT_A_TIME):
                self._store.write(
                    "requests",
                    requests,
                    partition_by=["platform"],
                    writer_options=_FOR_LARGE_ROWS,
                    metrics=[expr("coalesce(max(shard) + 1, 0) AS shards")],
                )

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded by `fill`."""
        return self._store.notes("items")

    def items(self) -> DataFrame:
        """Return the items as they were passed to `fill`."""
        return self._store.read("items")

    def size(self) -> int:
        """Return the number of items included in requests."""
        return self._store.notes("items")["ready"]

    def held_back_count(self) -> int:
        """Return the number of items excluded from requests because their action is unknown."""
        return self._store.notes("items")["held"]

    def held_back(self) -> DataFrame:
        """Return the items excluded from requests."""
        return self.items().filter("held_back").select(*ITEM_COLUMNS, "kind")

    def requests(self) -> DataFrame:
        """Return one row per request, with its `body` and its `items` in payload order."""
        if "requests" in self._store:
            return self._store.read("requests").drop("shard")
        empty_batches = batching.assign_batches(self.items().limit(0), self.notes())
        return batching.build_requests(empty_batches, "").drop("shard")

    def replies(self) -> DataFrame:
        """Return the raw replies, deduplicated to the earliest one per request.

        Duplicates occur when a task from an interrupted job finishes after the restarted job has
        resent its requests.
        """
        folders = self._reply_folders()
        replies = self._replies.spark.read.schema(REPLY_SCHEMA).parquet(*folders)
        if len(folders) <= 1:
            return replies
        tiebreakers = [
            name for name in replies.columns if name not in ("batch_id", "received_at")
        ]
        earliest_replies = get_min_row_per_key(
            replies, ["batch_id"], ["received_at", *tiebreakers]
        )
        return earliest_replies.select(replies.columns)

    def send(self, sender: Sender, tasks: int | None = None) -> None:
        """Send every request without a stored reply using `sender`, and persist the replies.

        Requests are sent in waves, each a Spark job with a few dozen requests per task, and
        replies are committed per task. A lost task resends its partition of the wave, so delivery
        is at-least-once; the platforms deduplicate on the IDs in the payloads. `tasks` limits the
        number of concurrent calls. By default, each wave is sized to use all cores.
        """
        spark = self._replies.spark
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            log.warning(
                "spark.speculation is on, so a slow task may send its requests twice"
            )
        if not self.size():
            return
        pending = self._store.read("requests")
        num_shards = self._store.notes("requests")["shards"]
        shards_per_wave = (
            tasks or spark.sparkContext.defaultParallelism
        ) * SHARDS_PER_WAVE_TASK
        start_shards = range(0, num_shards, shards_per_wave)
        if self.has_replies():
            pending = pending.join(
                self.replies().select("batch_id"), "batch_id", "left_anti"
            )
            min_pending_shard = pending.selectExpr(
                f"coalesce(min(shard), {num_shards})"
            ).first()[0]
            start_shards = range(min_pending_shard, num_shards, shards_per_wave)
        for start in start_shards:
            wave = pending.filter(
                col("shard").between(start, start + shards_per_wave - 1)
            )
            replies = send_requests(
                wave.repartition(tasks, "batch_id") if tasks else wave, sender
            )
            writer = replies.write.options(**_KEEP_FINISHED_TASKS)
            writer.parquet((self._replies / new_token("wave")).path)

    def outcomes(self) -> DataFrame:
        """Return the outcome of every item whose request has a reply."""
        return self._outcomes(self.replies())

    def _outcomes(self, replies: DataFrame) -> DataFrame:
        requests_with_replies = self.requests().join(
            decode_replies(replies), ["batch_id", "kind"]
        )
        return with_outcomes(batching.explode_request_items(requests_with_replies))

    def close_part(self) -> None:
        """Write a new part with the batch IDs that received replies since the last part."""
        self._parts.write(
            f"part{len(self.parts()) + 1}", self._open_replies().select("batch_id")
        )

    def parts(self) -> list[str]:
        """Return the names of the closed parts."""
        return self._parts.names()

    def _open_replies(self) -> DataFrame:
        if parts := self.parts():
            return self.replies().join(
                self._parts.read(*parts), "batch_id", "left_anti"
            )
        return self.replies()

    def outcomes_of(self, part: str | None) -> DataFrame:
        """Return the outcomes for a closed part, or those not in any part if `part` is None."""
        if part is None:
            return self._outcomes(self._open_replies())
        return self._outcomes(
            self.replies().join(self._parts.read(part), "batch_id", "left_semi")
        )
