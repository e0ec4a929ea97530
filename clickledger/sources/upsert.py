"""A keyed table that is updated by incremental upserts."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from clickledger.session import session_settings
from clickledger.sources.buckets import BucketSpec
from clickledger.sources.folders import Folder
from clickledger.sources.store import TableStore

# Without this, Spark shuffles a table that is bucketed by only one of the join keys.
_BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class UpsertTable:
    """A table with one row per key, bucketed by the first key column.

    Upserts are idempotent by batch name. Only the incoming batch is shuffled: each task merges
    its partition into one bucket and rewrites it. An interrupted write leaves the table unchanged.

    Args:
        keys: The primary key columns. They must not be null.
        combine: Reduces a batch to one row per key.
        merge: SQL expression that merges `old` and `new`, the structs of a matched row's
            non-key columns, into one such struct.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        merge: str,
    ) -> None:
        self._store = TableStore(folder)
        self._keys = list(keys)
        self._combine = combine
        self._merge = merge

    def applied(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return self._store.names()

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest batch, or an empty dict if none has been applied."""
        latest_version = self._store.last_written()
        return self._store.notes(latest_version) if latest_version else {}

    def rebuild(
        self, name: str, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Rebuild the table from scratch, with `df` as its first batch."""
        buckets = BucketSpec.for_session(self._store.folder.spark, self._keys[0])
        self._store.write(
            name, buckets.dealt(self._combine(df)), buckets=buckets, notes=notes
        )

    def upsert(
        self, name: str, batch_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> bool:
        """Update existing keys and insert new ones. Return False if `name` was already applied."""
        applied = self.applied()
        if not applied:
            self.rebuild(name, batch_df, notes)
        elif name not in applied:
            buckets = BucketSpec(*self.notes()["buckets"])
            merged_df = self._merged(
                self.read(), buckets.dealt(self._combine(batch_df))
            )
            with session_settings(merged_df.sparkSession, _BUCKET_JOIN_SETTINGS):
                self._store.write(name, merged_df, buckets=buckets, notes=notes)
        return name not in applied

    def _merged(self, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        value_struct = struct(*target_df.drop(*self._keys).columns)
        old = target_df.select(*self._keys, value_struct.alias("old"))
        new = updates_df.select(*self._keys, value_struct.alias("new"))
        row = expr(f"if(old IS NULL OR new IS NULL, coalesce(old, new), {self._merge})")
        return (
            old.join(new, self._keys, "full")
            .withColumn("row", row)
            .select(*self._keys, "row.*")
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        latest_version = self._store.last_written()
        if not latest_version:
            raise LookupError(
                f"nothing has been merged into {self._store.folder.path} yet"
            )
        return self._store.read(latest_version)

    def unused_folders(self) -> list[Folder]:
        """Return the folders of superseded versions, which new readers no longer need."""
        old_versions = [
            name for name in self.applied() if name != self._store.last_written()
        ]
        return [*self._store.unused_folders(), *map(self._store.location, old_versions)]
