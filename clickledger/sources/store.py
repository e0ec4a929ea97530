"""Named tables with atomic overwrite, for queues, reports, exports and intermediate results."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import StructType

from clickledger.sources.buckets import BucketSpec
from clickledger.sources.commits import CommitLog, new_token
from clickledger.sources.folders import Folder, scratch_folder


class TableStore:
    """A folder of tables. Writing to an existing name atomically replaces that table on commit.

    Readers see either the old version or the new one, never a partial write. Superseded files
    are retained for in-flight readers; `unused_folders` lists them for cleanup.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._commits = CommitLog(folder)

    def __contains__(self, name: str) -> bool:
        return name in self._commits.latest()

    def _files(self, token: str) -> Folder:
        return self.folder / f"write_token={token}"

    def names(self) -> list[str]:
        """Return the table names in the order they were first written."""
        return list(self._commits.latest())

    def tokens(self) -> dict[str, str]:
        """Map each table name to its latest write token, which is unique across all stores."""
        return {name: commit.token for name, commit in self._commits.latest().items()}

    def last_written(self) -> str | None:
        """Return the name of the most recently written table, if any."""
        return next((commit.name for commit in reversed(self._commits.all())), None)

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        writer_options: Mapping[str, str] | None = None,
        metrics: Sequence[Column] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Write `rows` as the table `name`.

        `metrics` are named aggregates computed during the write, without an extra pass, and stored
        with `notes` in the commit metadata. A table with `buckets` is unpartitioned Parquet.
        """
        token = new_token(name)
        observation = Observation()
        observed = rows.observe(observation, *metrics) if metrics else rows
        if buckets:
            buckets.write(observed, self._files(token))
        else:
            observed.write.options(**(writer_options or {})).save(
                self._files(token).path, file_format, partitionBy=list(partition_by)
            )
        layout = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "buckets": buckets,
        }
        metric_values = observation.get if metrics else {}
        self._commits.add(token, {**(notes or {}), **metric_values, **layout})

    def read(self, *names: str) -> DataFrame:
        """Read one table, or the union of several tables with the same schema."""
        latest = self._commits.latest()
        metadata = self._commits.notes(latest[names[0]])
        schema = StructType.fromJson(metadata["schema"])
        if metadata.get("buckets") and len(names) == 1:
            return BucketSpec(*metadata["buckets"]).read(
                self._files(latest[names[0]].token), schema
            )
        paths = [self._files(latest[name].token).path for name in names]
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        quoted_columns = (
            f"`{name.replace('`', '``')}`" for name in schema.fieldNames()
        )
        return reader.load(paths, metadata["format"], schema).select(*quoted_columns)

    def publish(self, name: str, rows: DataFrame, **write_kwargs: Any) -> DataFrame:
        """Write a table with `write` and read it back."""
        self.write(name, rows, **write_kwargs)
        return self.read(name)

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata and metrics stored with a table."""
        return self._commits.notes(self._commits.latest()[name])

    def location(self, name: str) -> Folder:
        """Return the folder with a table's data files, which external tools can read directly."""
        return self._files(self._commits.latest()[name].token)

    def unused_folders(self) -> list[Folder]:
        """Return the folders of superseded table versions."""
        current = set(self._commits.latest().values())
        return [
            self._files(commit.token)
            for commit in self._commits.all()
            if commit not in current
        ]


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, so they survive executor loss."""
    return TableStore(scratch_folder(rows.sparkSession, name)).publish(name, rows)
