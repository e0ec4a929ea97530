"""The ledger: an append-only table of delivery attempts, and the only state kept between runs."""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clickledger.functions.text import truncate_text
from clickledger.functions.utc import utc_date
from clickledger.sources.commits import Commit, CommitLog, new_token
from clickledger.sources.folders import Folder
from clickledger.sources.schemas import LEDGER_COLUMNS, REQUIRED_LEDGER_COLUMNS, SCHEMAS
from clickledger.sources.warehouse import conform_to_schema

log = logging.getLogger(__name__)

# Maximum stored length of each message column, in code points.
MESSAGE_LIMITS = {"api_response": 1000, "error_message": 2000}
DEFAULT_CURRENCY = "USD"
ROWS_PER_FILE = 2_000_000

_CLUSTER_COLUMNS = ("event_type", "platform", "status")
_STORAGE_SCHEMA = (
    StructType(list(SCHEMAS["ledger"]))
    .add("sent_date", "date")
    .add("append_token", "string")
)
_FIRST_GENERATION = "attempts"
_HISTORY_TOKEN = "history"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LedgerWriteError(RuntimeError):
    """Raised when an append is rejected or fails. None of its rows are committed."""


def _require_non_null(column: str) -> str:
    return (
        f"coalesce({column}, raise_error('a ledger row has no {column}')) AS {column}"
    )


def _conform_to_ledger_schema(df: DataFrame, at: datetime) -> DataFrame:
    """Fill missing optional columns with defaults and null-check required ones at write time."""
    defaults = {"conversion_value": 0.0, "currency_code": DEFAULT_CURRENCY}
    defaults |= {"sent_at": at, "created_at": at}
    missing_columns = set(LEDGER_COLUMNS) - {
        *REQUIRED_LEDGER_COLUMNS,
        *map(str.lower, df.columns),
    }
    with_defaults = df.withColumns(
        {name: lit(defaults.get(name)) for name in missing_columns}
    )
    return conform_to_schema(with_defaults, "ledger").selectExpr(
        *(
            _require_non_null(name) if name in REQUIRED_LEDGER_COLUMNS else name
            for name in LEDGER_COLUMNS
        )
    )


def _add_storage_columns(df: DataFrame, token: str) -> DataFrame:
    return df.withColumns(
        {"sent_date": utc_date("sent_at"), "append_token": lit(token)}
    )


def _matches_tokens(tokens: Collection[str]) -> Column:
    in_list = ", ".join(map(repr, sorted(tokens)))
    return expr(f"append_token IN ({in_list})" if tokens else "false")


def _write(df: DataFrame, target: Folder, *partition_columns: str) -> dict[str, Any]:
    """Append `df` to `target` and return the row count and the date partitions written."""
    observation = Observation()
    days_sql = f"array_join(collect_set(coalesce(string(sent_date), '{_NULL_PARTITION}')), ' ') AS days"
    observed = df.observe(observation, expr("count(*) AS rows"), expr(days_sql))
    writer = observed.sortWithinPartitions(*partition_columns, *_CLUSTER_COLUMNS).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(target.path, mode="append", partitionBy=list(partition_columns))
    return {
        "rows": observation.get["rows"],
        "days": sorted(observation.get["days"].split()),
    }


@dataclass
class _Generation:
    """Ledger state: the appends `merged` by the last rewrite and the `recent` commits since."""

    name: str
    markers: CommitLog
    recent: list[Commit]
    merged: dict[str, str] = field(default_factory=dict)
    holds_history: bool = False
    has_history: bool = False

    def tokens(self) -> dict[str, str]:
        return self.merged | {commit.name: commit.token for commit in self.recent}

    def continues_history(self) -> bool:
        if self.recent:
            return self.markers.notes(self.recent[-1])["has_history"]
        return self.has_history


class Ledger:
    """Delivery attempts in Parquet, partitioned by the UTC date of `sent_at`.

    Files are sorted by event type, platform and status. Appends are atomic, and idempotent by
    name. `compact` merges the files and commit markers of all existing appends, which keeps the
    cost of opening the ledger bounded.

    Args:
        folder: Storage location of the ledger. It does not have to exist yet.
        history: Read-only earlier attempts stored elsewhere. Use this to continue an existing
            log, or make a working copy of one, without copying its files. After an append, the
            ledger cannot be read without this history, because old events would be resent.
    """

    def __init__(self, folder: Folder, history: DataFrame | None = None) -> None:
        self.folder = folder
        self.history = history
        self._rewrites = CommitLog(folder / "_rewrites")
        self._held: _Generation | None = None
        self._written: list[Folder] = []

    def _generation(self) -> _Generation:
        return self._held or self._stored_generation()

    def _stored_generation(self) -> _Generation:
        for rewrite in self._rewrites.all()[-1:]:
            commit_log = CommitLog(self.folder / "_rewrites" / rewrite.token)
            metadata = self._rewrites.notes(rewrite)
            return _Generation(rewrite.token, commit_log, commit_log.all(), **metadata)
        commit_log = CommitLog(self.folder)
        return _Generation(_FIRST_GENERATION, commit_log, commit_log.all())

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the commit listing for a `with` block, in which only this instance may write."""
        is_outermost, self._held = self._held is None, self._generation()
        try:
            yield
        finally:
            if is_outermost:
                self._held = None

    def location(self) -> Folder:
        """Return the date-partitioned folder that new appends are written to."""
        return self.folder / self._generation().name

    def _merged_files(self, generation_name: str) -> Folder:
        return self.folder / f"{generation_name}.merged"

    def exists(self) -> bool:
        """Return whether there is a ledger to read, even an empty one."""
        return self.history is not None or self.location().exists()

    def create(self) -> None:
        """Create an empty ledger if none exists."""
        self.location().create()

    def append_tokens(self) -> dict[str, str]:
        """Map each append name to its unique write token, oldest first."""
        return self._generation().tokens()

    def append_names(self) -> list[str]:
        """Return the names of all appends, oldest first."""
        return list(self.append_tokens())

    def version(self) -> int:
        """Return the number of committed appends."""
        return len(self.append_tokens())

    def append(
        self,
        df: DataFrame,
        name: str,
        *,
        at: datetime | None = None,
        verbatim: bool = False,
        replace: bool = False,
    ) -> int:
        """Append `df` unless `name` is already committed, and return the number of rows written.

        Only the required columns must be present. Missing columns default to 0 for the value, USD
        for the currency, `at` (or now) for the log timestamps, and null otherwise. Explicit nulls
        are preserved. Messages are truncated to `MESSAGE_LIMITS` unless `verbatim` is set.

        With `replace`, the rows supersede an existing append of the same name. Each task writes
        one file per date it holds, so pass data spanning many days through `repartition_by_day`.

        Raises:
            LedgerWriteError: If a required column is missing or has a null, or the write fails.
        """
        generation = self._generation()
        token = new_token(name)
        already_committed = name in generation.tokens()
        if already_committed and not replace:
            return 0
        limits = {} if verbatim else MESSAGE_LIMITS
        truncated = {
            column: truncate_text(col(column), limit)
            for column, limit in limits.items()
        }
        try:
            conformed = _add_storage_columns(
                _conform_to_ledger_schema(df, at or datetime.now(UTC)).withColumns(
                    truncated
                ),
                token,
            )
            metadata = _write(
                conformed, self.folder / generation.name, "sent_date", "append_token"
            )
            if metadata["rows"] or already_committed:
                metadata["has_history"] = self.history is not None
                generation.recent.append(
                    generation.markers.add(token, metadata, generation.recent)
                )
        except Exception as error:
            raise LedgerWriteError(
                f"append {name} to {self.folder.path}: {error}"
            ) from error
        self._written += self._day_folders(generation, token, metadata)
        log.info(
            "Append %s wrote %d rows to %s", name, metadata["rows"], self.folder.path
        )
        return metadata["rows"]

    def _day_folders(
        self, generation: _Generation, token: str, metadata: dict
    ) -> list[Folder]:
        location = self.folder / generation.name
        return [
            location / f"sent_date={day}/append_token={token}"
            for day in metadata["days"]
        ]

    def _rewrite(self, df: DataFrame, holds_history: bool) -> None:
        """Write `df` as a new generation, which becomes current once the write is committed."""
        generation = self._generation()
        token = new_token(_FIRST_GENERATION)
        _write(
            df.select(*_STORAGE_SCHEMA.fieldNames()),
            self._merged_files(token),
            "sent_date",
        )
        (self.folder / token).create()
        history_flags = {
            "holds_history": holds_history,
            "has_history": generation.continues_history(),
        }
        self._rewrites.add(token, {"merged": generation.tokens(), **history_flags})
        self._written.append(self._merged_files(token))
        self._held = self._held and self._stored_generation()

    def keep_only(self, filter_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the ledger to the rows returned by `filter_rows`, which must keep all columns.

        Retained history rows are copied into the ledger. The previous files are left untouched.
        """
        retained = filter_rows(self._with_history())
        self._rewrite(repartition_by_day(retained), holds_history=True)

    def compact(self) -> None:
        """Merge all appends into as few files per day as `ROWS_PER_FILE` allows.

        Rows are unchanged and every append stays committed. Superseded files written by this
        instance are deleted. `unused_folders` lists the others for cleanup.
        """
        if not self._generation().recent:
            return
        file_count_sql = f"least(files, ceil(attempts / {ROWS_PER_FILE})) AS files"
        files_per_day = broadcast(
            self.layout().selectExpr("sent_date AS day", file_count_sql)
        )
        df = self._stored().join(files_per_day, expr("sent_date <=> day"))
        repartitioned = df.repartition(
            "sent_date", pmod(xxhash64(*LEDGER_COLUMNS), "files")
        )
        self._rewrite(repartitioned, self._generation().holds_history)
        *superseded, current = self._written
        self._written = [current]
        for folder in superseded:
            folder.remove()

    def layout(self) -> DataFrame:
        """Count the stored `attempts` and data `files` in each `sent_date` partition."""
        rows_per_file = self._stored().groupBy("sent_date", "file_path").count()
        return rows_per_file.groupBy("sent_date").agg(
            F.sum("count").alias("attempts"), count("*").alias("files")
        )

    def unused_folders(self) -> list[Folder]:
        """Return the folders superseded by a rewrite, which new readers no longer need."""
        names = [
            _FIRST_GENERATION,
            *(rewrite.token for rewrite in self._rewrites.all()),
        ][:-1]
        folders = [
            *(self.folder / name for name in names),
            *map(self._merged_files, names),
        ]
        return [folder for folder in folders if folder.exists()]

    def read(self, without: Collection[str] = ()) -> DataFrame:
        """Read all attempts with their `sent_date`, excluding the appends named in `without`."""
        return self._with_history(without).drop("append_token")

    def appended(self, *names: str) -> DataFrame:
        """Read the attempts written by the named appends, with their `sent_date`.

        Uncompacted appends are read directly from their own partition folders.
        """
        generation = self._generation()
        selected_tokens = set(map(generation.tokens().get, names))
        paths = [
            folder.path
            for commit in generation.recent
            if commit.token in selected_tokens
            for metadata in [generation.markers.notes(commit)]
            for folder in self._day_folders(generation, commit.token, metadata)
        ]
        dfs = [self._open(self.folder / generation.name, *paths)] if paths else []
        if merged_tokens := selected_tokens.intersection(generation.merged.values()):
            dfs.append(
                self._open(self._merged_files(generation.name)).filter(
                    _matches_tokens(merged_tokens)
                )
            )
        return self._union(dfs).drop("append_token", "file_path")

    def _open(self, base: Folder, *paths: str) -> DataFrame:
        reader = self.folder.spark.read.schema(_STORAGE_SCHEMA).option(
            "basePath", base.path
        )
        return reader.parquet(*paths or [base.path]).select(
            *_STORAGE_SCHEMA.names, "_metadata.file_path"
        )

    def _union(self, dfs: list[DataFrame]) -> DataFrame:
        if dfs:
            return reduce(DataFrame.union, dfs)
        empty_df = self.folder.spark.createDataFrame([], _STORAGE_SCHEMA).limit(0)
        return empty_df.withColumn("file_path", lit(""))

    def _stored(self, without: Collection[str] = ()) -> DataFrame:
        """Read the committed rows in the ledger's own files, each with its `file_path`."""
        generation, dfs = self._generation(), []
        selected_tokens = {
            token for name, token in generation.tokens().items() if name not in without
        }
        if recent_tokens := selected_tokens.intersection(
            commit.token for commit in generation.recent
        ):
            dfs.append(
                self._open(self.folder / generation.name).filter(
                    _matches_tokens(recent_tokens)
                )
            )
        if generation.name != _FIRST_GENERATION:
            excluded_tokens = set(generation.merged.values()) - selected_tokens
            dfs.append(
                self._open(self._merged_files(generation.name)).filter(
                    ~_matches_tokens(excluded_tokens)
                )
            )
        return self._union(dfs)

    def _with_history(self, without: Collection[str] = ()) -> DataFrame:
        with self.held():
            generation = self._generation()
            stored = self._stored(without).drop("file_path")
        if generation.holds_history:
            return stored
        if self.history is not None:
            return _add_storage_columns(
                self.history.select(*LEDGER_COLUMNS), _HISTORY_TOKEN
            ).union(stored)
        if generation.continues_history():
            raise ValueError(
                f"{self.folder.path} continues a history, but none was given"
            )
        return stored


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance attempts by `sent_date`, splitting oversized days across multiple partitions."""
    return df.withColumn("sent_date", utc_date("sent_at")).hint(
        "rebalance", "sent_date"
    )
