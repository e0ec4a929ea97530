"""Read WARC records from ZIP archives (WACZ) without extracting them.

An archive stores its WARC files without ZIP compression, alongside CDXJ indexes of record offsets.
`read_index` loads these indexes as a DataFrame of byte ranges, which can be filtered or joined
before `read_records` fetches only the remaining ranges. Ranges are partitioned by offset, so many
tasks can read one large archive in parallel.
"""

import gzip
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from clickledger.llm import zip_directory
from clickledger.llm.zip_directory import ArchiveError, Member
from clickledger.operators.joins import salted_join
from clickledger.sources.store import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "member": pa.string(),
        "url": pa.string(),
        "captured": pa.string(),
        "mime": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 10_000
# Records that start in the same archive block of this size are coalesced into a single read.
_READ_BYTES = 256 * 1024


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the `archive` path of every file in a directory or glob, without opening any file."""
    return spark.read.format("binaryFile").load(path).selectExpr("path AS archive")


def _read_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    chunks = zip_directory.content(file, index)
    if index.name.endswith(".gz"):
        chunks = zip_directory.decompress_chunks(chunks, _GZIP_WINDOW)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_index_line(line: bytes, members_by_name: dict[str, Member]) -> tuple:
    """Parse a CDXJ line into the record's byte range in the archive and its metadata."""
    _, timestamp, fields = line.decode().split(" ", 2)
    entry = json.loads(fields)
    member = members_by_name.get(posixpath.basename(entry["filename"]))
    offset = int(entry["offset"])
    length = int(entry["length"])
    if member is None or member.method != zip_directory.STORED:
        raise ArchiveError(f"{entry['filename']} is not a stored member")
    if not 0 <= offset < offset + length <= member.size:
        raise ArchiveError(f"the index points outside {member.name}")
    metadata = entry.get("url"), timestamp, entry.get("mime")
    return member.offset + offset, length, member.name, *metadata


def _read_index_rows(archive: str) -> Iterator[tuple]:
    try:
        with zip_directory.open_archive(archive) as file:
            members = list(zip_directory.iter_members(file))
            members_by_name = {
                posixpath.basename(member.name): member for member in members
            }
            indexes = [
                member for member in members if member.name.endswith(_INDEX_SUFFIXES)
            ]
            if not indexes:
                raise ArchiveError("there is no CDXJ index")
            for index in indexes:
                for line in _read_index_lines(file, index):
                    if line.strip() and not line.startswith(b"!"):
                        yield archive, *_parse_index_line(line, members_by_name)
    except (ValueError, KeyError, zlib.error) as error:
        raise ArchiveError(f"cannot read {archive}: {error}") from error


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            for rows in batched(_read_index_rows(archive), _ROWS_PER_BATCH):
                yield _to_record_batch(rows, _INDEX_SCHEMA)


def _repartition_for_reads(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, I/O-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record for the paths in the `archive` column.

    Each row has `archive`, `offset` and `length`, the WARC file as `member`, and `url`, `captured`
    and `mime` from the index. Null and duplicate paths are skipped, and other columns are ignored.
    Reading fails with `ArchiveError` if an archive is corrupt or has no index.
    """
    paths = archives.select("archive").where("archive IS NOT NULL")
    distinct_paths = _repartition_for_reads(paths, "archive").distinct()
    return distinct_paths.mapInArrow(_read_indexes, from_arrow_schema(_INDEX_SCHEMA))


def parse_record(raw_record: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    """Parse a record into WARC headers (keyed by lowercase name), HTTP head if any, and payload."""
    record = (
        gzip.decompress(raw_record)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    header_block, _, body = record.partition(_BLANK_LINE)
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ArchiveError("this is no whole WARC record")
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, body[:length]
    http_head, _, payload = body[:length].partition(_BLANK_LINE)
    return headers, http_head, payload


def _read_records_at(
    file: pa.NativeFile, ranges: list[tuple[str, int, int]]
) -> Iterator[tuple]:
    """Fetch the records in nearby byte ranges with one read. `ranges` must be sorted by offset."""
    start = ranges[0][1]
    data = file.read_at(
        max(offset + length for _, offset, length in ranges) - start, start
    )
    for archive, offset, length in ranges:
        try:
            yield archive, offset, *parse_record(
                data[offset - start : offset - start + length]
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(
                f"cannot read {archive} at byte {offset}: {error}"
            ) from error


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for archive, archive_ranges in groupby(ranges, itemgetter(0)):
        with zip_directory.open_archive(archive) as file:
            for _, block_ranges in groupby(
                archive_ranges, lambda row: row[1] // _READ_BYTES
            ):
                yield _to_record_batch(
                    _read_records_at(file, list(block_ranges)), _RECORD_SCHEMA
                )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each `read_index` row, skipping null archives, offsets or lengths.

    Returns `archive`, `offset`, `record_id`, `record_type`, `url`, `refers_to`, all WARC `headers`,
    `http_head`, and the raw `payload` as transferred. Revisit records have an empty payload.
    """
    ranges = index.select("archive", "offset", "length").dropna()
    partitioned = _repartition_for_reads(
        ranges, "archive", expr(f"offset div {_READ_BYTES}")
    )
    sorted_ranges = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    ).selectExpr(
        "*",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
    )


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an `original` struct with the `columns` of the record that stores each row's payload.

    A revisit resolves to the record it refers to, or null if that is missing from `records`. Other
    records resolve to themselves. The input is materialized, so select only needed columns first.
    """
    records = materialize(records, "records")
    with_original = records.withColumn("original", struct(*columns))
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = with_original.where(~is_revisit)
    originals = non_revisits.selectExpr("record_id AS refers_to", "original")
    revisits = records.where(is_revisit).select("refers_to", struct("*").alias("row"))
    resolved = salted_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return non_revisits.unionByName(resolved.select("row.*", "original"))
