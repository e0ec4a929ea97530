"""Write pages as WARC records in ZIP packages (WACZ), deduplicating identical payloads."""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2

from clickledger.llm.expressions import text_or_empty
from clickledger.llm.zip_directory import resolve_filesystem_and_path
from clickledger.operators.joins import salted_join
from clickledger.sources.folders import Folder
from clickledger.sources.store import TableStore, materialize

PAGE_ID_HEADER = "WARC-Page-ID"
MANIFEST = "manifest"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_PAGES_PER_BATCH = 256


class _Page(NamedTuple):
    page_id: int | None
    url: str
    digest: str
    payload_bytes: int
    payload: bytes
    original_id: int | None

    @property
    def uri(self) -> str:
        return quote(self.url, _URI_PUNCTUATION) or "about:blank"


def _record_id(page_id: int | None, digest: str, captured: datetime) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured} {page_id} {digest}').urn}>"


def _serialize_record(page: _Page, captured: datetime) -> bytes:
    block = _HTTP_HEAD % page.payload_bytes + page.payload
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page.page_id, page.digest, captured),
        "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        PAGE_ID_HEADER: page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page.original_id is not None:
        headers["WARC-Type"] = "revisit"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page.original_id, page.digest, captured)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _format_index_line(
    page: _Page, captured: datetime, offset: int, length: int
) -> bytes:
    host, _, path = (
        page.uri.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    labels = reversed(quote(host, ":").removeprefix("www.").split("."))
    entry = {
        "url": page.uri,
        "mime": "text/html" if page.original_id is None else "warc/revisit",
        "status": 200,
        "digest": f"sha256:{page.digest}",
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    return f"{','.join(labels)})/{path} {captured:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member into the package and return its resource entry for `datapackage.json`."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    uri: str, pages: Iterator[_Page], captured: datetime, max_bytes: int
) -> int:
    """Write pages until the records and index reach `max_bytes`, and return the record count."""
    index: list[bytes] = []

    def iter_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for page in pages:
            yield (
                record := zlib.compress(
                    _serialize_record(page, captured), 1, _GZIP_WINDOW
                )
            )
            index.append(_format_index_line(page, captured, offset, len(record)))
            offset = offset + len(record)
            index_bytes = index_bytes + len(index[-1])
            if offset + index_bytes >= max_bytes:
                return

    file_system, path = resolve_filesystem_and_path(uri)
    with (
        file_system.open_output_stream(path, buffer_size=1024**2) as file,
        zipfile.ZipFile(file, "w") as package,
    ):
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", iter_records()),
            _add_member(package, "indexes/index.cdxj", sorted(index)),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, captured: datetime, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        _Page(**row)
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_BATCH)
        for row in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
    )
    for first_page in pages:
        uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        record_count = _write_package(
            uri, chain([first_page], pages), captured, max_bytes
        )
        yield pa.record_batch({"archive": [uri], "records": [record_count]})


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id`, `digest` and `original_id` of each page with a duplicate payload."""
    large_pages = pages.filter(col("payload_bytes") >= min_bytes).select(
        "page_id", "digest"
    )
    digests = materialize(large_pages, "digests")
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")
    )
    originals = id_ranges.filter("original_id < last_id").drop("last_id")
    revisits = salted_join(digests, originals, ["digest"]).filter(
        "page_id != original_id"
    )
    return materialize(revisits.distinct(), "revisits")


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured: datetime,
    min_revisit_bytes: int = 100,
    package_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes
    a response record and the others become revisit records that refer to it. A null `html` is
    written as an empty payload, and a null or empty `url` as `about:blank`. Duplicate rows produce
    duplicate records, and a page with a null ID is always a response. Other columns are ignored,
    and empty input produces no package.

    The manifest lists each `archive` path and its number of `records`. It is also saved in the
    folder as the `MANIFEST` table of a `TableStore`. Read the listed files rather than the whole
    folder: a failed task leaves orphaned files, and its retry rewrites them under new names.
    """
    payload = coalesce("html", lit("")).cast("binary")
    prepared = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        sha2(payload, 256).alias("digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    records = prepared.join(
        _find_revisits(prepared, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    records = records.withColumn("payload", expr("nvl2(original_id, X'', payload)"))

    folder.create()
    write_partition = partial(
        _write_partition,
        folder=folder.uri(),
        captured=captured.astimezone(UTC),
        max_bytes=package_bytes,
    )
    manifest = records.mapInArrow(write_partition, "archive string, records long")
    return TableStore(folder).publish(MANIFEST, manifest)
