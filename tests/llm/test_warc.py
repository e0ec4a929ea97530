"""Tests for WARC round trips and third-party WACZ layouts. Archive corruption is simulated."""

import gzip
import json
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from clickledger.llm import warc_reader, zip_directory
from clickledger.llm.warc_writer import write_archives
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import NOW, column, rows


def pages(spark, input_rows: list[tuple]):
    df = spark.createDataFrame(input_rows, "page_id long, url string, html string")
    return with_clashing_columns(df)


def write_external_package(
    path: Path, index_name: str, warc_compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a WACZ with one plain and one record-gzipped WARC, with junk bytes between records."""
    lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as package:
        for name, encode in (("a.warc", bytes), ("b.warc.gz", gzip.compress)):
            data = b""
            for url in (f"{name}/1", f"{name}/2"):
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                record = encode(
                    f"{header}Content-Length: {len(url)}\r\n\r\n{url}\r\n\r\n".encode()
                )
                location = {
                    "filename": name,
                    "offset": str(len(data)),
                    "length": str(len(record)),
                }
                lines.append(f"key 2025 {json.dumps({'url': url} | location)}")
                data += record + b"stray"
            package.writestr(f"archive/{name}", data, warc_compression)
        index = [f"{line}\n".encode() for line in lines]
        index = map(gzip.compress, index) if index_name.endswith(".gz") else index
        package.writestr(f"indexes/{index_name}", b"".join(index), zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_locates_all_members(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    contents = {"empty": b"", "größe": b"PK\5\6" * 9, "large": bytes(3_000_000)}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\5\6 is not where the directory ends"
        for name, data in contents.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "large" else None
            )
    assert (b"PK\6\6" in (tmp_path / "a.zip").read_bytes()) == zip64

    with zip_directory.open_archive(f"file:{tmp_path}/a.zip") as file:
        members = zip_directory.iter_members(file)
        assert {
            m.name: b"".join(zip_directory.content(file, m)) for m in members
        } == contents


def test_reads_only_selected_records_from_external_packages(spark, tmp_path):
    write_external_package(tmp_path / "one 1.wacz", "index.cdxj")
    write_external_package(tmp_path / "two.wacz", "index.cdx.gz")
    archives = warc_reader.list_archives(spark, str(tmp_path))
    index = warc_reader.read_index(
        archives.union(archives).union(spark.sql("SELECT NULL"))
    )
    assert index.count() == 8
    records = warc_reader.read_records(index.filter("url LIKE '%/2'"))
    expected = [
        ("resource", url, None, url.encode()) for url in ("a.warc/2", "b.warc.gz/2")
    ]
    assert rows(records, "record_type", "url", "http_head", "payload") == sorted(
        expected * 2
    )


@pytest.mark.parametrize(
    "fault", ["no ZIP directory", "no CDXJ index", "not a stored member"]
)
def test_unreadable_package_error_includes_filename(spark, tmp_path, fault):
    path = tmp_path / "bad.wacz"
    compression = zipfile.ZIP_DEFLATED if "stored" in fault else zipfile.ZIP_STORED
    write_external_package(
        path, "notes.txt" if "CDXJ" in fault else "index.cdxj", compression
    )
    if "ZIP" in fault:
        path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(PythonException, match=f"bad.wacz: .*{fault}"):
        warc_reader.read_index(warc_reader.list_archives(spark, str(path))).count()


def test_edge_case_pages_round_trip(spark, folder):
    shared_html = "é" * 50
    small_html = "x" * 99
    large_html = generate_text(1, 400_000)
    input_rows = [
        (n, f"http://a.example/{n}", shared_html) for n in (7, 3, 3, 9, 9, None)
    ]
    input_rows += [
        (1, None, None),
        (2, "", ""),
        (4, "a b\r\nWARC-Type: x", small_html),
        (5, "é", small_html),
    ]
    input_rows += [
        (6, "http://b", large_html),
        (8, "http://c", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    archives = write_archives(
        pages(spark, input_rows).coalesce(2), folder, NOW, package_bytes=1500
    )
    assert archives.count() > 2
    assert not any(
        zipfile.ZipFile(uri[5:]).testzip() for uri in column(archives, "archive")
    )

    records = warc_reader.read_records(warc_reader.read_index(archives))
    records = records.selectExpr("*", "bigint(headers['warc-page-id']) AS id")
    resolved_df = warc_reader.with_originals(records, ["id", "payload"])
    actual = rows(resolved_df.selectExpr("id AS page", "record_type", "original.*"))
    expected = [
        (
            n,
            *(("revisit", 3) if n in (7, 9) else ("response", n)),
            (html or "").encode(),
        )
        for n, _, html in input_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_round_trips(spark, folder):
    archives = write_archives(pages(spark, []), folder, NOW)
    assert warc_reader.read_records(warc_reader.read_index(archives)).isEmpty()
