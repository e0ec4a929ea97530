"""Tests for ledger storage and the jobs that recover and archive attempts."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickledger import Ledger, LedgerWriteError
from clickledger.jobs.archive import archive_resolved_failures
from clickledger.jobs.digest import load_compacted_history
from clickledger.jobs.recovery import UploadRecovery
from clickledger.plans import extraction, upkeep, upkeep_sql
from clickledger.sources.ledger import repartition_by_day
from clickledger.sources.schemas import LEDGER_COLUMNS, REQUIRED_LEDGER_COLUMNS
from clickledger.vocabulary import GOOGLE
from tests.messy import generate_messy_tables
from tests.support import (
    NOW,
    OPTIONS,
    ago,
    assert_same_rows,
    make_attempt,
    column,
    connect_duckdb,
    make_df,
    rows,
    warehouse,
)


def files(folder):
    return sorted(path for path in Path(folder.path).rglob("*") if path.is_file())


def stop(*_, **__):
    raise KeyboardInterrupt


def test_new_ledger_is_empty_with_expected_columns(folder):
    ledger = Ledger(folder / "ledger")
    assert not ledger.exists()
    ledger.create()
    assert ledger.exists()
    assert ledger.read().columns == [*LEDGER_COLUMNS, "sent_date"]
    assert ledger.read().isEmpty()


def test_history_round_trips_through_sorted_date_partitions(spark, folder):
    history_df = make_df(spark, "ledger", generate_messy_tables(seed=1)["ledger"])
    ledger = Ledger(folder)
    assert ledger.append(repartition_by_day(history_df), "load") == history_df.count()
    assert_same_rows(ledger.read().drop("sent_date"), history_df)
    assert "sent_date=2025-06-30" in ledger.location().names()
    data_files = [path for path in files(folder) if path.suffix == ".parquet"]
    assert len(data_files) == len(ledger.location().names())
    for path in data_files:
        table = pq.ParquetFile(path).read(["event_type", "platform", "status"])
        stored_rows = [tuple(row.values()) for row in table.to_pylist()]
        assert stored_rows == sorted(stored_rows)


def test_repeated_create_repeated_append_and_empty_append_are_noops(spark, folder):
    ledger = Ledger(folder)
    attempts_df = make_df(spark, "ledger", [make_attempt("a")] * 2)
    assert ledger.append(attempts_df, "first") == 2
    files_before = files(folder)
    ledger.create()
    assert ledger.append(attempts_df, "first") == 0
    assert ledger.append(attempts_df.filter("event_id = 'none'"), "idle") == 0
    assert files(folder) == files_before


@pytest.mark.parametrize("required", REQUIRED_LEDGER_COLUMNS)
def test_null_in_required_column_fails_entire_append(spark, folder, required):
    ledger = Ledger(folder)
    attempts = [make_attempt("a"), make_attempt("b") | {required: None}]
    with pytest.raises(LedgerWriteError, match=f"has no {required}"):
        ledger.append(make_df(spark, "ledger", attempts), "bad")
    assert files(folder) == []


def test_read_ignores_files_from_uncommitted_append(spark, folder, tmp_path):
    ledger = Ledger(folder)
    ledger.append(make_df(spark, "ledger", [make_attempt("a")]), "first")
    (committed_dir,) = tmp_path.glob("attempts/*/append_token=*")
    shutil.copytree(committed_dir, committed_dir.with_name("append_token=second-0123"))
    assert column(ledger.read(), "event_id") == ["a"]


def test_ledger_combines_existing_history_with_new_appends(spark, folder):
    ledger = Ledger(folder, history=make_df(spark, "ledger", [make_attempt("old")]))
    ledger.append(make_df(spark, "ledger", [make_attempt("new")]), "run")
    assert column(ledger.read(), "event_id") == ["new", "old"]
    assert column(ledger.read(without=["run"]), "event_id") == ["old"]
    assert column(ledger.appended("run"), "event_id") == ["new"]
    with pytest.raises(ValueError, match="continues a history"):
        Ledger(folder).read()


def test_digest_matches_ledger_for_any_excluded_appends(spark, folder):
    ledger = Ledger(
        folder / "ledger",
        history=make_df(spark, "ledger", [make_attempt("e", "failed")]),
    )
    for name, copies in [("a", 2), ("b", 4), ("c", 8)]:
        ledger.append(
            make_df(spark, "ledger", [make_attempt("e", "failed")] * copies), name
        )
    for excluded, failures in [
        (["a"], 13),
        (["b"], 11),
        (["b", "c"], 3),
        ([], 15),
        (["c"], 7),
    ]:
        states_df = load_compacted_history(ledger, folder / "digest", excluded).states()
        assert sum(column(states_df, "failures")) == failures


def test_archiving_is_idempotent_and_preserves_rows_and_pending_items(spark, folder):
    tables = warehouse(spark, **generate_messy_tables(seed=3))
    live = Ledger(folder / "live", tables.ledger)
    archive = Ledger(folder / "archive")
    assert archive_resolved_failures(live, archive, OPTIONS.window_start) > 0
    assert_same_rows(live.read().union(archive.read()).drop("sent_date"), tables.ledger)
    for plan in (extraction.pending_deliveries, extraction.unsent_refunds):
        assert_same_rows(
            plan(spark, tables.replace(ledger=live.read())), plan(spark, tables)
        )
    files_before = files(folder)
    assert archive_resolved_failures(live, archive, OPTIONS.window_start) == 0
    assert files(folder) == files_before


def test_archiving_recovers_from_interruption_before_live_ledger_rewrite(
    spark, folder, monkeypatch
):
    live = Ledger(folder / "live")
    archive = Ledger(folder / "archive")
    attempts = [
        make_attempt("a", "failed"),
        make_attempt("a"),
        make_attempt("b", "failed"),
        make_attempt("c", "failed"),
    ]
    live.append(make_df(spark, "ledger", attempts), "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(live, "keep_only", stop)
        archive_resolved_failures(live, archive, NOW)
    assert (live.read().count(), archive.read().count()) == (4, 1)

    for event_id in ("b", "c"):
        live.append(make_df(spark, "ledger", [make_attempt(event_id)]), event_id)
        archive_resolved_failures(live, archive, NOW)
    assert rows(archive.read(), "event_id", "status") == [
        (name, "failed") for name in "abc"
    ]
    assert rows(live.read(), "event_id", "status") == [(name, "sent") for name in "abc"]
    assert column(live.appended("b"), "event_id") == ["b"]


@pytest.fixture
def uploads(spark):
    items = [make_attempt(f"e{n}", batch_id=n, idx=0) for n in range(3)]
    response = {
        "platform": GOOGLE,
        "kind": "conversion",
        "timed_out": False,
        "received_at": ago(1),
    }
    responses = [response | {"batch_id": n} for n in range(2)]
    return make_df(spark, "upload_items", items), make_df(
        spark, "upload_responses", responses
    )


def test_recovery_records_each_request_once_with_late_arriving_responses(
    folder, uploads
):
    items_df, responses_df = uploads
    recovery = UploadRecovery(Ledger(folder / "ledger"), folder / "claims")
    assert recovery.record(items_df, responses_df.filter("batch_id = 0"), OPTIONS) == 1
    assert recovery.record(items_df, responses_df, OPTIONS) == 1
    assert (
        recovery.record(items_df, responses_df, replace(OPTIONS, run_time=ago(-1))) == 0
    )
    assert column(recovery.attempts(), "event_id") == ["e0", "e1"]


def test_recovery_resumes_run_interrupted_before_append(folder, uploads, monkeypatch):
    ledger = Ledger(folder / "ledger")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ledger, "append", stop)
        UploadRecovery(ledger, folder / "claims").record(*uploads, OPTIONS)
    assert UploadRecovery(ledger, folder / "claims").record(*uploads, OPTIONS) == 2
    assert column(ledger.read(), "event_id") == ["e0", "e1"]


def test_two_recovery_jobs_can_share_a_ledger(folder, uploads):
    (items_df, responses_df), ledger = uploads, Ledger(folder / "ledger")
    for batch_id in (0, 1):
        recovery = UploadRecovery(ledger, folder / f"claims{batch_id}")
        assert (
            recovery.record(
                items_df, responses_df.filter(f"batch_id = {batch_id}"), OPTIONS
            )
            == 1
        )
        assert column(recovery.attempts(), "event_id") == [f"e{batch_id}"]


def test_append_defaults_missing_columns_preserves_nulls_and_truncates_messages(
    spark, folder
):
    messages = {"api_response": "😀" * 1001, "error_message": "x" * 2000}
    input_df = make_df(spark, "ledger", [make_attempt("a", sent_at=None, **messages)])
    ledger = Ledger(folder)
    ledger.append(
        input_df.select(*REQUIRED_LEDGER_COLUMNS, *messages, "sent_at"), "few", at=NOW
    )
    columns = (
        "conversion_value",
        "currency_code",
        "user_id",
        "sent_at",
        "created_at",
        *messages,
    )
    expected = (0.0, "USD", None, None, NOW, "😀" * 997 + "...", "x" * 2000)
    assert rows(ledger.read(), *columns) == [expected]
    with pytest.raises(LedgerWriteError, match="status is missing"):
        ledger.append(input_df.drop("status"), "fewer")


def test_compaction_preserves_rows_and_append_history(spark, folder):
    ledger = Ledger(folder, history=make_df(spark, "ledger", [make_attempt("old")]))
    for name in "abc":
        ledger.append(
            make_df(
                spark, "ledger", [make_attempt(name), make_attempt(name, sent_at=None)]
            ),
            name,
        )
    expected = rows(ledger.read())
    assert rows(ledger.layout(), "attempts", "files") == [(3, 3)] * 2

    ledger.compact()
    compacted_files = files(folder)
    assert sum(path.suffix == ".parquet" for path in compacted_files) == 2
    ledger.compact()
    assert ledger.append(make_df(spark, "ledger", [make_attempt("c")]), "c") == 0
    assert (files(folder), rows(ledger.read())) == (compacted_files, expected)
    with pytest.raises(ValueError, match="continues a history"):
        Ledger(folder).read()

    ledger.append(make_df(spark, "ledger", [make_attempt("d")]), "d")
    assert column(ledger.appended("b", "d"), "event_id") == ["b", "b", "d"]
    assert column(ledger.read(without=["a", "b"]), "event_id") == ["c", "c", "d", "old"]


def test_interrupted_compaction_and_retry_preserve_rows_and_existing_files(
    spark, folder, monkeypatch
):
    ledger = Ledger(folder)
    for name in "ab":
        ledger.append(make_df(spark, "ledger", [make_attempt(name)]), name)
    files_before = files(folder)
    original_location = ledger.location()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(folder), "write_text", stop)
        ledger.compact()
    assert column(ledger.read(), "event_id") == ["a", "b"]

    Ledger(folder).compact()
    assert column(ledger.read(), "event_id") == ["a", "b"]
    assert set(files_before) <= set(files(folder)) and ledger.unused_folders() == [
        original_location
    ]


def test_compaction_report_matches_sql_and_shows_one_file_per_partition(spark, tables):
    report_df = upkeep.ledger_compaction(spark, str(tables))
    expected = connect_duckdb(tables).sql(upkeep_sql.ATTEMPTS_PER_DAY).to_arrow_table()
    assert_same_rows(report_df.drop("files_before", "files_after"), expected)
    assert all(
        files_after == 1 <= files_before
        for *_, files_before, files_after in rows(report_df)
    )
