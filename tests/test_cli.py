"""Tests for the CLI, using a fake sender instead of the ad platform APIs."""

import json

import pytest

from clickledger import Folder, Ledger, cli
from clickledger.delivery.stand_in import FakeSender
from clickledger.plans.catalog import PLANS
from clickledger.sources.store import TableStore
from clickledger.vocabulary import GOOGLE, MICROSOFT
from tests.support import (
    CATALOG,
    ago,
    make_attempt,
    make_df,
    order,
    profile,
    rows,
    trial,
    write_tables,
)

RUN_ID = "20250701T000000Z"


@pytest.fixture
def places(spark, tmp_path, monkeypatch):
    rows_by_table = {
        "trials": [trial("t"), trial("old", trial_started_at=ago(40))],
        "payments": [order("p")],
        "user_profiles": [profile()],
        "ledger": [
            make_attempt("p", "failed"),
            make_attempt("p"),
            make_attempt("lost", "failed", sent_at=None),
        ],
    }
    catalog_df = make_df(spark, "action_catalog", CATALOG)
    monkeypatch.setattr(cli, "connect", lambda *_: (FakeSender(), catalog_df))
    tables_dir = write_tables(tmp_path / "tables", rows_by_table)
    return [
        f"--tables={tables_dir}",
        f"--ledger={tmp_path}/ledger",
        "--continue-history",
    ]


@pytest.fixture
def sync(places, tmp_path):
    return ["sync", *places, f"--runs={tmp_path}/runs"]


def test_sync_applies_cli_options_and_can_be_resumed(spark, tmp_path, sync):
    options = [
        "--run-time=2025-07-01",
        "--google-customer-id=42",
        "--currency-code=CHF",
    ]
    assert (
        cli.main([*sync, *options, "--action-name", MICROSOFT, "trial_start", "Signup"])
        == 0
    )
    assert cli.main([*sync, f"--resume={RUN_ID}"]) == 0
    attempts_df = Ledger(Folder(spark, str(tmp_path / "ledger"))).appended(
        f"{RUN_ID}.conversions"
    )
    assert rows(
        attempts_df, "event_id", "platform", "conversion_action", "currency_code"
    ) == [
        ("p", MICROSOFT, "UET Document Purchase", "CHF"),
        ("t", GOOGLE, "Trial Start DWH", "CHF"),
        ("t", MICROSOFT, "Signup", "CHF"),
    ]


def test_sync_reports_failed_event_family_and_exits_nonzero(tmp_path, sync, capsys):
    (tmp_path / "tables" / "trials.parquet").write_text("made-up damage")
    assert cli.main([*sync, "--google-customer-id=42", "--run-time=2025-07-01"]) == 1
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|document|microsoft_ads|1|0|1|0|NULL|" in stdout
    assert "|trial|google_ads|0|0|0|0|NULL|" not in stdout


def test_requeued_sync_and_ledger_compaction_succeed(tmp_path, sync, capsys):
    options = ["--google-customer-id=42", "--run-time=2025-07-01"]
    assert cli.main([*sync, *options]) == cli.main([*sync, *options, "--requeued"]) == 0
    assert cli.main(["compact", f"--ledger={tmp_path}/ledger"]) == 0
    assert f"No longer needed: {tmp_path}/ledger/attempts" in capsys.readouterr().out


def test_plan_run_time_defaults_to_now(places, capsys):
    for run_time_args, is_due in [([], False), (["--run-time=2025-07-01"], True)]:
        assert cli.main(["plan", "pending_deliveries", places[0], *run_time_args]) == 0
        assert ("trial_start" in capsys.readouterr().out) == is_due


def test_dry_run_prints_due_counts_and_writes_nothing(tmp_path, sync, capsys):
    assert (
        cli.main([*sync, "--dry-run", "--run-time=2025-07-01", "--lookback-days=60"])
        == 0
    )
    assert "|trial|2|2|2|" in capsys.readouterr().out.replace(" ", "")
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]


def test_invalid_option_is_reported_as_usage_error(sync, capsys):
    with pytest.raises(SystemExit):
        cli.main([*sync, "--lookback-days=-1"])
    assert "lookback_days" in capsys.readouterr().err


def test_report_reads_stored_ledger_after_archiving(tmp_path, places, capsys):
    assert (
        cli.main(
            ["archive", *places, f"--archive={tmp_path}/old", "--before=2025-07-01"]
        )
        == 0
    )
    assert "Archived 1 attempts" in capsys.readouterr().out
    output_args = [f"--output={tmp_path}/report", "--format=json"]
    command = ["plan", "ledger_status_report", "--run-time=2025-06-29"]
    assert cli.main([*command, *places, *output_args]) == 0
    (report_path,) = (tmp_path / "report").glob("*.json")
    assert json.loads(report_path.read_text())["status"] == "sent"


def test_report_fails_when_ledger_is_missing(places, capsys):
    with pytest.raises(SystemExit):
        cli.main(["plan", "recent_failures", *places[:2]])
    assert "no ledger" in capsys.readouterr().err


def test_plan_overwrites_previous_queue_in_persistent_store(spark, tmp_path, places):
    store = TableStore(Folder(spark, str(tmp_path / "queues")))
    for max_retries, expected_dead_letters in [(1, [("lost",)]), (2, [])]:
        command = ["plan", "exhausted_deliveries", f"--max-retries={max_retries}"]
        assert cli.main([*command, *places, f"--store={store.folder.path}"]) == 0
        assert rows(store.read("dead_letters"), "event_id") == expected_dead_letters


def test_plans_command_lists_every_plan(capsys):
    assert cli.main(["plans"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
