"""End-to-end sync tests on small tables: requests sent, ledger entries and restart behavior.

All personal data is synthetic.
"""

import hashlib
import json
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from clickledger import (
    Folder,
    Ledger,
    LedgerWriteError,
    SchemaError,
    Step,
    SyncRun,
    SyncSetup,
    Warehouse,
    catch_up,
    run_requeued,
    run_sync,
    settle,
)
from clickledger.delivery import outbox
from clickledger.delivery.stand_in import FakeSender
from clickledger.jobs.requeue import get_skipped_items
from clickledger.jobs.run import CONVERSIONS, REFUNDS
from clickledger.plans import rehearsals
from clickledger.vocabulary import FAMILIES, GOOGLE, MICROSOFT
from tests.messy import generate_messy_tables
from tests.senders import (
    CrashingSender,
    CrashOnceSender,
    RecordingSender,
    RecoveringSender,
)
from tests.support import (
    CATALOG,
    NOW,
    OPTIONS,
    ago,
    make_arrow_table,
    assert_same_rows,
    make_attempt,
    column,
    make_df,
    order,
    profile,
    refund,
    rows,
    trial,
    warehouse,
    write_tables,
)

PERSON = profile(
    email=" Made.Up@example.org",
    last_name="Vexley ",
    city=" Ulm",
    state="",
    country="de",
    zip_code="89073",
)
NEXT_DAY_OPTIONS = replace(OPTIONS, run_time=NOW + timedelta(days=1))

# The order is accepted and then refunded. The fake sender rejects the trial.
SINGLE_RUN_ATTEMPTS = [
    ("p", GOOGLE, "sent"),
    ("p", MICROSOFT, "sent"),
    ("r", GOOGLE, "retracted"),
    ("r", MICROSOFT, "retracted"),
    ("t", GOOGLE, "failed"),
    ("t", MICROSOFT, "failed"),
]


@pytest.fixture
def shop(spark, folder, tmp_path):
    tables = warehouse(
        spark,
        trials=[trial("t", trial_started_at=ago(6, second=10))],
        payments=[order("p"), refund("r")],
        user_profiles=[PERSON],
    )
    sender = RecordingSender(tmp_path / "calls")
    return SyncSetup(tables, Ledger(folder / "ledger"), folder / "runs", sender)


def logged(attempts):
    return rows(attempts, "event_id", "platform", "status")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_purchase_is_sent_and_retracted_in_one_run(shop):
    run = run_sync(shop, OPTIONS)
    assert logged(shop.ledger.read()) == SINGLE_RUN_ATTEMPTS
    assert rows(run.summary()) == [(GOOGLE, 1, 1, 1, 2), (MICROSOFT, 1, 1, 1, 2)]
    assert not run.errors
    assert run.held_back() is None


def test_request_bodies_match_platform_formats(shop):
    run_sync(shop, OPTIONS)
    hashed_email = sha256("made.up@example.org")
    address = {
        "hashed_last_name": sha256("vexley"),
        "city": "Ulm",
        "country_code": "DE",
        "postal_code": "89073",
    }
    assert shop.sender.items(GOOGLE)[1] == {
        "conversion_action": "actions/document_purchase",
        "gclid": "g",
        "conversion_date_time": "2025-06-26 00:00:01+00:00",
        "conversion_value": 9.5,
        "currency_code": "USD",
        "order_id": "p",
        "consent": {"ad_user_data": "GRANTED", "ad_personalization": "GRANTED"},
        "user_identifiers": [
            {"user_identifier_source": "FIRST_PARTY", "hashed_email": hashed_email},
            {"user_identifier_source": "FIRST_PARTY", "address_info": address},
        ],
    }
    assert shop.sender.items(MICROSOFT)[1] == {
        "eventType": "custom",
        "eventId": "p",
        "eventName": "UET Document Purchase",
        "eventTime": int(ago(5).timestamp()),
        "adStorageConsent": "G",
        "userData": {"msclkid": "m", "em": hashed_email},
        "customData": {"value": 9.5, "currency": "USD"},
    }
    bodies = {
        (call.platform, call.kind): json.loads(call.body)
        for call in shop.sender.requests()
    }
    assert bodies[GOOGLE, "retraction"] == {
        "customer_id": "42",
        "partial_failure": True,
        "conversion_adjustments": [
            {
                "conversion_action": "actions/document_purchase",
                "adjustment_type": "RETRACTION",
                "order_id": "p",
                "adjustment_date_time": "2025-06-29 00:00:01+00:00",
            }
        ],
    }
    assert bodies[MICROSOFT, "retraction"] == {
        "continueOnValidationError": True,
        "data": [
            {
                "eventType": "custom",
                "eventId": "r",
                "eventName": "UET Document Purchase",
                "eventTime": int(ago(2).timestamp()),
                "adStorageConsent": "G",
                "userData": {"msclkid": "m"},
                "customData": {
                    "value": 0,
                    "currency": "USD",
                    "transactionId": "retract_r",
                },
            }
        ],
    }


def test_options_are_applied_to_stored_requests(shop):
    options = replace(
        OPTIONS, enhanced_conversions=False, currency_code="EUR", consent_granted=False
    )
    run = run_sync(shop, options, stop_after=(CONVERSIONS, Step.PREPARED))
    bodies = dict(rows(run.outbox(CONVERSIONS).requests(), "platform", "body"))
    google = json.loads(bodies[GOOGLE])["conversions"][0]
    microsoft = json.loads(bodies[MICROSOFT])["data"][0]
    assert "user_identifiers" not in google
    assert microsoft["userData"] == {"msclkid": "m"}
    assert google["currency_code"] == microsoft["customData"]["currency"] == "EUR"
    assert (google["consent"]["ad_user_data"], microsoft["adStorageConsent"]) == (
        "DENIED",
        "D",
    )
    assert shop.sender.requests() == []


@pytest.mark.parametrize("stage", [CONVERSIONS, REFUNDS])
@pytest.mark.parametrize("step", Step)
def test_restart_does_not_duplicate_requests_or_ledger_entries(shop, stage, step):
    run_sync(shop, OPTIONS, stop_after=(stage, step))
    for _ in range(2):
        run = run_sync(replace(shop, ledger=Ledger(shop.ledger.folder)), OPTIONS)
        assert (
            logged(run.attempts()) == logged(shop.ledger.read()) == SINGLE_RUN_ATTEMPTS
        )
        assert len(shop.sender.requests()) == 4


def test_reusing_run_id_with_different_options_raises(shop):
    run_sync(shop, OPTIONS, run_id="daily", stages=[])
    assert SyncRun.stored(shop, "daily").options == OPTIONS
    with pytest.raises(ValueError, match="other options"):
        run_sync(shop, replace(OPTIONS, renewals=True), run_id="daily")


def test_new_run_first_logs_deliveries_of_interrupted_run(shop):
    interrupted_run = run_sync(shop, OPTIONS, stop_after=(CONVERSIONS, Step.SENT))
    run_sync(shop, NEXT_DAY_OPTIONS)
    assert sorted(item["order_id"] for item in shop.sender.items(GOOGLE)) == [
        "p",
        "t",
        "t",
    ]
    assert set(column(interrupted_run.attempts(), "sent_at")) == {NOW}


def test_requests_superseded_by_another_run_are_replanned(shop):
    run_sync(shop, OPTIONS, stop_after=(CONVERSIONS, Step.PREPARED))
    run_sync(shop, NEXT_DAY_OPTIONS)
    assert column(run_sync(shop, OPTIONS).attempts(), "event_id") == ["t", "t"]


def test_retried_task_resends_but_is_logged_once(shop, tmp_path):
    run = run_sync(
        replace(shop, sender=CrashOnceSender(tmp_path / "died", shop.sender)), OPTIONS
    )
    assert logged(run.attempts()) == SINGLE_RUN_ATTEMPTS
    assert (len(shop.sender.requests()), len(set(shop.sender.requests()))) == (5, 4)


def test_repeated_worker_crashes_fail_one_stage_and_restart_recovers(shop):
    run_sync(shop, OPTIONS, run_id="before", stages=[CONVERSIONS])
    failed_run = run_sync(replace(shop, sender=CrashingSender("conversion")), OPTIONS)
    assert list(failed_run.errors) == [CONVERSIONS]
    assert column(failed_run.attempts(), "event_id") == ["r", "r"]
    with pytest.raises(ExceptionGroup, match=CONVERSIONS):
        failed_run.raise_errors()
    assert column(run_sync(shop, OPTIONS).attempts(), "event_id") == [
        "r",
        "r",
        "t",
        "t",
    ]


def test_invalid_user_profiles_do_not_block_refunds(shop):
    run_sync(shop, OPTIONS, stages=[CONVERSIONS])
    tables = shop.tables.replace(
        user_profiles=shop.tables.user_profiles.drop("user_id")
    )
    run = run_sync(replace(shop, tables=tables), NEXT_DAY_OPTIONS)
    assert list(run.errors) == [CONVERSIONS]
    assert set(run.failed_families()) == set(FAMILIES)
    assert column(run.attempts(), "status") == ["retracted"] * 2


@pytest.mark.parametrize(
    "user_id",
    [None, "array(user_id)", "string(raise_error('made-up damage in user_id'))"],
)
def test_invalid_trials_fail_only_the_trial_family(shop, user_id):
    trials = shop.tables.trials
    trials = (
        trials.withColumn("user_id", expr(user_id))
        if user_id
        else trials.drop("user_id")
    )
    run = run_sync(replace(shop, tables=shop.tables.replace(trials=trials)), OPTIONS)
    assert list(run.errors) == ["trial"]
    assert logged(run.attempts()) == SINGLE_RUN_ATTEMPTS[:4]
    failed = SyncRun.stored(shop, run.run_id).report().filter("error LIKE '%user_id%'")
    assert rows(failed, "family", "due") == [("trial", 0)] * 2


def test_run_reports_by_family_and_lists_rejections(spark, shop):
    tables = shop.tables.replace(
        action_catalog=make_df(spark, "action_catalog", CATALOG[:1])
    )
    run = run_sync(replace(shop, tables=tables), OPTIONS)
    assert run.report().count() == 10
    assert rows(run.report().filter("due > 0")) == [
        ("document", GOOGLE, 1, 1, 0, 0, None),
        ("document", MICROSOFT, 1, 0, 1, 0, None),
        ("refund", MICROSOFT, 1, 0, 1, 0, None),
        ("trial", GOOGLE, 1, 0, 0, 1, None),
        ("trial", MICROSOFT, 1, 0, 0, 1, None),
    ]
    assert (
        rows(run.rejections(), "event_id", "error_message")
        == [("t", "time: rejected")] * 2
    )


def test_refunds_match_conversions_from_partially_failed_stage(
    spark, shop, monkeypatch
):
    history_df = make_df(
        spark, "ledger", [make_attempt("older", conversion_time=ago(20))]
    )
    shop = replace(shop, ledger=Ledger(shop.ledger.folder, history_df), send_tasks=1)
    monkeypatch.setattr(outbox, "SHARDS_PER_WAVE_TASK", 1)
    failed_run = run_sync(
        replace(shop, sender=CrashingSender("conversion", (MICROSOFT,))), OPTIONS
    )
    assert list(failed_run.errors) == [CONVERSIONS]
    assert column(
        failed_run.attempts().filter("event_id = 'r'"), "original_event_id"
    ) == ["p"]

    assert (
        logged(run_sync(shop, OPTIONS).attempts())
        == SINGLE_RUN_ATTEMPTS[:3] + SINGLE_RUN_ATTEMPTS[4:]
    )
    assert [call.platform for call in shop.sender.requests()] == [MICROSOFT]
    assert SINGLE_RUN_ATTEMPTS[3] in logged(run_sync(shop, NEXT_DAY_OPTIONS).attempts())


def test_requeued_items_are_sent_once_unless_skipped_or_held_back(spark, shop):
    outage = [
        make_attempt("victim", "failed", sent_at=ago(days)) for days in (90, 89, 88)
    ]
    ledger = make_df(
        spark, "ledger", outage + [make_attempt("hopeless", "failed", sent_at=None)] * 3
    )
    unacknowledged = [
        make_attempt("open"),
        make_attempt("hopeless"),
        make_attempt("no click", click_id=""),
    ]
    items = [row | {"batch_id": 1, "idx": n} for n, row in enumerate(unacknowledged)]
    tables = shop.tables.replace(upload_items=make_df(spark, "upload_items", items))
    shop = replace(shop, tables=tables, ledger=Ledger(shop.ledger.folder, ledger))

    for _ in range(2):
        run = run_requeued(shop, OPTIONS)
        assert logged(run.attempts()) == [
            ("open", GOOGLE, "sent"),
            ("victim", GOOGLE, "sent"),
        ]
        assert [
            len(item["user_identifiers"]) for item in shop.sender.items(GOOGLE)
        ] == [2, 2]
    assert column(get_skipped_items(run), "event_id") == ["hopeless"]
    assert column(run.held_back(), "event_id") == ["no click"]


def test_digest_detects_new_history_rows(spark, shop, folder):
    def run_with_history(history, options, **kwargs):
        ledger = Ledger(shop.ledger.folder, make_df(spark, "ledger", history))
        return run_sync(
            replace(shop, ledger=ledger, digest=folder / "digest"), options, **kwargs
        )

    run_with_history([make_attempt("other")], OPTIONS)
    next_run = run_with_history(
        [make_attempt("other"), make_attempt("t")],
        NEXT_DAY_OPTIONS,
        stages=[CONVERSIONS],
    )
    assert logged(next_run.attempts()) == [("t", MICROSOFT, "failed")]


def test_run_lists_ledger_commit_markers_once(shop, monkeypatch):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed_paths.append(self.path) or original_names(self),
    )
    run_sync(shop, OPTIONS)
    assert listed_paths.count((shop.ledger.folder / "_commits").path) == 1


def test_dry_run_and_full_sync_validate_schemas_consistently(spark, tmp_path):
    rows_by_table = {
        "payments": [order("p")],
        "user_profiles": [PERSON],
        "action_catalog": CATALOG,
    }
    tables_dir = write_tables(tmp_path, rows_by_table)
    payments = pq.read_table(tables_dir / "payments.parquet")
    decimal_amounts = payments["amount"].cast(pa.decimal128(9, 2))
    payments = payments.drop("amount").append_column("amount", decimal_amounts)
    pq.write_table(payments, tables_dir / "payments.parquet")
    assert sum(column(rehearsals.dry_run(spark, str(tables_dir)), "events")) == 1
    assert column(rehearsals.full_sync(spark, str(tables_dir)), "sent") == [1, 1]

    pq.write_table(
        make_arrow_table("ledger", []).drop("status"), tables_dir / "ledger.parquet"
    )
    for plan in (rehearsals.dry_run, rehearsals.full_sync):
        with pytest.raises(SchemaError, match="status is missing"):
            plan(spark, str(tables_dir))


def test_ledger_write_failure_aborts_run_without_losing_replies(shop, tmp_path):
    shop.ledger.create()
    blocking_file = tmp_path / "ledger" / "attempts" / "_temporary"
    blocking_file.write_text("a file where the writer needs a folder")
    with pytest.raises(LedgerWriteError):
        run_sync(shop, OPTIONS)
    assert {call.kind for call in shop.sender.requests()} == {"conversion"}
    blocking_file.unlink()
    assert logged(run_sync(shop, OPTIONS).attempts()) == SINGLE_RUN_ATTEMPTS
    assert len(shop.sender.requests()) == 4


def test_sender_error_is_stored_as_reply(shop):
    run = run_sync(replace(shop, sender=FakeSender(down=(GOOGLE,))), OPTIONS)
    replies = run.outbox(CONVERSIONS).replies()
    assert rows(replies, "platform", "timed_out", "exception_text") == [
        (GOOGLE, True, "timeout"),
        (MICROSOFT, False, None),
    ]
    assert rows(run.summary()) == [(GOOGLE, 0, 0, 2, 3), (MICROSOFT, 1, 1, 1, 3)]


def test_items_with_unknown_action_are_held_back_without_using_an_attempt(
    spark, shop, caplog
):
    tables = shop.tables.replace(
        action_catalog=make_df(spark, "action_catalog", CATALOG[:1])
    )
    run = run_sync(replace(shop, tables=tables), OPTIONS)
    assert rows(run.held_back(), "event_id", "platform") == [("p", GOOGLE)]
    assert "holds back 1 items" in caplog.text
    assert ("p", GOOGLE) not in rows(run.attempts(), "event_id", "platform")
    assert ("p", GOOGLE, "sent") in logged(run_sync(shop, NEXT_DAY_OPTIONS).attempts())


def test_dry_run_warns_of_missing_ledger_and_writes_nothing(shop, tmp_path, caplog):
    dry_run = run_sync(shop, replace(OPTIONS, dry_run=True))
    due = dry_run.summary().filter("events > 0")
    assert rows(due) == [("document", 1, 1, 1), ("trial", 1, 1, 1)]
    assert dry_run.preview().count() == 4
    assert "No ledger" in caplog.text
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("setup_change", "options_change", "arguments", "complaint"),
    [
        ({"sender": None}, {}, {}, "sender"),
        ({}, {"google_customer_id": ""}, {}, "google_customer_id"),
        ({}, {}, {"stages": ["trials"]}, "unknown stages"),
        ({}, {}, {"run_id": "../other"}, "run id"),
    ],
)
def test_run_with_invalid_settings_writes_nothing(
    shop, tmp_path, setup_change, options_change, arguments, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_sync(
            replace(shop, **setup_change),
            replace(OPTIONS, **options_change),
            **arguments
        )
    assert list(tmp_path.iterdir()) == []


def test_catch_up_processes_events_only_after_their_load_time(shop):
    runs = catch_up(shop, OPTIONS, [NOW, ago(2, 0), ago(5, 0)])
    attempted_ids = [set(column(run.attempts(), "event_id")) for run in runs]
    assert attempted_ids == [set(), {"p", "t"}, {"r", "t"}]


def test_settle_stops_at_retry_limit(shop):
    runs = settle(shop, OPTIONS)
    assert [run.attempts().count() for run in runs] == [6, 2, 2, 0]
    assert run_sync(shop, NEXT_DAY_OPTIONS).attempts().isEmpty()


def test_settle_delivers_event_arriving_between_runs(spark, shop, tmp_path):
    rows_by_table = {"payments": [order("p")], "user_profiles": [profile(gclid=None)]}
    tables_dir = write_tables(tmp_path / "tables", rows_by_table)

    def load_trial_and_send(request):
        pq.write_table(
            make_arrow_table("trials", [trial("late")]), tables_dir / "trials.parquet"
        )
        return FakeSender()(request)

    setup = replace(
        shop,
        tables=Warehouse.from_folder(spark, tables_dir),
        sender=load_trial_and_send,
    )
    runs = settle(setup, OPTIONS)
    assert [column(run.attempts(), "event_id") for run in runs] == [["p"], ["late"], []]


def test_settle_retracts_conversion_accepted_on_retry(shop, tmp_path):
    runs = settle(replace(shop, sender=RecoveringSender(tmp_path)), OPTIONS)
    assert set(column(runs[0].attempts(), "status")) == {"failed"}
    assert logged(runs[1].attempts()) == SINGLE_RUN_ATTEMPTS


def test_digest_and_full_ledger_produce_same_attempts(spark, folder):
    tables = warehouse(spark, **generate_messy_tables(seed=4))

    def sync_two_days(name, digest):
        ledger = Ledger(folder / name / "ledger", history=tables.ledger)
        setup = SyncSetup(
            tables, ledger, folder / name / "runs", FakeSender(), digest=digest
        )
        catch_up(setup, OPTIONS, [ago(2, 0), NOW])
        return ledger.appended(*ledger.append_names())

    assert_same_rows(
        sync_two_days("digested", folder / "digest"), sync_two_days("plain", None)
    )
