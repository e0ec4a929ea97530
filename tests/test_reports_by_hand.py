"""Check response parsing and reports against hand-computed results. All bodies are synthetic."""

import json

import pytest

from clickledger.plans import audits, monitoring, tuning, upkeep, uploads
from clickledger.vocabulary import GOOGLE, KINDS, MICROSOFT
from tests.support import (
    OPTIONS,
    ago,
    make_attempt,
    order,
    profile,
    rows,
    trial,
    warehouse,
)

PURCHASE = "document_purchase"
MALFORMED_BODIES = [
    " ",
    "null",
    "[{}]",
    "{} {}",
    '{"error":{"message":{"a":1}}}',
    '{"error":{"message":42}}',
    '{"error":{"details":[{"index":0,"errorMessage":["x"]}]}}',
    '{"error":{"details":[{"index":"0"}]}}',
    '{}],"closed":true} <html>',
    '{},"value":{}',
    "{}]",
]


def make_reply(batch_id: int, platform: str = MICROSOFT, **overrides) -> dict:
    row = {
        "batch_id": batch_id,
        "platform": platform,
        "kind": "conversion",
        "timed_out": False,
    }
    return row | {"http_status": 200, "received_at": ago(1)} | overrides


def details(*entries: dict, **extra_fields) -> str:
    return json.dumps({"error": {"details": entries}} | extra_fields)


def item(batch_id: int, idx: int, event_id: str = "e", **overrides) -> dict:
    batch_fields = {"batch_id": batch_id, "idx": idx, "requested_at": ago(2)}
    return make_attempt(event_id, platform=MICROSOFT) | batch_fields | overrides


@pytest.mark.parametrize("kind", KINDS)
def test_parses_microsoft_request_and_item_errors(spark, kind):
    is_conversion = kind == "conversion"
    timeout_msg = "CAPI request timed out"
    auth_error_msg = "CAPI authentication failed (invalid or expired token)"
    error_body = '{"error":{"message":"why"}}'
    request_cases = [
        ({"timed_out": True}, timeout_msg),
        (
            {"timed_out": True, "exception_text": "slow"},
            timeout_msg if is_conversion else "slow",
        ),
        ({"exception_text": "", "http_status": 401}, ""),
        (
            {"http_status": 401, "body": error_body},
            auth_error_msg if is_conversion else "why",
        ),
        ({"http_status": 202, "body": "é" * 201}, "HTTP 202: " + "é" * 200),
        ({"http_status": None}, "HTTP 0: "),
        ({"http_status": 400, "body": error_body}, "why"),
        (
            {"http_status": 400, "body": '{"error":{"message":null}}'},
            '{"error":{"message":null}}',
        ),
        ({"http_status": 400}, ""),
        *(
            ({"http_status": status, "body": body}, "Invalid JSON")
            for status in (200, 400)
            for body in MALFORMED_BODIES
        ),
    ]
    field_error = {"index": 0, "propertyName": "time", "errorMessage": "last"}
    partial_body = details(
        {"index": 0, "errorMessage": "first"}, field_error, {"index": 9}, {}, None
    )
    responses = [
        make_reply(n, kind=kind, **fields)
        for n, (fields, _) in enumerate(request_cases)
    ]
    responses += [
        make_reply(~n, kind=kind, body=body)
        for n, body in enumerate([partial_body, "", error_body])
    ]

    errors_df = uploads.microsoft_response_errors(
        spark, warehouse(spark, upload_responses=responses)
    )
    expected = {(n, None, message) for n, (_, message) in enumerate(request_cases)}
    expected |= {(-1, 0, "time: last"), (-1, 9, ": Unknown validation error")}
    assert set(rows(errors_df)) == expected


def test_google_errors_are_parsed_only_when_body_matches_schema(spark):
    location = {"field_path_elements": [{"field_name": "conversions"}]}
    responses = [
        make_reply(
            n,
            GOOGLE,
            body=json.dumps({"errors": [{"message": message, "location": location}]}),
        )
        for n, message in enumerate(["too old", None, {"a": 1}, 42])
    ]
    errors_df = uploads.google_response_errors(
        spark, warehouse(spark, upload_responses=responses)
    )
    assert rows(errors_df) == [(0, 0, "too old"), (1, 0, "")]


def test_upload_counts_outcomes_and_unanswered_queue(spark):
    items = [item(1, 0), item(1, 1), item(1, 2), item(2, 0), item(2, 1)]
    items += [item(3, 0, "open"), item(4, 5, "open"), item(3, 1, "confirmed")]
    responses = [
        make_reply(
            1,
            body=details(
                {"index": 1}, {"index": 1}, {"index": 7}, {}, eventsReceived=9
            ),
        ),
        make_reply(2, body=details({"index": 0, "errorMessage": ["x"]})),
    ]
    ledger = [make_attempt("confirmed", platform=MICROSOFT), make_attempt("open")]
    tables = warehouse(
        spark, upload_items=items, upload_responses=responses, ledger=ledger
    )
    assert rows(uploads.batch_counts(spark, tables)) == [(1, "conversion", 3, 9, 2, 2)]
    assert rows(uploads.outcome_counts(spark, tables)) == [
        ("document", MICROSOFT, 2, 3, 3)
    ]
    malformed_df = uploads.attach_outcomes(spark, tables).filter("batch_id = 2")
    assert rows(malformed_df, "success", "message") == [(False, "Invalid JSON")] * 2
    unanswered_df = uploads.unanswered_uploads(spark, tables)
    assert rows(unanswered_df) == [("open", PURCHASE, MICROSOFT, 2, 4, 5, ago(2))]


def test_gap_over_30_minutes_starts_new_run(spark):
    ledger = [
        make_attempt("a", sent_at=ago(3, 0)),
        make_attempt("b", "failed", MICROSOFT, sent_at=ago(3, 1800)),
        make_attempt("c", "retracted", sent_at=ago(3, 3601)),
        make_attempt("d", sent_at=None),
    ]
    assert set(
        rows(monitoring.run_history(spark, warehouse(spark, ledger=ledger)))
    ) == {
        (ago(3, 0), GOOGLE, ago(3, 1800), 1, 0, 0),
        (ago(3, 0), MICROSOFT, ago(3, 1800), 0, 0, 1),
        (ago(3, 3601), GOOGLE, ago(3, 3601), 0, 1, 0),
        (ago(3, 3601), MICROSOFT, ago(3, 3601), 0, 0, 0),
    }


def test_retries_are_counted_until_first_success(spark):
    ledger = [make_attempt("a"), make_attempt("a", "failed", sent_at=ago(1))]
    ledger += [
        make_attempt("b"),
        make_attempt("b", "failed"),
        *[make_attempt("c", "failed")] * 3,
        make_attempt("d"),
    ]
    assert rows(monitoring.retry_outcomes(spark, warehouse(spark, ledger=ledger))) == [
        (GOOGLE, 1, 4, 2, 0.5),
        (GOOGLE, 2, 2, 1, 0.5),
        (GOOGLE, 3, 1, 0, 0.0),
    ]


def test_detects_outages_and_requeues_affected_events(spark):
    ledger = [make_attempt("victim", "failed", sent_at=ago(days)) for days in (9, 8, 7)]
    ledger += [
        make_attempt("fine", sent_at=ago(7)),
        make_attempt("once", "failed", sent_at=ago(5)),
    ]
    tables = warehouse(
        spark, ledger=ledger + [make_attempt("hopeless", "failed", sent_at=None)] * 3
    )
    assert rows(monitoring.outage_periods(spark, tables)) == [
        (GOOGLE, ago(9).date(), ago(8).date(), 2, 2),
        (GOOGLE, ago(5).date(), ago(5).date(), 1, 1),
    ]
    requeue_df = upkeep.outage_requeue(spark, tables)
    assert rows(requeue_df) == [("victim", GOOGLE, "document", 3, 2, True)]


def test_option_sweep_includes_events_enabled_by_each_option(spark):
    renewal = {"payment_type": "renewal", "payment_source": "subscription"}
    tables = warehouse(
        spark,
        payments=[
            order("old", payment_at=ago(40), amount=1.0),
            order("retried", amount=10.0),
            order("renewed", amount=100.0, **renewal),
        ],
        user_profiles=[profile(msclkid=None)],
        ledger=[make_attempt("retried", "failed")] * 3,
    )
    sweep_rows = rows(tuning.option_sweep(spark, tables, OPTIONS))
    assert len(sweep_rows) == 36
    for lookback, retries, renewals, platform, item_count, value in sweep_rows:
        eligible = (
            {1: lookback == 90, 10: retries == 5, 100: renewals}
            if platform == GOOGLE
            else {}
        )
        assert (item_count, value) == (
            sum(eligible.values()),
            sum(filter(eligible.get, eligible)),
        )


def test_late_arrivals_use_first_load_time_per_id(spark):
    trials = [
        trial("a"),
        trial("a", loaded_at=ago(0)),
        trial("early", loaded_at=ago(6)),
    ]
    trials += [
        trial("almost", loaded_at=ago(4, 0)),
        trial("b", loaded_at=ago(2)),
        trial(None),
    ]
    assert rows(tuning.late_arrivals(spark, warehouse(spark, trials=trials))) == [
        ("trials", 0, 2, 0.5),
        ("trials", 1, 1, 0.75),
        ("trials", 3, 1, 1.0),
    ]


def test_audits(spark):
    def make_retraction(event_id, original_id):
        fields = {
            "event_type": "refund",
            "conversion_time": ago(6),
            "original_event_id": original_id,
        }
        return make_attempt(event_id, "retracted", **fields)

    ledger = [
        make_attempt("twice"),
        make_attempt("twice"),
        make_attempt("twice", sent_at=ago(1)),
    ]
    ledger += [
        make_attempt("gone"),
        make_attempt("dearer"),
        make_attempt("missed", "failed"),
    ]
    ledger += [
        make_retraction("r1", "twice"),
        make_retraction("r2", "twice"),
        make_retraction("r3", None),
    ]
    tables = warehouse(
        spark,
        trials=[trial("twice")],
        payments=[
            order("twice"),
            order("dearer", amount=20.0),
            order("missed", payment_at=ago(40)),
        ],
        user_profiles=[profile(msclkid=None)],
        ledger=ledger,
    )
    assert rows(audits.duplicate_sends(spark, tables)) == [
        ("twice", PURCHASE, GOOGLE, 2, ago(3), ago(1), 9.5)
    ]
    assert rows(audits.retraction_audit(spark, tables)) == [
        ("r1", GOOGLE, "twice", False, True, False, 2),
        ("r2", GOOGLE, "twice", False, True, False, 2),
        ("r3", GOOGLE, None, True, False, False, 0),
    ]
    assert rows(audits.revenue_reconciliation(spark, tables)) == [
        (ago(40).date(), GOOGLE, 1, 9.5, 0, 0.0),
        (ago(5).date(), GOOGLE, 3, 29.5, 3, 28.5),
    ]
    mismatches_df = audits.ledger_source_mismatches(spark, tables)
    assert rows(mismatches_df, "event_id", "problem") == [
        ("dearer", "value"),
        ("gone", "missing"),
    ]
    assert rows(audits.net_reported_value(spark, tables)) == [
        (GOOGLE, PURCHASE, ago(30).date(), 3, 28.5, 1, 9.5, 19.0)
    ]
    collisions_df = audits.event_id_collisions(spark, tables)
    assert rows(collisions_df, "event_type", "blocked_by") == [
        ("trial_start", PURCHASE)
    ]
    missed_df = audits.missed_conversions(spark, tables)
    assert rows(missed_df, "event_id", "failures") == [("missed", 1)]
