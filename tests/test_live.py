"""Offline tests for the live senders. All accounts, keys, tokens and responses are fake."""

import io
import json
import pickle
import urllib.error
import urllib.request
from dataclasses import replace

import pytest

from clickledger import Ledger, Reply, Request, SyncSetup, run_sync
from clickledger.delivery import live
from clickledger.vocabulary import GOOGLE, MICROSOFT
from tests.support import OPTIONS, profile, rows, trial, warehouse

GOOGLE_SENDER = live.GoogleSender(
    "42", "v1", "made-up-developer", lambda: "made-up-access", "7"
)
MICROSOFT_SENDER = live.MicrosoftSender("99", "made-up-token")


def make_fake_post(*responses):
    calls = []

    def post(url, headers, body):
        calls.append((url, headers, body))
        status, content = responses[len(calls) - 1]
        return status, json.dumps(content)

    return post, calls


def test_microsoft_sender_posts_body_and_returns_response_on_error_status():
    post, calls = make_fake_post((401, {}))
    response = replace(MICROSOFT_SENDER, post=post)(
        Request("b", MICROSOFT, "conversion", "body")
    )
    assert response == Reply("{}", 401)
    url = "https://capi.uet.microsoft.com/v1/99/events"
    assert calls == [(url, {"Authorization": "Bearer made-up-token"}, "body")]


def test_google_sender_selects_endpoint_by_kind_and_raises_on_error_status():
    post, calls = make_fake_post((200, {}), (403, "denied"))
    sender = replace(GOOGLE_SENDER, post=post)
    assert json.loads(sender(Request("b", GOOGLE, "conversion", "body")).body) == {
        "errors": []
    }
    with pytest.raises(RuntimeError, match="HTTP 403"):
        sender(Request("b", GOOGLE, "retraction", "body"))
    assert [url for url, *_ in calls] == [
        "https://googleads.googleapis.com/v1/customers/42:uploadClickConversions",
        "https://googleads.googleapis.com/v1/customers/42:uploadConversionAdjustments",
    ]
    assert calls[0][1] == {
        "Authorization": "Bearer made-up-access",
        "developer-token": "made-up-developer",
        "login-customer-id": "7",
    }


def test_rate_limit_backs_off_and_returns_429_only_when_retries_are_exhausted(
    monkeypatch,
):
    delays = []
    request = Request("b", MICROSOFT, "conversion", "body")
    monkeypatch.setattr(live.time, "sleep", delays.append)
    post, _ = make_fake_post(
        (429, {}), (200, {}), (429, {}), (200, {}), (429, {}), (429, {})
    )
    policy = live.RateLimitPolicy(interval=1, backoffs=(100,))
    assert replace(GOOGLE_SENDER, post=post, pace=policy)(request) == Reply(
        '{"errors": []}'
    )
    assert delays == [0, pytest.approx(100, abs=50), pytest.approx(1, abs=0.5)]
    microsoft = replace(MICROSOFT_SENDER, post=post, pace=policy)
    assert [microsoft(request).http_status for _ in range(2)] == [200, 429]


def test_action_catalog_follows_pagination(spark):
    def make_page(name, **extra_fields):
        action = {"resourceName": f"actions/{name}", "name": name}
        return 200, {"results": [{"conversionAction": action}], **extra_fields}

    post, calls = make_fake_post(make_page("a", nextPageToken="next"), make_page("b"))
    catalog_df = replace(GOOGLE_SENDER, post=post).action_catalog(spark)
    assert rows(catalog_df) == [("actions/a", "a"), ("actions/b", "b")]
    assert json.loads(calls[1][2])["pageToken"] == "next"


def test_platform_specific_responses_are_recorded_in_ledger(spark, folder):
    def post(url, _headers, _body):
        if "microsoft" in url:
            raise TimeoutError("timed out")
        path = [{"fieldName": "conversions", "index": 1}, {"fieldName": "gclid"}]
        error = {"message": "Click too old", "location": {"fieldPathElements": path}}
        return 200, json.dumps(
            {"partialFailureError": {"details": [{"errors": [error]}]}}
        )

    google = replace(GOOGLE_SENDER, post=post)
    microsoft = replace(MICROSOFT_SENDER, post=post)
    sender = live.LiveSender(google, microsoft)
    tables = warehouse(
        spark, trials=[trial("a"), trial("b")], user_profiles=[profile()]
    )
    run = run_sync(
        SyncSetup(tables, Ledger(folder / "ledger"), folder / "runs", sender), OPTIONS
    )
    assert rows(run.attempts(), "platform", "event_id", "error_message") == [
        (GOOGLE, "a", None),
        (GOOGLE, "b", "Click too old"),
        (MICROSOFT, "a", "CAPI request timed out"),
        (MICROSOFT, "b", "CAPI request timed out"),
    ]


def make_failing_urlopen(error):
    def urlopen(_request, timeout):
        assert timeout == live.TIMEOUT_SECONDS
        raise error

    return urlopen


def test_https_post_returns_error_status_and_raises_on_timeout(monkeypatch):
    url = "https://ads.example"
    http_error = urllib.error.HTTPError(url, 429, "", {}, io.BytesIO(b"slow down"))
    monkeypatch.setattr(urllib.request, "urlopen", make_failing_urlopen(http_error))
    assert live.https_post(url, {}, "{}") == (429, "slow down")
    timeout_error = urllib.error.URLError(TimeoutError())
    monkeypatch.setattr(urllib.request, "urlopen", make_failing_urlopen(timeout_error))
    with pytest.raises(TimeoutError):
        live.https_post(url, {}, "{}")


def test_missing_credentials_are_reported_together_and_repr_hides_secrets(tmp_path):
    with pytest.raises(ValueError, match="GOOGLE_API_VERSION.*MICROSOFT_TOKEN"):
        live.LiveSender.from_environment({}, "42")
    key_file = tmp_path / "key.json"
    key_file.write_text('{"private_key": "made-up-secret"}')
    environment = {
        name: "made-up-secret" if "TOKEN" in name else "1"
        for name in live.REQUIRED_VARIABLES
    }
    environment["CLICKLEDGER_GOOGLE_KEY_FILE"] = str(key_file)
    sender = live.LiveSender.from_environment(environment, "42")
    assert "secret" not in repr(pickle.loads(pickle.dumps(sender)))
