"""Unit tests for individual business rules."""

from dataclasses import replace

import pytest

from clickledger.operators.backlog import Backlog
from clickledger.plans import extraction, tuning
from clickledger.vocabulary import GOOGLE, MICROSOFT
from tests.support import (
    MICROSECOND,
    OPTIONS,
    ago,
    make_attempt,
    column,
    order,
    profile,
    refund,
    rows,
    subscription,
    trial,
    warehouse,
)

BOTH_PLATFORMS = [GOOGLE, MICROSOFT]


def backlog(spark, options=OPTIONS, **tables):
    return Backlog(warehouse(spark, **{"user_profiles": [profile()]} | tables), options)


def failures(count, **overrides):
    return [make_attempt("p", "failed", **overrides)] * count


def test_lookback_window_has_inclusive_start_and_no_upper_bound(spark):
    start = OPTIONS.window_start
    times = {"at": start, "before": start - MICROSECOND, "future": ago(-3)}
    trials = [
        trial(event_id, trial_started_at=time) for event_id, time in times.items()
    ]
    assert column(backlog(spark, trials=trials).recent_events(), "event_id") == [
        "at",
        "future",
    ]


def test_payments_are_classified_by_exact_code_match(spark):
    payments = [
        subscription("a", billing_frequency="annual"),
        subscription("b", billing_frequency="Annual"),
        subscription("c"),
        order("d", plan_code="10"),
        order("e", plan_code="010"),
        order("f"),
        subscription("renewal", payment_type="renewal"),
        order("free", amount=0.0),
        order("pending", payment_status="pending"),
        order("manual", payment_source="manual"),
        order("timeless", payment_at=None),
        order(None),
    ]
    assert rows(
        backlog(spark, payments=payments).all_events(), "event_id", "event_type"
    ) == [
        ("a", "yearly_subscription"),
        ("b", "monthly_subscription"),
        ("c", "monthly_subscription"),
        ("d", "chat_purchase"),
        ("e", "document_purchase"),
        ("f", "document_purchase"),
    ]


def test_renewals_are_included_when_enabled(spark):
    payments = [subscription("r", payment_type="renewal")]
    events_df = backlog(
        spark, replace(OPTIONS, renewals=True), payments=payments
    ).all_events()
    assert column(events_df, "event_id") == ["r"]


def test_deduplication_keeps_latest_qualifying_row_per_id(spark):
    payments = [
        order("p", amount=30.0, payment_at=ago(6)),
        order("p", amount=10.0),
        order("p", amount=20.0),
        order("p", amount=40.0, payment_at=ago(1), payment_status="cancelled"),
    ]
    assert column(
        backlog(spark, payments=payments).all_events(), "conversion_value"
    ) == [20.0]


def test_empty_click_id_blocks_first_touch_fallback_and_is_not_routed(spark):
    users = ["empty", "blank", "touched", None]
    first_touch = {"first_touch_gclid": "first"}
    tables = warehouse(
        spark,
        trials=[trial(f"t{n}", user) for n, user in enumerate(users, start=1)],
        user_profiles=[
            profile("empty", "", None),
            profile("blank", " ", None),
            profile(None),
        ],
        attribution=[
            first_touch | {"user_id": "empty"},
            first_touch | {"user_id": "touched"},
        ],
    )
    pending_df = Backlog(tables, OPTIONS).conversions()
    assert rows(pending_df, "event_id", "click_id") == [("t2", " "), ("t3", "first")]
    assert column(extraction.unsent_trial_starts(spark, tables), "event_id") == [
        "t1",
        "t2",
        "t3",
    ]


MONTHLY = {"event_type": "monthly_subscription"}
YEARLY = {"event_type": "yearly_subscription"}
SENT_TO_BOTH = [make_attempt("p", platform=platform) for platform in BOTH_PLATFORMS]


@pytest.mark.parametrize(
    ("ledger", "change", "due_on"),
    [
        pytest.param([], {}, BOTH_PLATFORMS, id="new"),
        pytest.param(
            [make_attempt("p", **MONTHLY)] * 2, {}, [MICROSOFT], id="sent twice"
        ),
        pytest.param(
            [make_attempt("p", event_type="trial_start")], {}, [MICROSOFT], id="id sent"
        ),
        pytest.param(
            [make_attempt("p", "retracted")], {}, BOTH_PLATFORMS, id="id retracted"
        ),
        pytest.param(failures(2, **MONTHLY), {}, BOTH_PLATFORMS, id="under the cap"),
        pytest.param(
            failures(2, **MONTHLY) + failures(1, **YEARLY), {}, [MICROSOFT], id="capped"
        ),
        pytest.param(
            failures(3, event_type="trial_start"), {}, BOTH_PLATFORMS, id="other family"
        ),
        pytest.param([], {"max_retries": 0}, BOTH_PLATFORMS, id="cap 0, untried"),
        pytest.param(
            failures(1, **MONTHLY), {"max_retries": 0}, [MICROSOFT], id="cap 0, tried"
        ),
        pytest.param(
            [make_attempt("p")], {"any_platform": True}, BOTH_PLATFORMS, id="one open"
        ),
        pytest.param(SENT_TO_BOTH, {"any_platform": True}, [], id="none open"),
    ],
)
def test_pending_conversions_respect_prior_sends_and_retry_cap(
    spark, ledger, change, due_on
):
    state = backlog(
        spark, replace(OPTIONS, **change), payments=[subscription("p")], ledger=ledger
    )
    assert column(state.conversions(), "platform") == due_on


def test_daily_backlog_counts_delivery_until_midnight_after_it_closes(spark):
    def get_backlog_days(ledger):
        tables = warehouse(
            spark,
            payments=[order("p")],
            user_profiles=[profile(msclkid=None)],
            ledger=ledger,
        )
        backlog_df = tuning.daily_backlog(spark, tables).filter("open_items > 0")
        return sorted(date.day for date in column(backlog_df, "backlog_date"))

    assert (
        get_backlog_days([make_attempt("p")])
        == get_backlog_days(failures(3))
        == [27, 28]
    )
    assert get_backlog_days([make_attempt("p", sent_at=None)]) == []
    assert get_backlog_days(failures(3, event_type="document")) == [1, 27, 28, 29, 30]


def test_refunds_match_latest_sent_conversion_including_later_trials(spark):
    ledger = [
        make_attempt("purchase"),
        make_attempt("purchase", platform=MICROSOFT),
        make_attempt("later", event_type="trial_start", conversion_time=ago(1)),
        make_attempt("unsent", "failed", conversion_time=ago(0)),
        make_attempt("anonymous", user_id=None),
    ]
    payments = [
        refund("r1"),
        refund("r2", payment_status="pending"),
        refund("positive", amount=1.0),
        refund("stranger", "other"),
        refund("nobody", None),
    ]
    pending_df = backlog(spark, payments=payments, ledger=ledger).retractions()
    assert rows(pending_df, "event_id", "platform", "original_event_id") == [
        ("r1", GOOGLE, "later"),
        ("r1", MICROSOFT, "purchase"),
        ("r2", GOOGLE, "later"),
        ("r2", MICROSOFT, "purchase"),
    ]


def test_pending_retractions_respect_prior_sends_and_retry_cap(spark):
    ledger = [
        make_attempt("purchase"),
        make_attempt("retracted", "retracted", event_type="refund"),
        make_attempt("sent", event_type="refund"),
        *[make_attempt("capped", "failed", event_type="refund")] * 3,
        *[make_attempt("tried", "failed", event_type="refund")] * 2,
        *[make_attempt("namesake", "failed")] * 3,
    ]
    payments = [
        refund(name) for name in ("retracted", "sent", "capped", "tried", "namesake")
    ]
    pending_df = backlog(spark, payments=payments, ledger=ledger).retractions()
    assert column(pending_df, "event_id") == ["namesake", "tried"]
