"""Tests for SyncOptions, including validation at construction time."""

from dataclasses import replace
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from clickledger import SyncOptions
from clickledger.vocabulary import GOOGLE, MICROSOFT
from tests.support import OPTIONS


@pytest.mark.parametrize(
    "change",
    [
        {"run_time": datetime(2025, 7, 1)},
        {"run_time": "2025-07-01"},
        {"lookback_days": -1},
        {"max_retries": "3"},
        {"renewals": "false"},
        {"currency_code": "usd"},
        {"google_customer_id": "123-456"},
        {"action_names": {"other_ads": {}}},
        {"action_names": {GOOGLE: {"refund": "Refund"}}},
    ],
)
def test_invalid_option_raises_error_with_option_name(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(OPTIONS, **change)


def test_lookback_uses_24_hour_days_across_dst_transition():
    options = SyncOptions(datetime(2025, 4, 10, tzinfo=ZoneInfo("Europe/Berlin")))
    assert options.run_time - options.window_start == timedelta(hours=720)


def test_default_action_names_can_be_overridden_individually():
    options = replace(OPTIONS, action_names={MICROSOFT: {"trial_start": "Signup"}})
    assert options.action_name(GOOGLE, "trial_start") == "Trial Start DWH"
    assert options.action_name(MICROSOFT, "trial_start") == "Signup"
    assert options.action_name(MICROSOFT, "chat_purchase") == "UET Chat Purchase"


def test_options_round_trip_through_json():
    options = replace(
        OPTIONS, renewals=True, action_names={GOOGLE: {"trial_start": "Démo"}}
    )
    assert SyncOptions.from_json(options.to_json()) == options
