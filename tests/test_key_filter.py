"""Tests that the Bloom filter drops only non-matching rows before the shuffle. All data is synthetic."""

from collections import Counter
from dataclasses import replace

import pytest

from clickledger.operators import key_filter
from clickledger.operators.backlog import Backlog
from clickledger.session import session_settings
from tests.support import (
    NO_BROADCAST_SETTINGS,
    OPTIONS,
    ago,
    make_attempt,
    column,
    order,
    profile,
    refund,
    rows,
    warehouse,
)


def users(spark, count):
    """Return a DataFrame of `count` sequential user IDs and a null, each appearing twice."""
    return spark.range(2 * count + 2).selectExpr(
        f"'u' || nullif(id div 2, {count}) AS user_id"
    )


def count_filtered_users(spark, key_count, among):
    filtered_df = key_filter.KeyBloomFilter.of(
        users(spark, key_count), "user_id"
    ).narrow(users(spark, among))
    return Counter(column(filtered_df, "user_id"))


@pytest.mark.parametrize("wanted", [0, 1, 100, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, wanted):
    counts_by_user = count_filtered_users(spark, wanted, among=wanted + 10_000)
    assert counts_by_user.keys() >= {f"u{n}" for n in range(wanted)}
    assert set(counts_by_user.values()) <= {2}
    assert len(counts_by_user) - wanted < 600


def test_saturated_bloom_filter_warns_and_has_no_false_negatives(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 16)
    assert count_filtered_users(spark, 500, among=1000).keys() >= {
        f"u{n}" for n in range(500)
    }
    assert "overfull" in caplog.text


def shuffle_rows_written(plan):
    """Return the total number of shuffle records written by an executed plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return shuffle_rows_written(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffle_rows_written(plan.plan())
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return node_rows + sum(
        shuffle_rows_written(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize(
    ("due", "enhanced"),
    [
        (Backlog.conversion_payloads, False),
        (Backlog.conversion_payloads, True),
        (Backlog.retraction_payloads, True),
    ],
)
def test_most_inactive_user_rows_are_filtered_before_shuffle(spark, due, enhanced):
    def get_items_and_shuffle_count(inactive_count):
        all_users = [f"u{n}" for n in range(50 + inactive_count)]
        active_users = [f"u{n}" for n in range(50)]
        tables = warehouse(
            spark,
            payments=[
                *(order(f"old-{user}", user, payment_at=ago(60)) for user in all_users),
                *(order(f"new-{user}", user) for user in active_users),
                *(refund(f"back-{user}", user) for user in active_users),
            ],
            user_profiles=[
                profile(user, "g", None, last_name=user) for user in all_users
            ],
            attribution=[
                {"user_id": user, "first_touch_msclkid": "m"} for user in all_users
            ],
            ledger=[make_attempt(f"old-{user}", user_id=user) for user in all_users],
        )
        with session_settings(spark, NO_BROADCAST_SETTINGS):
            items_df = due(
                Backlog(tables, replace(OPTIONS, enhanced_conversions=enhanced))
            )
            return rows(items_df), shuffle_rows_written(
                items_df._jdf.queryExecution().executedPlan()
            )

    baseline_items, baseline_shuffle_count = get_items_and_shuffle_count(
        inactive_count=0
    )
    items, shuffle_count = get_items_and_shuffle_count(inactive_count=4000)
    assert len(baseline_items) >= 50 and items == baseline_items
    assert baseline_shuffle_count > 0 and shuffle_count - baseline_shuffle_count < 1000
