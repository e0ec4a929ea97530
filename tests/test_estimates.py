"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from clickledger.plans import monitoring
from clickledger.reports.estimates import (
    estimate_frequent_click_ids,
    estimate_reached_users,
)
from tests.support import rows


@pytest.fixture
def attempts(tables):
    return pq.read_table(tables / "ledger.parquet").to_pylist()


def test_reached_user_estimates_are_within_five_percent(spark, tables, attempts):
    users = defaultdict(set)
    for row in attempts:
        if (
            row["status"] == "sent"
            and row["event_type"] != "refund"
            and row["user_id"] is not None
        ):
            users[row["platform"], row["conversion_time"].date()].add(row["user_id"])
    estimates = rows(monitoring.approx_reached_users(spark, str(tables)))
    assert sorted(row[:2] for row in estimates) == sorted(users)
    for platform, day, daily_estimate, rolling_estimate in estimates:
        window_users = [
            users.get((platform, day - timedelta(days=n)), ()) for n in range(30)
        ]
        assert daily_estimate == pytest.approx(len(users[platform, day]), rel=0.05)
        assert rolling_estimate == pytest.approx(
            len(set().union(*window_users)), rel=0.05
        )


def test_reached_user_estimates_stay_accurate_at_high_cardinality(spark):
    ledger_df = spark.range(1_500_000).selectExpr(
        "string(id % 700000) AS user_id",
        "timestamp_seconds(id div 500000 * 86400) AS conversion_time",
        *(f"'sent' AS {name}" for name in ("status", "event_type", "platform")),
        *(
            f"NULL AS {name}"
            for name in ("event_id", "sent_at", "click_id", "conversion_action")
        ),
    )
    estimates = [row[2:] for row in rows(estimate_reached_users(ledger_df))]
    exact_counts = [(500_000, 500_000), (500_000, 700_000), (500_000, 700_000)]
    assert estimates == [pytest.approx(pair, rel=0.05) for pair in exact_counts]


def test_latency_quantiles_are_observed_values_within_rank_error(
    spark, tables, attempts
):
    groups = defaultdict(lambda: defaultdict(list))
    for row in attempts:
        if row["status"] in ("sent", "retracted") and row["sent_at"]:
            latency = (row["sent_at"] - row["conversion_time"]).total_seconds()
            groups[row["platform"], row["event_type"]][row["event_id"]].append(latency)
    estimates = rows(monitoring.approx_delivery_latency(spark, str(tables)))
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for platform, event_type, deliveries, *quantiles in estimates:
        latencies = sorted(map(min, groups[platform, event_type].values()))
        assert deliveries == len(latencies)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - probability * deliveries) <= 0.002 * deliveries + 1
                for rank in ranks
            )


def check_heavy_click_ids(estimates_df, exact_counts):
    total = exact_counts.total()
    estimates = {(platform, click): n for platform, click, n in rows(estimates_df)}
    assert {key for key, count in exact_counts.items() if count >= total / 1000} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total / 2000
        assert abs(estimate - exact_counts[key]) <= total / 2000


def test_finds_all_frequent_click_ids_and_excludes_rare_ones(spark, tables, attempts):
    exact_counts = Counter(
        (row["platform"], row["click_id"]) for row in attempts if row["click_id"]
    )
    check_heavy_click_ids(
        monitoring.approx_heavy_click_ids(spark, str(tables)), exact_counts
    )


def test_finds_frequent_click_ids_when_cardinality_exceeds_sketch_capacity(spark):
    ledger_df = spark.range(600_000, numPartitions=7).selectExpr(
        "'ads' AS platform",
        """CASE WHEN id % 1000 < 300 THEN concat('at the threshold ', string(id % 1000))
                WHEN id % 1000 < 400 AND id > 2000 THEN concat('just light ', string(id % 2000))
                ELSE string(id) END AS click_id""",
    )
    check_heavy_click_ids(
        estimate_frequent_click_ids(ledger_df), Counter(rows(ledger_df))
    )
