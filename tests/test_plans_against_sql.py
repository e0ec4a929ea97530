"""Verify that every plan with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from clickledger.operators import joins
from clickledger.plans import rehearsals, rehearsals_sql
from clickledger.plans.catalog import PLANS
from clickledger.session import session_settings
from tests.support import NO_BROADCAST_SETTINGS, assert_same_rows, connect_duckdb, rows


def statement(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in PLANS if statement(name)])
def test_plan_matches_its_sql(spark, tables, name):
    expected = connect_duckdb(tables).sql(statement(name)).to_arrow_table()
    assert_same_rows(PLANS[name](spark, str(tables)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "full_sync",
        "incremental_sync",
        "unsent_trial_starts",
        "unsent_refunds",
        "refund_originals_as_of",
        "delivery_funnel",
        "daily_backlog",
        "option_sweep",
        "identifier_coverage",
        "event_id_collisions",
        "retraction_audit",
        "retry_outcomes",
        "outcome_counts",
        "unanswered_uploads",
        "stream_upload_outcomes",
        "ledger_archive",
        "identity_clusters",
    ],
)
def test_plan_matches_its_sql_without_broadcast_joins(spark, tables, monkeypatch, name):
    monkeypatch.setattr(joins, "PIECES_PER_PARTITION", 50)
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        test_plan_matches_its_sql(spark, tables, name)


def test_sync_until_settled_matches_repeated_sql_runs(spark, tables):
    conn = connect_duckdb(tables)
    conn.execute("CREATE TABLE working AS FROM ledger")
    expected, inserted_count = [], None
    while inserted_count != 0:
        conn.execute(
            f"CREATE OR REPLACE TABLE run AS {rehearsals_sql.sync_attempts_sql('working')}"
        )
        (inserted_count,) = conn.execute("INSERT INTO working FROM run").fetchone()
        run_number = len(expected) // 2 + 1
        summary = conn.sql(rehearsals_sql.summary("FROM run")).fetchall()
        expected += [(run_number, *row) for row in sorted(summary)]
    assert rows(rehearsals.sync_until_settled(spark, str(tables))) == expected
