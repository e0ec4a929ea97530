"""Physical plan tests for predicate pushdown, column pruning and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, mode, pmod, when

from clickledger import Ledger, Warehouse
from clickledger.jobs.digest import load_compacted_history
from clickledger.operators.backlog import Backlog
from clickledger.plans import audits, extraction, monitoring, tuning, uploads
from clickledger.plans.catalog import PLANS
from clickledger.plans.snapshot import SNAPSHOT_OPTIONS
from clickledger.session import session_settings
from clickledger.sources.ledger import repartition_by_day
from tests.support import NO_BROADCAST_SETTINGS, assert_same_rows, make_attempt, make_df

READ_ONLY_MODULES = {
    module.__name__ for module in (audits, extraction, monitoring, tuning)
}

FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": 10_000}

# Scale down cluster thresholds so that Spark treats the sample tables as large.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def explained(spark, capsys):
    def explain(df):
        with session_settings(spark, FULL_PLAN_SETTINGS):
            df.explain()
        initial_plan_pattern = r"(?m)^(.*)\+- == Initial Plan ==\n(\1 .*\n)*"
        return re.sub(initial_plan_pattern, "", capsys.readouterr().out)

    return explain


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "name",
    [name for name, plan in PLANS.items() if plan.__module__ in READ_ONLY_MODULES],
)
def test_plans_avoid_cross_joins_python_udfs_and_global_windows(
    spark, sample, explained, name
):
    plan = explained(PLANS[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|ExistingRDD", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.fixture
def executed(spark, explained):
    """Provide a function that runs a query without auto-broadcast and returns its executed plan."""

    def execute(build_df):
        with session_settings(spark, NO_BROADCAST_SETTINGS | FULL_PLAN_SETTINGS):
            result_df = build_df()
            result_df.toArrow()
        return explained(result_df)

    return execute


def test_pending_deliveries_scans_each_table_once_with_pushdown_and_pruning(
    spark, sample, executed
):
    plan = executed(lambda: extraction.pending_deliveries(spark, sample))
    scans = re.findall("FileScan .*", plan)
    assert len(scans) == 5
    assert sum("GreaterThanOrEqual(trial_started_at," in scan for scan in scans) == 1
    assert sum("GreaterThanOrEqual(payment_at," in scan for scan in scans) == 1
    assert not re.search(
        "email|first_name|error_message|loaded_at|sent_at", "".join(scans)
    )
    assert len(re.findall(r"- Exchange hashpartitioning\([^)]*event_id", plan)) == 2


def test_items_are_not_shuffled_by_conversion_action(spark, sample, executed):
    backlog = Backlog(Warehouse.from_folder(spark, sample), SNAPSHOT_OPTIONS)
    plan = executed(backlog.conversion_payloads)
    assert not re.search(r"hashpartitioning\([^)]*conversion_action", plan)


def test_profile_scan_is_filtered_by_broadcast_semi_join(spark, sample, explained):
    plan = explained(extraction.unsent_subscriptions(spark, sample))
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*FileScan .*email", plan
    )


def ancestors(plan_lines, node_index):
    """Yield the ancestors of the plan operator at line `node_index`, nearest first."""
    depths = [len(line) - len(line.lstrip(" :+-")) for line in plan_lines]
    for index in range(node_index, -1, -1):
        if depths[index] < depths[node_index]:
            node_index = index
            yield plan_lines[index]


@pytest.mark.parametrize("due", [Backlog.conversions, Backlog.retractions])
def test_bucketed_digest_is_joined_without_shuffle(
    spark, sample, folder, executed, due
):
    tables = Warehouse.from_folder(spark, sample)
    ledger = Ledger(folder / "ledger", tables.ledger)
    backlog = Backlog(
        tables, SNAPSHOT_OPTIONS, load_compacted_history(ledger, folder / "digest")
    )
    due(backlog)
    ledger.append(make_df(spark, "ledger", [make_attempt("new")]), "next")

    lines = executed(lambda: due(backlog)).splitlines()
    scan_indices = [
        n for n, line in enumerate(lines) if "FileScan" in line and "/digest/" in line
    ]
    assert scan_indices
    for index in scan_indices:
        ancestor = next(
            line for line in ancestors(lines, index) if re.search("Join|Exchange", line)
        )
        assert "Join" in ancestor, re.findall("Bucketed: [^,]*", lines[index])


def test_status_report_prunes_old_date_partitions(spark, sample, folder, explained):
    tables = Warehouse.from_folder(spark, sample)
    ledger = Ledger(folder)
    ledger.append(repartition_by_day(tables.ledger), "load")
    report_df = monitoring.ledger_status_report(
        spark, tables.replace(ledger=ledger.read())
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*sent_date#\d+ >= 2025-06-30", explained(report_df)
    )


@pytest.mark.parametrize(
    ("plan", "table", "key"),
    [
        (extraction.pending_deliveries, "payments", "user_id"),
        (extraction.unsent_refunds, "payments", "user_id"),
        (tuning.delivery_funnel, "payments", "user_id"),
        (tuning.daily_backlog, "payments", "user_id"),
        (audits.revenue_reconciliation, "payments", "user_id"),
        (audits.retraction_audit, "ledger", "original_event_id"),
        (monitoring.retry_outcomes, "ledger", "event_id"),
        (uploads.attach_outcomes, "upload_items", "batch_id"),
    ],
)
def test_skewed_join_key_is_salted_or_split_by_aqe(
    spark, data_dir, explained, plan, table, key
):
    tables = Warehouse.from_folder(spark, str(data_dir / "sf0.1"))
    repartitioned_df = tables.table(table).repartition(16)
    hot_key = repartitioned_df.select(mode(key, deterministic=True)).first()[0]
    skewed_key = when(pmod(F.hash("*"), 3) == 0, hot_key).otherwise(col(key))
    tables = tables.replace(**{table: repartitioned_df.withColumn(key, skewed_key)})
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result_df = plan(spark, tables)
        skew_join_result = result_df.toArrow()
    split_pattern, salt_pattern = (
        rf"Join\(skew=true\) \[[^]]*{key}#",
        rf"Join\S* \[[^]]*{key}#[^]]*salt#",
    )
    assert re.search(f"{split_pattern}|{salt_pattern}", explained(result_df))
    assert_same_rows(plan(spark, tables), skew_join_result)
