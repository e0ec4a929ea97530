"""Tests for input schema validation and crash-safe table writes."""

import json
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from clickledger import SchemaError, Warehouse
from clickledger.jobs.validation import QUARANTINE, validate_sources
from clickledger.session import session_settings
from clickledger.sources.folders import scratch_folder
from clickledger.sources.store import TableStore
from clickledger.sources.upsert import UpsertTable
from clickledger.sources.warehouse import conform_to_schema
from tests.support import (
    MICROSECOND,
    ago,
    column,
    make_df,
    order,
    profile,
    rows,
    trial,
    warehouse,
)


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    source_df = make_df(spark, "payments", [order("p")]).drop("plan_code")
    source_df.withColumn("amount", lit("9.5")).write.parquet(
        str(tmp_path / "payments.parquet")
    )
    expected_message = (
        "payments: column amount is string, not double; column plan_code is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        Warehouse.from_folder(spark, str(tmp_path)).table("payments")


def test_compatible_types_are_cast_to_schema(spark):
    source_df = make_df(spark, "payments", [order("p")]).withColumns(
        {
            "amount": expr("CAST(12.25 AS decimal(10, 2))"),
            "plan_code": lit(10),
            "payment_at": expr("TIMESTAMP_NTZ '2025-06-01 12:00:00.000001'"),
            "remark": lit("ignored"),
        }
    )
    assert rows(
        conform_to_schema(source_df, "payments"), "amount", "plan_code", "payment_at"
    ) == [(12.25, "10", datetime(2025, 6, 1, 12, 0, 0, 1, UTC))]


def test_reads_tables_from_catalog(spark):
    make_df(spark, "trials", [trial("t")]).createOrReplaceTempView("trial_starts")
    tables = Warehouse.from_catalog(spark, {"trials": "trial_starts"})
    assert column(tables.trials, "event_id") == ["t"]


def test_invalid_rows_are_quarantined_with_all_columns_and_reason(spark, folder):
    tables = warehouse(
        spark,
        trials=[
            trial("t"),
            trial(None, trial_started_at=None, loaded_at=ago(1, 0) + MICROSECOND),
        ],
        user_profiles=[profile("u", "id", None), profile("u", None, "id"), profile("")],
    )
    store = TableStore(folder)
    assert rows(validate_sources(tables, store)) == [
        ("attribution", 0, 0, 0, 0),
        ("payments", 0, 0, 0, 0),
        ("trials", 2, 1, 0, 0),
        ("user_profiles", 3, 0, 0, 1),
    ]
    ((reason, row, table_name),) = rows(store.read(QUARANTINE))
    assert (table_name, reason) == ("trials", "no event_id, no trial_started_at")
    assert json.loads(row) == {
        "event_id": None,
        "user_id": "u",
        "trial_started_at": None,
        "loaded_at": "2025-06-30T00:00:00.000001Z",
    }


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "work")
    second = scratch_folder(spark, "work")
    assert first.path != second.path and not first.exists()
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(session_without_shared_folder(master), "work")


def test_scratch_folder_falls_back_to_temp_dir_in_local_mode():
    folder = scratch_folder(session_without_shared_folder("local[2]"), "work")
    assert folder.path.startswith("file:")


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "id % 2 AS key", "if(id = 7, raise_error('stop'), 1) AS n"
    )


def test_table_overwrite_is_atomic(spark, folder):
    store = TableStore(folder)
    original_df = store.publish("queue", spark.range(2))
    original_location = store.location("queue")
    with pytest.raises(SparkRuntimeException):
        store.write("queue", make_failing_df(spark))
    assert column(store.read("queue"), "id") == [0, 1]

    store.write("queue", spark.range(5, 6), metrics=[F.sum("id").alias("total")])
    assert column(TableStore(folder).read("queue"), "id") == [5]
    assert store.notes("queue")["total"] == 5
    assert store.unused_folders() == [original_location]
    assert column(original_df, "id") == [0, 1]


def test_rejects_path_traversal_in_table_name(spark, folder):
    with pytest.raises(ValueError, match="name"):
        TableStore(folder).write("../queue", spark.range(1))


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def make_counts_table(folder):
    return UpsertTable(folder, ["key"], add_up, "struct(old.n + new.n AS n)")


def test_upsert_is_idempotent_and_writes_one_file_per_bucket(spark, folder, tmp_path):
    for day in range(1, 7):
        batch_df = spark.range(day * 20).selectExpr("id AS key", "1L AS n")
        with session_settings(spark, {"spark.sql.shuffle.partitions": 2 + day}):
            assert make_counts_table(folder).upsert(f"day{day}", batch_df)
        assert not make_counts_table(folder).upsert("day1", batch_df)
        expected = {key: day - key // 20 for key in range(day * 20)}
        assert dict(rows(make_counts_table(folder).read())) == expected
    assert make_counts_table(folder).applied() == [f"day{day}" for day in range(1, 7)]
    assert len(make_counts_table(folder).unused_folders()) == 5
    assert len(list(tmp_path.glob("*/*.parquet"))) == 6 * 3
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    table = make_counts_table(folder)
    with pytest.raises(LookupError):
        table.read()
    table.upsert("first", spark.range(1).selectExpr("id AS key", "1L AS n"))
    with pytest.raises(SparkRuntimeException):
        table.upsert("second", make_failing_df(spark))
    assert (table.applied(), rows(table.read())) == (["first"], [(0, 1)])
