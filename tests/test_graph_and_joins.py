"""Tests comparing the generic graph and join operators with brute-force implementations."""

from datetime import timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from clickledger.operators.asof import asof_join
from clickledger.operators.components import connected_components
from clickledger.operators.joins import salted_join
from clickledger.operators.keyed import get_max_row_per_key
from clickledger.session import session_settings
from tests.support import NO_BROADCAST_SETTINGS, NOW, assert_same_rows, column, rows


def table(spark, schema, data):
    column_names = [field.split()[0] for field in schema.split(",")]
    records = [dict(zip(column_names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def make_pathological_graph():
    rng = Random(1)
    sorted_chain = [(f"chain{n:02}", f"chain{n + 1:02}") for n in range(60)]
    star_edges = [("zz hub", f"spoke{n}") for n in range(80)]
    random_edges = [
        (f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(150)
    ]
    corner_cases = [
        ("😀", "￿"),
        ("", "é"),
        ("alone", "alone"),
        ("a", "b"),
        ("b", "a"),
        ("a", "b"),
    ]
    edges = sorted_chain + star_edges + random_edges + corner_cases
    return rng.sample(edges, len(edges))


@pytest.mark.parametrize("chunk_edges", [1, 16, 10_000])
def test_connected_components_match_label_propagation_for_any_chunk_size(
    spark, chunk_edges
):
    edges = make_pathological_graph()
    edges_df = table(spark, "a string, b string", edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_edges}
    ):
        components_df = connected_components(edges_df, chunk_edges)
    assert sorted(rows(components_df)) == sorted(
        reference_connected_components(edges).items()
    )


def test_asof_join_matches_brute_force_search(spark):
    rng = Random(2)

    def random_timestamp(earliest_minute):
        minutes = rng.choice(
            [earliest_minute, 0, 10, rng.randrange(earliest_minute, 300)]
        )
        return NOW + timedelta(minutes=minutes, microseconds=rng.randrange(2))

    candidates = [
        (rng.choice("aaabcd"), random_timestamp(-60), f"c{rng.randrange(9)}")
        for _ in range(80)
    ]
    candidates.append(("e", NOW + timedelta(hours=3), "only"))
    probes = [
        (rng.choice("aabcef"), random_timestamp(0), row_id) for row_id in range(200)
    ]
    joined_df = asof_join(
        table(spark, "key string, at timestamp, number long", probes),
        table(spark, "key string, at timestamp, name string", candidates),
        keys=["key"],
        time="at",
        since=NOW,
    )
    expected = {
        row_id: max(
            (c[1:] for c in candidates if c[0] == key and c[1] <= ts),
            default=(None, None),
        )
        for key, ts, row_id in probes
    }
    actual = rows(joined_df.select("number", "latest.*"))
    assert sorted(actual) == [(row_id, *latest) for row_id, latest in expected.items()]


def test_max_row_per_key_ranks_nulls_lowest_and_strings_by_code_point(spark):
    data = [("k", None, "z"), ("k", "￿", "z"), ("k", "😀", None), (None, None, "a")]
    df = table(spark, "key string, first string, second string", data)
    assert set(rows(get_max_row_per_key(df, ["key"], ["first", "second"]))) == set(
        data[2:]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_duplicates_and_nulls(
    spark, how
):
    facts_df = spark.range(60_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 5000) END AS key",
        "1 AS value",
    )
    lookup_df = spark.range(4000).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS found"
    )
    with session_settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = salted_join(facts_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
        task_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("key", "task")
            .count()
        )
        max_rows_per_key = max(column(joined_df.groupBy("key").count(), "count"))
        assert max(column(task_counts_df, "count")) < max_rows_per_key / 3
