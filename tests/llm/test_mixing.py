"""Tests for source targets against hand-computed values and for pivotal rounding guarantees."""

from collections import Counter

import numpy as np
import pytest

from clickledger.llm import mixing, recipe
from tests.llm.support import documents, with_clashing_columns
from tests.support import column, rows


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 100, "é": 400, None: 90}
    docs = documents(spark, [(size, "w " * size, name) for name, size in sizes.items()])
    # Splitting 900 words 5:2:1:5 caps B and null immediately; a is capped only after redistribution.
    assert dict(rows(recipe.build_mix_plan(docs), "source", "target")) == pytest.approx(
        {"B": 20, "a": 200, "é": 500, None: 180}
    )


def test_unweighted_sources_get_zero_and_caps_override_budget(spark):
    sizes = mixing.document_sizes(
        documents(spark, [(1, "w", "a"), (2, "w", "b"), (3, "w", "c")])
    )
    weights = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 0)], "source string, weight int"
    )
    targets = mixing.compute_source_targets(sizes, weights, total_share=9, max_copies=3)
    assert rows(targets, "source", "target") == [("a", 3), ("b", 0), ("c", 0)]


def test_rounding_is_bounded_unbiased_and_independent_of_partitioning(spark):
    sizes = spark.range(9000).selectExpr(
        "id AS doc_id",
        "if(id % 9 = 0, 'rare', 'hot') AS source",
        "if(id % 2 = 0, 5L, 80L) AS size",
    )
    weights = spark.createDataFrame(
        [("hot", 3), ("rare", 1)], "source string, weight int"
    )
    targets = mixing.compute_source_targets(
        sizes, weights, total_share=0.6, max_copies=2
    )
    plan = mixing.plan_copies(sizes, targets, fan_in=16)
    assert rows(plan) == rows(
        mixing.plan_copies(sizes.repartition(7), targets, fan_in=16)
    )
    assert rows(plan) != rows(mixing.plan_copies(sizes, targets, seed=1, fan_in=16))

    for source, source_size, target in rows(targets, "source", "source_size", "target"):
        size, copies = np.array(
            rows(plan.filter(f"source = '{source}'"), "size", "copies")
        ).T
        rate = target / source_size
        assert abs(size @ copies - target) <= 80 / 2
        assert set(copies) == {int(rate), int(rate) + 1}
        assert copies[size == 5].mean() == pytest.approx(rate, abs=0.06)


def test_edge_case_rows_are_copied_as_planned(spark):
    input_rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x\u00a0y\x0bz", "a"),
        (None, "w w", None),
    ]
    input_rows += [
        (4, "w " * 300_000, "b"),
        (5, "w", "a"),
        (5, "w", "a"),
        (6, " ", "blank"),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    plan = recipe.build_mix_plan(docs)
    assert dict(rows(plan, "doc_id", "size")) == {
        1: 0,
        2: 0,
        3: 2,
        4: 300_000,
        5: 2,
        6: 0,
        None: 2,
    }

    mixed_df = mixing.apply_copies(docs, plan)
    copies = Counter(dict(rows(plan, "doc_id", "copies")))
    assert mixed_df.columns == docs.columns
    assert (copies[None], copies[5], copies[6]) == (2, 2, 0)
    assert Counter(column(mixed_df, "doc_id")) == copies + Counter({5: 2})


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mixing.apply_copies(docs, recipe.build_mix_plan(docs)).isEmpty()
