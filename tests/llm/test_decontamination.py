"""Test benchmark leak detection against a reference edit distance implementation."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from clickledger.llm import cgk, decontamination, queries
from clickledger.llm.decontamination import BenchmarkIndex, drop_leaked, find_leaks
from tests.llm.support import (
    documents,
    generate_text,
    query_corpus,
    with_clashing_columns,
)
from tests.support import rows


def edit_distances_by_end(
    pattern: list, text: list, free_start: bool = True
) -> list[int]:
    row = [0] * (len(text) + 1) if free_start else list(range(len(text) + 1))
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["new"], ["new", words[pos]]])
    return words


def benchmark(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, start, end = cgk.find_closest_substring(pattern, text)
    assert distance == min(edit_distances_by_end(pattern, text))
    assert (
        distance
        == edit_distances_by_end(pattern, text[start:end], free_start=False)[-1]
    )


def test_cgk_hashes_collide_for_shifted_copies_but_not_unrelated_sequences():
    sequences = cgk.random_symbols(np.random.default_rng(1), (200, 41))
    hasher = cgk.CgkHasher.draw(40, *cgk.effort_for_recall(40, 0.2, 0.99))
    keys = hasher.keys(sequences[:, :40])
    assert (keys == hasher.keys(sequences[:, 1:])).any(axis=0).all()
    assert not (keys == np.roll(keys, 1, axis=1)).any()


@pytest.mark.parametrize("block_chars", [4_000_000, 2500])
def test_finds_edited_copies_with_exact_distance(spark, block_chars):
    rng = random.Random(0)
    items = [
        generate_text(f"item {n}", rng.choice([10, 15, 25, 40, 60, 130])).split()
        for n in range(30)
    ]
    docs, expected = [], set()
    for doc_id in range(450):
        item = items[doc_id % 30]
        edited = apply_random_edits(
            item, len(item) // 5 + rng.choice([-1, 0, 0, 0, 2, 4]), rng
        )
        words = [
            *generate_text(doc_id, rng.randrange(30)).split(),
            *edited,
            *generate_text(-doc_id, 9).split(),
        ]
        docs.append((doc_id, " ".join(words)))
        if (distance := min(edit_distances_by_end(item, words))) <= len(item) // 5:
            expected.add((doc_id, doc_id % 30, distance))

    benchmark_df = benchmark(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks_df = find_leaks(documents(spark, docs), benchmark_df, block_chars=block_chars)
    actual = set(rows(leaks_df, "doc_id", "item_id", "distance"))
    assert actual <= expected
    assert 0.98 * len(expected) <= len(actual) and len(expected) < len(docs)


def test_items_are_not_collected_or_indexed_on_driver(spark, monkeypatch):
    driver_pid = os.getpid()
    original_init = BenchmarkIndex.__init__

    def fail_on_collect(*_, **__):
        pytest.fail("benchmark items were gathered outside the tasks")

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            pytest.fail("benchmark items were indexed outside the tasks")
        original_init(*args)

    items = [(n, generate_text(f"item {n}", 20)) for n in range(12)]
    docs_df = documents(spark, items)
    benchmark_df = benchmark(spark, items)
    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(benchmark_df), action, fail_on_collect)
        patch.setattr(BenchmarkIndex, "__init__", init_on_executor_only)
        leaks_df = find_leaks(docs_df, benchmark_df, block_chars=700)
    assert sorted(rows(leaks_df, "doc_id", "item_id", "distance")) == [
        (n, n, 0) for n in range(12)
    ]


def test_blocks_respect_size_limit_and_contain_each_item_once(spark):
    items = list(
        enumerate("x" * chars for chars in [*range(1, 60), *[7] * 200, 100, 101, 450])
    )
    blocks = decontamination.assign_blocks(benchmark(spark, items), 100).toPandas()
    assert sorted(zip(blocks["item_id"], blocks["text"])) == items
    for _, block in blocks.groupby("block"):
        assert len(block) == 1 or block["text"].str.len().sum() <= 100
    assert blocks["block"].nunique() <= blocks["text"].str.len().sum() / 50


def test_index_stored_in_multiple_chunks_finds_all_items(spark):
    items = [(n, generate_text(f"item {n}", 20)) for n in range(3000)]
    leaks_df = find_leaks(documents(spark, items), benchmark(spark, items))
    assert sorted(rows(leaks_df, "doc_id", "item_id")) == [(n, n) for n in range(3000)]


REPEATED_WORD_LISTS = st.lists(
    st.tuples(st.sampled_from("abc"), st.integers(1, 6)), max_size=6
).map(lambda runs: [word for word, count in runs for _ in range(count)])


@settings(deadline=None, max_examples=500)
@given(
    REPEATED_WORD_LISTS.filter(len),
    REPEATED_WORD_LISTS,
    REPEATED_WORD_LISTS,
    st.randoms(),
)
def test_window_skipping_does_not_miss_matches(item, prefix, suffix, rng):
    text = prefix + apply_random_edits(item, len(item) // 5, rng) + suffix
    always_colliding_index = BenchmarkIndex(
        [Row(item_id=1, text=" ".join(item))], 0.2, lambda _: cgk.LshParams(0, 1)
    )
    (match,) = always_colliding_index.search(pa.array([" ".join(text)]))
    assert match[3] == min(edit_distances_by_end(item, text))


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    filler = generate_text("filler", 200_000)
    half = len(item) // 2
    items = [(1, item), (1, item), (2, None), (3, " ?! "), (None, "Xylo")]
    data = [
        (1, None),
        (2, ""),
        (3, f"{filler} {item.upper().replace(' ', ',\n')}!"),
        (4, filler),
    ]
    data += [(5, item[:half]), (6, item[half:]), (None, "a “xylo”"), (None, "clean")]
    data += [(7, f"{item} " * 3000), (7, f"{item} " * 3000)]
    docs_df = with_clashing_columns(documents(spark, data))
    leaks_df = find_leaks(docs_df, with_clashing_columns(benchmark(spark, items)))
    assert rows(
        leaks_df, "doc_id", "item_id", "distance", "start_word", "end_word"
    ) == [
        (3, 1, 0, 200_000, 200_020),
        (7, 1, 0, 0, 20),
        (7, 1, 0, 0, 20),
        (None, None, 0, 1, 2),
    ]
    clean_df = drop_leaked(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id") == [(1,), (2,), (4,), (5,), (6,), (None,)]


def test_empty_inputs_produce_no_leaks(spark):
    data = [(1, "some words")]
    assert find_leaks(documents(spark, []), benchmark(spark, data)).isEmpty()
    assert find_leaks(documents(spark, data), benchmark(spark, [])).isEmpty()
    assert find_leaks(
        documents(spark, [(1, "")]), benchmark(spark, [(1, "?")])
    ).isEmpty()


def test_reports_all_verbatim_leaks_in_sample_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    verbatim_query = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    expected = set(rows(query_corpus(corpus_dir, verbatim_query)))
    actual = set(
        rows(
            queries.benchmark_leaks(spark, str(corpus_dir)).where("contaminated"),
            "doc_id",
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)
