"""End-to-end pipeline tests on a sample with injected test cases. The credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    query_corpus,
    with_clashing_columns,
)
from tests.support import column, rows


@pytest.fixture(scope="module")
def corpus(data_dir, tmp_path_factory):
    sample_dir = data_dir / "sf0.01"
    corpus_dir = tmp_path_factory.mktemp("corpus")
    names = ("documents", "labels", "benchmark")
    tables = {name: query_corpus(sample_dir, f"FROM {name}") for name in names}
    original = generate_text(1, 30_000)
    injected_texts = {
        -1: original,
        -2: f"{generate_text(2, 80)} {tables['benchmark']['text'][0]} {generate_text(3, 80)}",
        -3: "the password = 'made-up-for-a-test' is here",
        -4: " ".join(f"{generate_text(n, 20)} idiot scum trash" for n in range(10, 15)),
        -5: None,
        5001: original,
        5002: f"{original} and a little more",
        5003: "",
    }
    injected_rows = [
        {"doc_id": n, "text": text, "source": "a"} for n, text in injected_texts.items()
    ]
    docs = tables["documents"]
    docs = pa.concat_tables(
        [docs, pa.Table.from_pylist(injected_rows + injected_rows[:1], docs.schema)]
    )
    for name in CLASHING_COLUMNS:
        docs = docs.append_column(name, pa.nulls(len(docs), pa.string()))
    for name, table in (tables | {"documents": docs}).items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, corpus):
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert mixed_df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
    # The injected source is small and sorts first, so its remaining rows are upsampled 2x.
    expected = [
        (-1, generate_text(1, 30_000), None),
        (-3, "the [REDACTED]' is here", 23),
        (-5, None, None),
    ]
    assert rows(mixed_df.filter("source = 'a'"), "doc_id", "text", "n_chars") == sorted(
        expected * 2, key=str
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("toxicity", [1, 2, 3, 4, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 4, 5, None]),
        ("benchmark_decontamination", [1, 2, 3, 4, 4, 5, None]),
        ("secret_scan", [1, 2, 3, 4, 4, 5, None]),
        # The two small sources are upsampled 2x, leaving budget for just under 1.5 copies of the long text.
        ("source_mixing", [1, 1, 2, 2, 3, 3, 4, 4, 4, 4, 5, None, None]),
    ],
)
def test_each_stage_passes_edge_case_rows_through_unchanged(spark, corpus, name, ids):
    input_rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, generate_text(20, 60), "a"),
        (3, generate_text(21, 60), None),
    ]
    input_rows += [(4, generate_text(22, 60), "a")] * 2 + [
        (5, generate_text(23, 60_000), "b")
    ]
    docs = with_clashing_columns(documents(spark, input_rows)).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    assert result.dtypes == docs.dtypes
    assert column(result, "doc_id") == ids
    assert set(result.collect()) <= set(docs.collect())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    result = stage(spark, docs, corpus)
    assert result.dtypes == docs.dtypes and result.isEmpty()
