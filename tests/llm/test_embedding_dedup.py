"""Test the quantized near-duplicate search against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickledger.llm import queries
from clickledger.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    reference_connected_components,
    query_corpus,
    with_clashing_columns,
)
from tests.support import rows


def make_embeddings_df(spark, data: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_connected_components(
        list(range(len(vectors))), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, degree - 1, components[n])
        for n, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(2000, 64, 2))).Q
    angles = np.arccos(np.tile([0.901, 0.899], 1000))[:, None]
    anchors, normals = bases[..., 0], bases[..., 1]
    vectors = np.concatenate(
        [anchors, 3 * (np.cos(angles) * anchors + np.sin(angles) * normals)]
    )

    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    actual = np.array(
        sorted(rows(find_near_duplicate_vectors(embeddings_df, sample_size=1500)))
    )
    expected = np.array(brute_force_duplicates(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.95 * expected[:, 1].sum()


@pytest.mark.parametrize("tile_size", [1024, 32])
def test_counts_each_edge_once_in_large_duplicate_clusters(spark, tile_size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 20))
    vectors[:300] = vectors[0] + rng.normal(scale=0.02, size=(300, 20))
    vectors[250:450] = vectors[250]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors))), tile_size=tile_size
    )
    assert sorted(rows(result_df)) == brute_force_duplicates(vectors)


def test_finds_all_edges_when_cluster_spans_many_inverted_lists(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(80_000, 64))
    vectors[:4000] = math.sqrt(0.95) + math.sqrt(0.05) * vectors[:4000]
    cluster = vectors[:4000] / np.linalg.norm(vectors[:4000], axis=1, keepdims=True)
    # Random vectors in 64 dimensions are too far apart to reach the similarity threshold.
    expected = np.pad((cluster @ cluster.T >= 0.9).sum(axis=1) - 1, (0, 76_000))

    path = str(tmp_path / "embeddings.parquet")
    pq.write_table(
        pa.table({"vec_id": np.arange(80_000), "embedding": list(vectors)}), path
    )
    result_df = find_near_duplicate_vectors(spark.read.parquet(path))
    ids, degrees, components = np.array(sorted(rows(result_df))).T
    assert degrees.sum() // 2 == expected.sum() // 2
    assert (degrees == expected).all()
    assert (components == np.where(ids < 4000, 0, ids)).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
    ]
    valid_rows = [
        (10, [1, 1]),
        (11, [1e300, 1e300]),
        (12, [1e-300, 1e-300]),
        (13, [1, 1, 0]),
    ]
    data = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (14, [-1, 5]),
        (14, [-1, 5]),
        (None, [1, 1]),
    ]
    expected = [(n, 0, n) for n in range(8)] + [
        (10, 2, 10),
        (11, 2, 10),
        (12, 2, 10),
        (13, 0, 13),
    ]
    expected += [(14, 1, 14), (14, 1, 14), (None, 0, None)]
    actual = rows(find_near_duplicate_vectors(make_embeddings_df(spark, data)))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_input_without_valid_vectors(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
    assert rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, [(1, None)]))
    ) == [(1, 0, 1)]


def test_report_matches_brute_force_on_sample_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    vectors = query_corpus(corpus_dir, "FROM embeddings ORDER BY vec_id")[
        "embedding"
    ].to_pylist()
    expected = [
        (*row, row[0] == row[2]) for row in brute_force_duplicates(np.array(vectors))
    ]
    assert (
        sorted(rows(queries.embedding_duplicates(spark, str(corpus_dir)))) == expected
    )
