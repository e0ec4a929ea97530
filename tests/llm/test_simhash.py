"""Tests for SimHash near-duplicate clustering against a reference implementation."""

import random
from itertools import combinations

import pytest
import xxhash

from clickledger.llm import simhash
from tests.llm.support import (
    documents,
    reference_connected_components,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_fingerprint(words: list[str]) -> int:
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority = (
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(majority)))


def brute_force_similar_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(spark):
    long_text = generate_text(1, 60_000)
    cases = {
        None: [],
        "": [],
        " \t\n\x0b\x0c\r": [],
        "One": ["one"],
        "A b\x0bC d e": list("abcde"),
        "É\u00a0x \x1c y": ["É\u00a0x", "\x1c", "y"],
        "a a a a a a b": list("aaaaaab"),
        long_text: long_text.split(),
    }
    actual = simhash.cluster_near_duplicates(documents(spark, list(enumerate(cases))))
    expected = list(enumerate(map(plain_fingerprint, cases.values())))
    assert rows(actual, "doc_id", "fingerprint") == expected


@pytest.mark.parametrize(
    ("distance", "depth", "tile_size"),
    [(4, 0, 2048), (4, 0, 7), (4, 1, 50), (3, 2, 50), (0, 0, 5)],
)
def test_range_join_components_match_brute_force(spark, distance, depth, tile_size):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for size in [1] * 300 + [60, 60]:
        center = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randint(2, 6)) for _ in range(size))
        fingerprints |= {
            center,
            *(center ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    by_id = dict(enumerate(map(signed, fingerprints)))

    fingerprints_df = spark.createDataFrame(
        list(by_id.items()), "id long, fingerprint long"
    )
    edges = rows(
        simhash.find_fingerprint_links(fingerprints_df, distance, depth, tile_size)
    )
    assert reference_connected_components(
        list(by_id), edges
    ) == reference_connected_components(
        list(by_id), brute_force_similar_pairs(by_id, distance)
    )


def test_sample_clusters_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    actual = rows(simhash.cluster_near_duplicates(docs))
    fingerprints = {doc_id: fingerprint for doc_id, fingerprint, _ in actual}
    expected = reference_connected_components(
        list(fingerprints), brute_force_similar_pairs(fingerprints, 4)
    )
    assert {doc_id: component for doc_id, _, component in actual} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    input_rows = [
        (5, text),
        (3, text + " more"),
        (9, text.replace("the", "THE")),
        (7, other_text),
    ]
    input_rows += [(7, other_text), (None, other_text), (11, None), (12, "")]
    docs = with_clashing_columns(documents(spark, input_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(rows(deduplicated_df, "doc_id"), key=str) == [
        (11,),
        (3,),
        (7,),
        (None,),
    ]


def test_dedup_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
