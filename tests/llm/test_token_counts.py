"""Tests for token statistics against per-document token counts."""

import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries, token_counts
from clickledger.llm.token_counts import Tokenizer
from tests.llm.support import (
    documents,
    generate_text,
    query_corpus,
    with_clashing_columns,
)
from tests.support import rows

PLAIN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoders():
    default = Tokenizer.from_file()
    return default.encoder(), replace(default, split_pattern=PLAIN_PATTERN).encoder()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "'s", "é", "7", "!", " ", "\n", "\n" * 255, " " * 256])
    )
)
def test_split_pattern_matches_reference(encoders, pieces):
    encode, reference_encode = encoders
    assert encode("".join(pieces)) == reference_encode("".join(pieces))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_histogram_statistics_match_per_document_lengths(spark, name):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        *(generate_text(n, n * n) for n in range(40)),
    ]
    encode = tokenizer(name).encoder()
    lengths = np.array([len(encode(text or "")) for text in texts])
    assert lengths[2] > 1

    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    profile = token_counts.compute_length_profile(
        token_counts.compute_length_histogram(docs, tokenizer(name))
    )
    actual = rows(
        profile, "length", "documents", "quantile", "truncated_tokens", "total_tokens"
    )
    assert set(actual) == {
        (
            n,
            sum(lengths == n),
            np.mean(lengths <= n),
            np.minimum(lengths, n).sum(),
            lengths.sum(),
        )
        for n in lengths
    }
    quantiles = [0, 0.1, 0.5, 0.99, 1]
    limits = [0, 1, 100, 1024, int(lengths.max()), 10**9]
    assert dict(rows(token_counts.compute_length_quantiles(profile, quantiles))) == {
        q: np.quantile(lengths, q, method="inverted_cdf") for q in quantiles
    }
    assert set(rows(token_counts.compute_truncation_totals(profile, limits))) == {
        (
            n,
            sum(lengths > n),
            np.maximum(lengths - n, 0).sum(),
            np.minimum(lengths, n).sum(),
        )
        for n in limits
    }


def test_very_long_texts_and_empty_tables(spark):
    docs = documents(spark, [(1, " " * 1_200_000 + "x")])
    assert rows(token_counts.compute_length_histogram(docs, Tokenizer.from_file())) == [
        (1_200_000, 1)
    ]
    empty_histogram = token_counts.compute_length_histogram(
        documents(spark, []), Tokenizer.from_file()
    )
    assert token_counts.compute_truncation_totals(
        token_counts.compute_length_profile(empty_histogram), [8]
    ).isEmpty()


def test_sample_totals_match_reference_tokenizer(spark, data_dir):
    corpus = data_dir / "sf0.001"
    encode = tokenizer("byte_bpe_50k.json").encoder()
    texts = query_corpus(corpus, "FROM documents")["text"].to_pylist()
    totals = rows(
        queries.token_lengths(spark, str(corpus)), "total_documents", "total_tokens"
    )
    assert set(totals) == {(len(texts), sum(len(encode(text)) for text in texts))}
