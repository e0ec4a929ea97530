"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated into document counts per length. A corpus of T tokens
has at most about sqrt(2 T) distinct lengths, so the histogram stays small. Totals, quantiles and
truncation statistics are then derived from its suffix sums without rescanning the text.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, expr, lit

from clickledger.llm.expressions import text_or_empty
from clickledger.sources.store import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
MAX_TOKENIZER_BYTES = 64 * 1024**2

# Pre-tokenization pattern for byte-level BPE. Whitespace is consumed in blocks before the final
# lookahead, because a run of a million spaces would otherwise overflow the regex engine's stack.
BYTE_BPE_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?>\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)

_LENGTHS_PER_BAND = 1024


@dataclass(frozen=True)
class Tokenizer:
    """An in-memory vocabulary file, serialized with each task so executors need no local copy."""

    suffix: str
    content: bytes
    split_pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Self:
        """Load `.tiktoken` ranks, a `tokenizers` `.json` or a SentencePiece `.model`.

        Defaults to the byte-level BPE vocabulary in the TOKENIZER_DIR directory.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if path.suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"unknown kind of tokenizer file: {path}")
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Callable[[str], Sequence[int]]:
        """Return a text-to-token-id encoder that neither adds nor recognises special tokens."""
        if self.suffix == ".model":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        if self.suffix == ".json":
            import tokenizers

            hf_tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            hf_tokenizer.no_truncation()
            hf_tokenizer.no_padding()
            hf_tokenizer.encode_special_tokens = True
            return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids
        import tiktoken

        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

    def length(self, text: Column | str) -> Column:
        """Return the token count of the full text, or 0 if it is null or empty."""

        @arrow_udf("long")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(
                    [len(encode(text.as_py())) for text in texts], pa.int64()
                )

        return token_count(text_or_empty(text))


def compute_length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count `documents` per `length` in tokens and materialize the result.

    Every row of `docs` is counted, including duplicates, and only `text` is read. Empty input
    produces an empty histogram, so all derived statistics are empty too.
    """
    lengths = docs.select(tokenizer.length("text").alias("length"))
    return materialize(
        lengths.groupBy("length").agg(count("*").alias("documents")), "lengths"
    )


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums and derived statistics to each length in the histogram.

    `longer_documents` and `longer_tokens` are totals over all greater lengths. `quantile` is the
    fraction of documents at or below this length, and `truncated_tokens` is what remains of
    `total_tokens` after truncating every document to it. Running sums are computed within bands
    of lengths and then combined across bands.
    """
    banded = histogram.selectExpr(
        "*", "length * documents AS tokens", f"length div {_LENGTHS_PER_BAND} AS band"
    )
    measures = ("documents", "tokens")
    band_totals = banded.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    bands_desc = Window.orderBy(desc("band"))
    all_bands = bands_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = band_totals.select(
        "band",
        *(
            (F.sum(name).over(bands_desc) - col(name)).alias(f"{name}_above")
            for name in measures
        ),
        *(F.sum(name).over(all_bands).alias(f"total_{name}") for name in measures),
    )
    within_band = Window.partitionBy("band").orderBy(desc("length"))
    suffix_sums = {
        f"longer_{name}": col(f"{name}_above")
        + F.sum(name).over(within_band)
        - col(name)
        for name in measures
    }
    with_suffix_sums = banded.join(band_totals, "band").withColumns(suffix_sums)
    return with_suffix_sums.selectExpr(
        "length",
        *measures,
        *suffix_sums,
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + length * longer_documents AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (`share`), return the smallest `length` whose quantile reaches it."""
    exploded = profile.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def compute_truncation_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute `cut_documents`, `cut_tokens` and `kept_tokens` for each `context_limit`.

    Each limit needs the suffix sums starting at the smallest length above it. These are the
    largest among the lengths above the limit, so `max` selects them.
    """
    exploded = profile.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    suffix_sums = exploded.groupBy("context_limit", "total_tokens").agg(
        *(
            expr(
                f"max(if(length > context_limit, {name} + longer_{name}, 0)) AS {name}"
            )
            for name in ("documents", "tokens")
        )
    )
    return suffix_sums.selectExpr(
        "context_limit",
        "documents AS cut_documents",
        "tokens - documents * context_limit AS cut_tokens",
        "total_tokens - cut_tokens AS kept_tokens",
    )
