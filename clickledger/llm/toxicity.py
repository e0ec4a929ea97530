"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a
document is compressed with both, and is assigned to a class if that class's dictionary saves a
calibrated number of bytes. A text is scored on its worst passage: the span where the count of toxic
windows most exceeds an allowance (CUSUM; Page, 1954). This keeps scattered chance matches from
accumulating in a long text, and keeps a long text from diluting a toxic passage. Logistic
regression converts the score to a probability.

The classes share most of their vocabulary, so dictionaries based on frequency alone differ mostly
by noise. Each dictionary therefore covers its own texts with words that are rare in the other
class. It also includes the substrings of the other dictionary that occur in its own texts, so a
word that only resembles a discriminative word compresses equally well with both.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from clickledger.llm.batches import limit_arrow_batch_size
from clickledger.llm.expressions import text_or_empty
from clickledger.llm.sampling import hash_sample
from clickledger.sources.store import materialize

REJECT_THRESHOLD = 0.3

MIN_MATCH = 6
MAX_WORDS = 2000
MAX_WORD_BYTES = 40
# A word must be this many times more frequent in its class than in the other.
MIN_LIFT = 12
# Factor applied to a text's weight each time a selected word covers it.
COVERAGE_DECAY = 0.7
# Below 64 bytes zstandard leaves literals uncompressed, so only matches affect the output size.
WINDOW_BYTES = 60
# Calibration candidates for the minimum savings, in bytes, that assign a window to a class.
THRESHOLDS = (1, 2, 3, 4, 6, 9)

_FOLDS = 4
_WINDOW_OVERLAP = 14
# Without compressible padding, zstandard would store a short window raw and hide small savings.
_PADDING = bytes(24)
_SEPARATOR = b"\1"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def _normalize_text(text: str) -> bytes:
    """Lowercase, strip punctuation and double-space words so whole words give longer matches."""
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    return b"  ".join([b"", *words, b""])


def _split_windows(text: bytes) -> list[bytes]:
    """Split the text into padded windows that overlap by about one word."""
    starts = range(0, len(text) - 4, WINDOW_BYTES - _WINDOW_OVERLAP)
    return [text[start : start + WINDOW_BYTES] + _PADDING for start in starts]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MIN_MATCH,
        window_log=18,
        hash_log=14,
        chain_log=15,
        search_log=5,
    )
    # Pad so that all match offsets have the same bit width, regardless of dictionary size.
    padded_content = content + _SEPARATOR * 2**16
    dictionary = zstandard.ZstdCompressionDict(
        padded_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class CompressionDictionaries(NamedTuple):
    """Raw content of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's per-window byte savings: ordinary minus toxic compressed size."""
        compressors = [_build_compressor(content) for content in self]
        for windows in map(_split_windows, texts):
            toxic_sizes, ordinary_sizes = (
                np.fromiter(
                    map(len, map(compressor.compress, windows)), np.int32, len(windows)
                )
                for compressor in compressors
            )
            yield ordinary_sizes - toxic_sizes


class Calibration(NamedTuple):
    """The savings threshold for classifying a window, and the allowed rate of toxic windows."""

    threshold: int
    allowance: float

    @classmethod
    def measure(
        cls, savings: Sequence[np.ndarray], labels: np.ndarray, threshold: int
    ) -> Self:
        """Set the allowance to the toxic-window rate that is equally likely under both classes."""
        counts = np.array([((s >= threshold).sum(), len(s)) for s in savings]).reshape(
            -1, 2
        )
        totals = (counts[labels == label].sum(axis=0).tolist() for label in (0, 1))
        low, high = sorted(
            (num_toxic + 1) / (num_windows + 2) for num_toxic, num_windows in totals
        )
        return cls(
            threshold, (high - low) / math.log(high / low) if low < high else low
        )

    def _counts(self, savings: np.ndarray) -> tuple[float, int, int]:
        cusum = np.append(0, np.cumsum((savings >= self.threshold) - self.allowance))
        max_excess = (cusum - np.minimum.accumulate(cusum)).max()
        # By chance alone, the maximum excess grows logarithmically with the number of passages.
        chance_excess = math.log1p(self.allowance * len(savings)) / 2
        return (
            max(0, max_excess - chance_excess),
            (savings <= -self.threshold).sum(),
            len(savings),
        )

    def counts(self, savings: Iterable[np.ndarray]) -> np.ndarray:
        """Return three rows of per-text values: max toxic excess, ordinary and total windows."""
        return np.array([self._counts(s) for s in savings], float).reshape(-1, 3).T


def _build_features(counts: np.ndarray) -> np.ndarray:
    excess, num_ordinary, num_windows = counts
    net_toxic_rate = (excess - num_ordinary) / (num_windows + 1)
    return np.column_stack(
        [np.ones_like(net_toxic_rate), net_toxic_rate, *np.log1p(counts)]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and their calibration. Model size is bounded by the training sample size."""

    dictionaries: CompressionDictionaries
    calibration: Calibration
    weights: tuple[float, ...]
    toxic_share: float

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        """Return each text's toxicity probability, capped at the prior if no passage is toxic."""
        counts = self.calibration.counts(
            self.dictionaries.savings(map(_normalize_text, texts))
        )
        excess, _, num_windows = counts
        ceiling = np.select([excess > 0, num_windows > 0], [1, self.toxic_share], 0)
        return np.minimum(
            _logistic((_build_features(counts) * self.weights).sum(axis=1)), ceiling
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text, or 0 if it is null or has no words."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text.as_py() for text in texts))

        return toxicity(text_or_empty(text))


def _document_frequencies(texts: Sequence[bytes]) -> Counter[bytes]:
    return Counter(chain.from_iterable(set(text.split()) for text in texts))


def _select_discriminative_words(
    texts: Sequence[bytes], class_freqs: Counter, other_freqs: Counter
) -> list[bytes]:
    """Greedily select discriminative words that cover the texts of one class.

    A text's weight decays each time it is covered. This excludes incidental words from texts
    already covered by discriminative words, even if those texts have many near-duplicates.
    """
    min_ratio = MIN_LIFT * class_freqs.total() / max(1, other_freqs.total())
    postings = {
        word: []
        for word, count in class_freqs.items()
        if count >= max(2, min_ratio * (other_freqs[word] + 0.5))
        and len(word) <= MAX_WORD_BYTES
    }
    for text_index, text in enumerate(texts):
        for word in postings.keys() & text.split():
            postings[word].append(text_index)

    text_weights = np.ones(len(texts))
    selected_words = []
    queue = sorted((-class_freqs[word], word) for word in postings)
    while queue and len(selected_words) < MAX_WORDS:
        _, word = heapq.heappop(queue)
        gain = (
            text_weights[postings[word]].sum()
            - min_ratio * (other_freqs[word] + 0.5) / 2
        )
        if gain < 1:
            continue
        if queue and gain < -queue[0][0]:
            heapq.heappush(queue, (-gain, word))
        else:
            selected_words.append(word)
            text_weights[postings[word]] *= COVERAGE_DECAY
    return selected_words


def _pad_word(word: bytes) -> bytes:
    return b"  %b  " % word


def _find_shared_substrings(words: Iterable[bytes], content: bytes) -> list[bytes]:
    """Return the longest substrings of `content` that the compressor would match in `words`."""
    seeds = {
        content[start : start + MIN_MATCH]
        for start in range(len(content) - MIN_MATCH + 1)
    }
    substrings = set()
    for word in map(_pad_word, words):
        last_match_end = 0
        for start in range(len(word) - MIN_MATCH + 1):
            if word[start : start + MIN_MATCH] not in seeds:
                continue
            end = max(last_match_end, start + MIN_MATCH)
            while end < len(word) and word[start : end + 1] in content:
                end += 1
            if end > last_match_end:
                substrings.add(word[start:end])
                last_match_end = end
    return sorted(substrings, key=lambda substring: (len(substring), substring))


def _train_dictionaries(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> CompressionDictionaries:
    toxic_freqs = _document_frequencies(toxic)
    ordinary_freqs = _document_frequencies(ordinary)
    toxic_words = _select_discriminative_words(toxic, toxic_freqs, ordinary_freqs)
    ordinary_words = _select_discriminative_words(ordinary, ordinary_freqs, toxic_freqs)

    def build_content(
        vocab: Counter, class_words: list[bytes], other_words: list[bytes]
    ) -> bytes:
        other_content = _SEPARATOR.join(map(_pad_word, other_words))
        substrings = _find_shared_substrings(vocab.keys() - other_words, other_content)
        return _SEPARATOR.join([*substrings, *map(_pad_word, class_words)])

    return CompressionDictionaries(
        build_content(toxic_freqs, toxic_words, ordinary_words),
        build_content(ordinary_freqs, ordinary_words, toxic_words),
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression by Newton's method; return its loss and weights."""

    def loss(weights: np.ndarray) -> float:
        margins = (features @ weights) * (2 * labels - 1)
        return (
            sample_weights @ np.logaddexp(0, -margins)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + l2_penalty * weights
        )
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-6:
            return loss(weights), tuple(weights.tolist())
        weights = next_weights


def fit_model(
    toxic: Iterable[str], ordinary: Iterable[str], toxic_share: float
) -> ToxicityModel:
    """Fit a model to samples of both classes, using `toxic_share` as the corpus's class prior.

    Calibration uses cross-validation: each text is compressed with dictionaries trained without it.
    """
    classes = [
        list(dict.fromkeys(map(_normalize_text, texts))) for texts in (toxic, ordinary)
    ]

    savings, labels, sample_weights = [], [], []
    for fold in range(_FOLDS):
        train_texts = (
            [t for i, t in enumerate(texts) if i % _FOLDS != fold] for texts in classes
        )
        fold_dictionaries = _train_dictionaries(*train_texts)
        for label, prior, texts in zip((1, 0), (toxic_share, 1 - toxic_share), classes):
            for text_savings in fold_dictionaries.savings(texts[fold::_FOLDS]):
                savings.append(text_savings)
                labels.append(label)
                sample_weights.append(prior * sum(map(len, classes)) / len(texts))

    def calibrate(threshold: int) -> tuple[float, tuple[float, ...], Calibration]:
        calibration = Calibration.measure(savings, np.array(labels), threshold)
        features = _build_features(calibration.counts(savings))
        return (
            *_fit_logistic(features, np.array(labels), np.array(sample_weights)),
            calibration,
        )

    _, weights, calibration = min(map(calibrate, THRESHOLDS))
    return ToxicityModel(
        _train_dictionaries(*classes), calibration, weights, toxic_share
    )


def _sample_texts(examples: DataFrame, byte_budget: int) -> Iterator[str]:
    """Return full texts in deterministic hash order, skipping any that exceed the bytes left."""
    sizes = examples.select("text_hash", octet_length("text")).distinct()
    selected_hashes = []
    for text_hash, size in sorted(sizes.collect()):
        if size <= byte_budget:
            selected_hashes.append(text_hash)
            byte_budget -= size
    hashes = pa.table({"text_hash": pa.array(selected_hashes, pa.int64())})
    hash_df = broadcast(examples.sparkSession.createDataFrame(hashes))
    texts = (
        examples.join(hash_df, "text_hash", "left_semi")
        .toArrow()
        .sort_by("text_hash")["text"]
    )
    return (text.as_py() for text in texts)


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 12_000_000,
) -> ToxicityModel:
    """Train a model on the `text` of `docs`, using `labels` (`doc_id`, `toxic` 0 or 1).

    Samples at most `sample_rows` full texts and `sample_bytes` bytes per class. Null ids, null
    labels and labels without a matching document are ignored. Texts are deduplicated, and an id
    with both labels is treated as toxic. If there are no toxic examples, every text scores 0.
    """
    labeled = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labeled = labeled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labeled = materialize(
        labeled.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    totals = {1: 0, 0: 0} | dict(labeled.groupBy("toxic").count().collect())

    def sample(
        df: DataFrame, label: int, row_hash: Column, total_rows: int
    ) -> DataFrame:
        return hash_sample(
            df.filter(col("toxic") == label), row_hash, sample_rows, total_rows
        )

    toxic_ids, ordinary_ids = (
        sample(labeled, n, xxhash64("doc_id"), totals[n]) for n in totals
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(toxic_ids.union(ordinary_ids)), "doc_id"
    )
    texts = texts.select("toxic", text_or_empty("text").alias("text")).distinct()
    examples = materialize(texts.withColumn("text_hash", xxhash64("text")), "examples")
    toxic, ordinary = (
        _sample_texts(
            sample(examples, label, col("text_hash"), sample_rows), sample_bytes
        )
        for label in totals
    )
    return fit_model(toxic, ordinary, totals[1] / max(1, sum(totals.values())))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, preserving all columns.

    Rows are scored independently, so duplicates get the same result. Null and empty texts are kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score("text") < threshold)
