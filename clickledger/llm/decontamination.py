"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents.

Every item-length window of words is a candidate match. A lossless filter prunes windows that share
too few bigrams with the benchmark. The rest are hashed with the random-walk LSH in `cgk`, and each
item that collides with a window is verified by exact edit distance.

Tasks index the benchmark in size-bounded blocks and write them to the shared scratch folder.
Each block is then loaded for one pass over the corpus, without shuffling any document text.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from clickledger.llm.arrays import concat_ranges, find_run_starts, slice_by_size
from clickledger.llm.batches import limit_arrow_batch_size
from clickledger.llm.cgk import (
    LshParams,
    CgkHasher,
    find_closest_substring,
    effort_for_recall,
    random_symbols,
)
from clickledger.llm.expressions import text_or_empty
from clickledger.llm.zip_directory import resolve_filesystem_and_path
from clickledger.sources.folders import scratch_folder
from clickledger.sources.store import TableStore, materialize

_MATCH_COLUMNS = ("item_id", "item_words", "distance", "start_word", "end_word")
_LEAK_SCHEMA = ", ".join(
    f"{name} long" for name in ("doc_id", "text_hash", *_MATCH_COLUMNS)
)
_BYTES_PER_BATCH = 4_000_000
_SYMBOLS_PER_BATCH = 200_000
_SHARDS_PER_LENGTH = 64
_CHUNK_BYTES = 256 * 1024


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphanumeric words and the index of each word's source text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), text_indices


class _EncodedTexts(NamedTuple):
    """Texts encoded as a flat array of word ids, where 0 means out of vocabulary."""

    words: np.ndarray
    text_of_word: np.ndarray
    bounds: np.ndarray

    def word_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and packed ids of the in-vocabulary bigrams within each text."""
        in_vocab = self.words > 0
        same_text = self.text_of_word[1:] == self.text_of_word[:-1]
        positions = np.flatnonzero(in_vocab[:-1] & in_vocab[1:] & same_text)
        return (
            positions,
            self.words[positions].astype(np.int64) << 32 | self.words[positions + 1],
        )

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return `length` word ids from each start, zero-padded past the end of its text."""
        positions = starts[:, None] + np.arange(length)
        in_bounds = positions < self.bounds[self.text_of_word[starts] + 1, None]
        return self.words.take(positions, mode="clip") * in_bounds


class _LengthGroup(NamedTuple):
    """LSH table for all items with the same word count."""

    length: int
    max_edits: int
    effort: LshParams
    keys: np.ndarray
    items: np.ndarray

    def possible_starts(
        self, encoded: _EncodedTexts, bigram_positions: np.ndarray
    ) -> np.ndarray:
        """Return candidate match starts, given the positions of bigrams shared with these items.

        An edit breaks at most two bigrams. This bounds both the number of bigrams a match must
        retain and the offset of the first one from the start of the match.
        """
        min_bigrams = self.length - 1 - 2 * self.max_edits
        if min_bigrams < 1:
            return np.arange(len(encoded.words))
        last = bigram_positions[min_bigrams - 1 :]
        first = bigram_positions[: len(last)]
        fits_window = last - first <= self.length + self.max_edits - 2
        first = first[fits_window]
        last = last[fits_window]
        first = first[encoded.text_of_word[first] == encoded.text_of_word[last]]
        earliest = np.maximum(
            first - 2 * self.max_edits, encoded.bounds[encoded.text_of_word[first]]
        )
        earliest[1:] = np.maximum(earliest[1:], first[:-1] + 1)
        return concat_ranges(earliest, first + 1 - earliest)


def _length_bitmask(lengths: np.ndarray | int) -> np.ndarray:
    return np.uint64(1) << np.asarray(lengths % 64, np.uint64)


def _is_near_run_boundary(
    positions: np.ndarray, bigrams: np.ndarray, margin: int
) -> np.ndarray:
    """Flag the first and last `margin` bigrams in each run of a repeated word."""
    starts = find_run_starts(bigrams, positions - np.arange(len(positions)))
    sizes = np.diff(starts, append=len(positions))
    offsets = concat_ranges(np.zeros_like(starts), sizes)
    return (offsets < margin) | (offsets >= sizes.repeat(sizes) - margin)


class BenchmarkIndex:
    """LSH index over one block of items, with hash parameters chosen per item length."""

    def __init__(
        self, items: list[Row], edit_share: float, params_fn: Callable[[int], LshParams]
    ):
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        texts = pa.array([item.text for item in items], pa.string())
        self._vocabulary = pc.unique(_tokenize(texts)[0])
        self._symbols = random_symbols(
            np.random.default_rng(0), len(self._vocabulary) + 1
        )
        self._items = self._encoded(texts)

        lengths = np.diff(self._items.bounds)
        positions, bigrams = self._items.word_pairs()
        self._pairs, bigram_indices = np.unique(bigrams, return_inverse=True)
        self._lengths_of_pair = np.zeros(len(self._pairs), np.uint64)
        length_masks = _length_bitmask(lengths[self._items.text_of_word[positions]])
        np.bitwise_or.at(self._lengths_of_pair, bigram_indices, length_masks)
        repeats = positions[
            self._items.words[positions] == self._items.words[positions + 1]
        ]
        self._most_doubled = np.bincount(self._items.text_of_word[repeats]).max(
            initial=1
        )
        self._groups = [
            self._hashed(
                np.flatnonzero(lengths == length), length, edit_share, params_fn(length)
            )
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def _encoded(self, texts: pa.Array) -> _EncodedTexts:
        words, text_indices = _tokenize(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        return _EncodedTexts(
            word_ids, text_indices, text_indices.searchsorted(np.arange(len(texts) + 1))
        )

    def _hashed(
        self, items: np.ndarray, length: int, edit_share: float, params: LshParams
    ) -> _LengthGroup:
        words = self._items.windows(self._items.bounds[items], length)
        keys = CgkHasher.draw(length, *params).keys(self._symbols[words]).ravel()
        order = keys.argsort()
        max_edits = int(round(length * edit_share, 9))
        return _LengthGroup(
            length, max_edits, params, keys[order], items[order % len(items)]
        )

    def _collisions(
        self, group: _LengthGroup, encoded: _EncodedTexts, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of colliding item indices and window starts, sorted by item, then start."""
        hasher = CgkHasher.draw(group.length, *group.effort)
        batch_size = max(1, _SYMBOLS_PER_BATCH // max(hasher.coins.shape))
        for batch_starts in np.split(
            starts, range(batch_size, len(starts), batch_size)
        ):
            keys = hasher.keys(
                self._symbols[encoded.windows(batch_starts, group.length)]
            ).T
            window_starts = batch_starts.repeat(keys.shape[1])
            keys = keys.ravel()
            first = group.keys.searchsorted(keys)
            counts = group.keys.searchsorted(keys, "right") - first
            for chunk in slice_by_size(counts, _SYMBOLS_PER_BATCH):
                items = group.items[concat_ranges(first[chunk], counts[chunk])]
                pairs = np.unique(
                    items << 32 | window_starts[chunk].repeat(counts[chunk])
                )
                yield np.divmod(pairs, 2**32)

    def _verified(
        self,
        group: _LengthGroup,
        encoded: _EncodedTexts,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Yield verified matches near colliding windows, searching overlaps as a single region."""
        text_indices = encoded.text_of_word[starts]
        region_ids = np.cumsum(np.diff(starts, prepend=0) > group.length)
        for first, stop in pairwise(
            [*find_run_starts(items, text_indices, region_ids), len(items)]
        ):
            item_idx = items[first]
            text_idx = text_indices[first]
            begin = max(encoded.bounds[text_idx], starts[first] - group.length)
            end = min(encoded.bounds[text_idx + 1], starts[stop - 1] + 2 * group.length)
            pattern = self._items.words[self._items.bounds[item_idx] :][: group.length]
            distance, *span = find_closest_substring(
                pattern.tolist(), encoded.words[begin:end].tolist()
            )
            if distance <= group.max_edits:
                yield text_idx, item_idx, group.length, distance, *(
                    begin - encoded.bounds[text_idx] + span
                )

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return each text-item pair's best match as (text, item, length, distance, start, end)."""
        encoded = self._encoded(texts)
        positions, bigrams = encoded.word_pairs()
        bigram_indices = (
            pc.index_in(bigrams, pa.array(self._pairs)).fill_null(-1).to_numpy()
        )
        positions = positions[bigram_indices >= 0]
        bigram_indices = bigram_indices[bigram_indices >= 0]
        # In a run of one word, a match can use no more bigrams than its item has adjacent repeats.
        usable = _is_near_run_boundary(positions, bigram_indices, self._most_doubled)
        positions = positions[usable]
        length_masks = self._lengths_of_pair[bigram_indices[usable]]

        matches = defaultdict(list)
        for group in self._groups:
            starts = group.possible_starts(
                encoded, positions[length_masks & _length_bitmask(group.length) > 0]
            )
            for collisions in (
                self._collisions(group, encoded, starts) if len(starts) else ()
            ):
                for match in self._verified(group, encoded, *collisions):
                    matches[match[:2]].append(match)
        return np.array(
            [min(pair_matches) for pair_matches in matches.values()], np.int64
        ).reshape(-1, 6)


def assign_blocks(items: DataFrame, block_chars: int) -> DataFrame:
    """Assign each item to a `block` holding at most `block_chars` characters or a single item.

    Items are ordered by length and bucketed by cumulative start offset, with a stride that leaves
    room for the last item in each block. Only length subtotals are shuffled to a single partition.
    """
    shard = pmod(xxhash64("text", "item_id"), lit(_SHARDS_PER_LENGTH))
    sharded = items.withColumns({"chars": F.length("text"), "shard": shard})
    half_block = block_chars // 2
    subtotals = sharded.groupBy("chars", "shard").agg(F.sum("chars").alias("subtotal"))
    offsets = subtotals.selectExpr(
        *("chars", "shard"),
        "sum(subtotal) OVER (ORDER BY chars, shard) - subtotal AS before",
        f"{block_chars} - least(max(chars) OVER (), {half_block}) AS stride",
    )
    row_index_sql = (
        "row_number() OVER (PARTITION BY chars, shard ORDER BY text, item_id) - 1L"
    )
    return (
        sharded.join(offsets, ["chars", "shard"])
        .withColumn("start", expr(f"before + ({row_index_sql}) * chars"))
        .withColumn(
            "block", expr(f"if(chars > {half_block}, start, start - start % stride)")
        )
        .select("block", "item_id", "text")
    )


def _write_indexes(
    items: DataFrame, edit_share: float, params_fn: Callable[[int], LshParams]
) -> list[str]:
    """Build and write one index per `block` on the executors, and return the index URIs."""

    def build_index_chunks(block: pa.Table) -> pa.Table:
        # Item order determines the word symbols, so sort instead of relying on shuffle order.
        rows = [Row(**item) for item in block.to_pylist()]
        rows.sort(key=lambda item: (len(item.text), item.text))
        data = cloudpickle.dumps(BenchmarkIndex(rows, edit_share, params_fn))
        starts = range(0, len(data), _CHUNK_BYTES)
        chunks = [data[start : start + _CHUNK_BYTES] for start in starts]
        return pa.table(
            {"block": [rows[0].block] * len(chunks), "start": starts, "piece": chunks}
        )

    indexes = items.groupBy("block").applyInArrow(
        build_index_chunks, "block long, start long, piece binary"
    )
    store = TableStore(scratch_folder(items.sparkSession, "benchmark-indexes"))
    store.write("indexes", indexes, partition_by=["block"])
    folder = store.location("indexes")
    return [
        (folder / name).uri() for name in folder.names() if name.startswith("block=")
    ]


def _load_index(uri: str) -> BenchmarkIndex:
    file_system, path = resolve_filesystem_and_path(uri)
    chunks = pq.read_table(
        path, filesystem=file_system, partitioning=None, use_threads=False
    )
    return cloudpickle.loads(b"".join(chunks.sort_by("start")["piece"].to_pylist()))


def _search_partition(
    batches: Iterator[pa.RecordBatch], index_uri: str
) -> Iterator[pa.RecordBatch]:
    index = _load_index(index_uri)
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        ):
            docs = batch[chunk]
            text_indices, item_indices, *metrics = index.search(docs["text"]).T
            match_columns = dict(
                zip(_MATCH_COLUMNS, [index.item_ids.take(item_indices), *metrics])
            )
            key_columns = {
                name: docs[name].take(text_indices) for name in ("doc_id", "text_hash")
            }
            yield pa.record_batch(key_columns | match_columns)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Find the best match of each item (`item_id`, `text`) in each document (`doc_id`, `text`).

    A match is a span whose word-level edit distance (insertions, deletions and substitutions) from
    the whole item is at most `edit_share` of the item's word count, ignoring case and punctuation.
    Exact matches are always found, and the most heavily edited ones with probability `recall`.

    The result has `doc_id`, the XXH64 of the text as `text_hash`, `item_id`, `item_words`,
    `distance`, `start_word` and the exclusive `end_word`. Ties go to the earliest match. Null texts
    and texts without words match nothing. Items are deduplicated, documents are not, and null ids
    are passed through. Other columns are ignored.

    Each index holds at most `block_chars` characters of items, or a single longer item.
    Tasks read the indexes from `spark.checkpoint.dir`, which PyArrow must be able to open.
    """
    if not 0 <= edit_share < 1:
        raise ValueError("edit_share must be at least 0 and below 1")
    spark = docs.sparkSession
    text = text_or_empty("text").alias("text")
    limit_arrow_batch_size(spark)
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), text
    )
    items = (
        benchmark.select(col("item_id").cast("long"), text)
        .filter("text != ''")
        .distinct()
    )

    leak_dfs = [spark.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    params_fn = partial(effort_for_recall, edit_share=edit_share, recall=recall)
    blocks = assign_blocks(materialize(items, "benchmark-items"), block_chars)
    for uri in _write_indexes(blocks, edit_share, params_fn):
        leaks = texts.mapInArrow(
            partial(_search_partition, index_uri=uri), _LEAK_SCHEMA
        )
        leak_dfs.append(materialize(leaks, "leaks"))
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_leaked(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns.

    The join key is the id plus the text hash, so clean rows with a null or duplicate id are kept.
    """
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    leaked_keys = leaks.selectExpr("doc_id AS leaked_id", "text_hash AS leaked_hash")
    join_condition = expr("doc_id <=> leaked_id AND text_hash = leaked_hash")
    return keyed_docs.join(leaked_keys, join_condition, "left_anti").select("row.*")
