"""Detect near-duplicate documents using SimHash and a range join on segment bit counts.

Each fingerprint maps to a 32-dimensional point: the bit counts of its two-bit segments. Flipping a
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Grids over subsets of the axes place every pair
within range in the same or adjacent cells. These candidate pairs are filtered by the lower bound
and then by the exact distance, with no false negatives.

Fingerprints are deduplicated before the join, and tasks emit a spanning forest instead of all
pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    inline,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from clickledger.llm.arrays import concat_ranges, slice_by_size
from clickledger.llm.batches import limit_arrow_batch_size
from clickledger.llm.expressions import nested_literal, text_or_empty
from clickledger.llm.tiles import compare_in_tiles, find_tile_starts
from clickledger.operators.components import to_star_edges, connected_components
from clickledger.operators.joins import salted_join
from clickledger.sources.store import materialize

HASH_SEED = 42
AXES = tuple(range(32))

_LOW_BITS = 0x5555_5555_5555_5555
_SHINGLES_PER_BATCH = 50_000
_PAIRS_PER_BATCH = 500_000
# Shuffling a point to a cell costs about as much as this many comparisons.
_COMPARISONS_PER_ENTRY = 100


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than `shingle_words`
    words forms a single shingle. Null text and text without words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_or_empty(text).cast("binary"))


def segment_counts(fingerprints: Column) -> Column:
    """Map a fingerprint to a point, encoding each segment's bit count in unary: 00, 01 or 11.

    In this encoding, the Manhattan distance between two points is the bit count of their XOR.
    """
    low = fingerprints.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprints, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


class Grid(NamedTuple):
    """A grid pairing points equal on `fixed` axes and at most one step apart on `probed` axes."""

    fixed: tuple[int, ...]
    probed: tuple[int, ...]

    def cost_per_point(self, num_points: int) -> float:
        """Estimate the shuffle and comparison cost per point, assuming random fingerprints."""
        p_same, p_step = 3 / 8, 1 / 2
        p_collision = p_same ** len(self.fixed + self.probed) * (
            1 + len(self.probed) * p_step / p_same
        )
        return (
            1 + len(self.probed)
        ) * _COMPARISONS_PER_ENTRY + p_collision * num_points / 2


def build_covering_grids(
    distance: int, depth: int, axes: tuple[int, ...] = AXES
) -> list[Grid]:
    """Build grids such that any two points within `distance` are candidates in at least one.

    Axes are assigned round-robin to enough bands that such a pair cannot exceed the tolerance of
    every band. Each level of `depth` first fixes one of `distance + 1` bands, producing more grids
    with sparser cells.
    """
    num_bands = distance + 1 if depth else distance // 2 + 1
    bands = [axes[start::num_bands] for start in range(num_bands)]
    if not depth:
        num_probed = (distance + 1) // 2
        return [
            Grid((), band) if n < num_probed else Grid(band, ())
            for n, band in enumerate(bands)
        ]
    return [
        Grid(band + grid.fixed, grid.probed)
        for band in bands
        for grid in build_covering_grids(
            distance, depth - 1, tuple(a for a in axes if a not in band)
        )
    ]


def _select_cheapest_grids(distance: int, num_points: int) -> list[Grid]:
    layouts = (build_covering_grids(distance, depth) for depth in range(4))
    return min(
        layouts,
        key=lambda grids: sum(grid.cost_per_point(num_points) for grid in grids),
    )


def _build_grid_entries(fingerprints: DataFrame, grids: list[Grid]) -> DataFrame:
    """Assign each point to its cell in every grid and to the next cell along each probed axis."""
    probes = [
        {"grid": grid_id, "mask": (mask + 2**63) % 2**64 - 2**63, "step": step}
        for grid_id, grid in enumerate(grids)
        for mask in [sum(3 << 2 * axis for axis in grid.fixed + grid.probed)]
        for step in [0, *(1 << 2 * axis for axis in grid.probed)]
    ]
    exploded = fingerprints.withColumn(
        "point", segment_counts(col("fingerprint"))
    ).select(
        "*",
        inline(nested_literal(probes, "array<struct<grid int, mask long, step long>>")),
    )
    return exploded.filter("point & shiftleft(step, 1) = 0").selectExpr(
        "xxhash64(grid, (point | step | shiftleft(point & step, 1)) & mask) AS cell",
        "step = 0 AS at_home",
        "id",
        "point",
        "fingerprint",
    )


def _find_links_in_tiles(tiles: pa.Table, max_distance: int) -> Iterator[pa.Table]:
    ids, points, fingerprints = (
        tiles[name].to_numpy() for name in ("id", "point", "fingerprint")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tiles[role].to_numpy()) for role in ("is_host", "is_guest")
    )
    tile_bounds = np.append(find_tile_starts(tiles), len(tiles))
    build_bounds = np.searchsorted(build_rows, tile_bounds)
    probe_tiles = np.searchsorted(tile_bounds, probe_rows, "right") - 1
    build_starts = build_bounds[probe_tiles]
    build_counts = np.diff(build_bounds)[probe_tiles]

    forest = pa.table({"node": ids[:0], "parent": ids[:0]})
    for batch in slice_by_size(build_counts, _PAIRS_PER_BATCH):
        left = np.repeat(probe_rows[batch], build_counts[batch])
        right = build_rows[concat_ranges(build_starts[batch], build_counts[batch])]
        # Filter by the Manhattan lower bound first, then by the exact Hamming distance.
        for bits in (points.view(np.uint64), fingerprints.view(np.uint64)):
            in_range = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            left, right = left[in_range], right[in_range]
        links = pa.table({"node": ids[left], "parent": ids[right]})
        forest = to_star_edges(pa.concat_tables([forest, links]))
    yield forest


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    depth: int | None = None,
    tile_size: int = 2048,
) -> DataFrame:
    """Return (`node`, `parent`) edges with the same connected components as all matching pairs.

    `fingerprints` must have unique `id` and unique `fingerprint` values. `depth` and `tile_size`
    only affect performance. By default, the cheapest depth for the row count is used.
    """
    if depth is None:
        grids = _select_cheapest_grids(max_distance, fingerprints.count())
    else:
        grids = build_covering_grids(max_distance, depth)
    find_links = partial(_find_links_in_tiles, max_distance=max_distance)
    entries = _build_grid_entries(fingerprints, grids)
    return compare_in_tiles(entries, find_links, "node long, parent long", tile_size)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, text `fingerprint` and `component_id` for each row of `docs`.

    Documents are linked when their fingerprints differ by at most `max_distance` bits, and
    `component_id` is the minimum id in the connected component. Null and empty texts share
    fingerprint 0 and are linked normally. Duplicate rows are preserved. Rows with a null id have
    no links and a null component. Other columns are ignored, and empty input produces an empty
    result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = docs.select(
        col("doc_id").cast("long"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    deduped = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"))
        .filter("id IS NOT NULL")
    )
    deduped = materialize(deduped, "distinct-fingerprints")
    roots = connected_components(find_fingerprint_links(deduped, max_distance)).toDF(
        "id", "root"
    )
    clusters = deduped.join(roots, "id", "left")
    return salted_join(fingerprints, clusters, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(doc_id, coalesce(root, id), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated by keeping the one whose other columns sort
    first as JSON. Rows with a null id are otherwise all retained.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    is_duplicate = bool_and(col("doc_id") != col("component_id")).alias("is_copy")
    duplicate_ids = (
        clusters.groupBy("doc_id").agg(is_duplicate).filter("is_copy").select("doc_id")
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    retained = rows.join(materialize(duplicate_ids, "copies"), "doc_id", "left_anti")
    tiebreaker = to_json(col("row").dropFields("text"))
    window = Window.partitionBy("doc_id", "text_hash").orderBy(tiebreaker)
    return (
        retained.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .select("row.*")
    )
