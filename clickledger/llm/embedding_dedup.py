"""Near-duplicate detection by cosine similarity, using a product-quantised (IVF-PQ) index.

Each distinct vector is assigned to one inverted list, and its PQ code probes the nearby lists.
Lookup tables give the distances between the codes and the vectors in each list. Each code stores
its own quantisation error, so candidate filtering loses no links. Only candidates are then shuffled
as full vectors and verified by exact cosine similarity. A link is missed only if neither vector
probes the other's list. That cannot happen to a vector that is as close to its centroid as to a
linked vector, as in a large cluster of near-duplicates: it probes every list that could hold one
of its links.

Tasks emit link counts and a spanning forest, never all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exists,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from clickledger.llm.quantiser import (
    SUBSPACE_WIDTH,
    Quantiser,
    cosine_to_distance,
    normalize_vectors,
)
from clickledger.llm.sampling import hash_sample
from clickledger.llm.tiles import compare_in_tiles, find_tile_starts
from clickledger.operators.components import to_star_edges, connected_components
from clickledger.operators.joins import salted_join
from clickledger.sources.store import materialize

_LINK_SUMMARY_SCHEMA = "id long, links long, parent long"
_VECTORS_PER_BATCH = 1024
_ELEMENTS_PER_BATCH = 1_000_000


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null unless it is finite and nonzero."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    key = struct(*(xxhash64(lit(half), vector).alias(half) for half in ("high", "low")))
    return when(is_finite & exists(vector, lambda x: x != 0), key)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_scaled_vectors(rows: pa.Table) -> np.ndarray:
    """Return equal-length vectors as doubles, scaled by powers of two so squares don't overflow."""
    vectors = _to_matrix(rows["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_dimension(rows: pa.Table) -> Iterator[pa.Table]:
    dims = pc.list_value_length(rows["embedding"])
    return (rows.filter(pc.equal(dims, dim)) for dim in pc.unique(dims))


def _fit_quantiser(
    sample: pa.Table, total: int, threshold: float, recall: float
) -> Quantiser:
    median_dim = np.median(pc.list_value_length(sample["embedding"]).to_numpy())
    width = SUBSPACE_WIDTH * math.ceil(median_dim / SUBSPACE_WIDTH)
    unit_vectors = np.concatenate(
        [
            normalize_vectors(_to_scaled_vectors(rows), width)
            for rows in _group_by_dimension(sample)
        ]
    )
    return Quantiser.fit(
        np.random.default_rng(0).permutation(unit_vectors), total, threshold, recall
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim_group in _group_by_dimension(pa.Table.from_batches([batch])):
            for rows in dim_group.to_batches(_VECTORS_PER_BATCH):
                unit_vectors = normalize_vectors(
                    _to_scaled_vectors(rows), quantiser.width
                )
                probe_lists = quantiser.lists_to_visit(radius, unit_vectors)
                assigned_lists = np.array([list_ids[0] for list_ids in probe_lists])
                rows = rows.append_column("lists", pa.array(probe_lists))
                yield rows.append_column(
                    "code", pa.array(quantiser.encode(unit_vectors, assigned_lists))
                )


def _split_build_and_probe(tiles: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    for start, stop in pairwise([*find_tile_starts(tiles), len(tiles)]):
        tile = tiles.slice(start, stop - start)
        build = tile.filter(tile["is_host"])
        probe = tile.filter(tile["is_guest"])
        if len(build) and len(probe):
            yield build, probe


def _probe_mask(rows: pa.Table, list_ids: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which of the distinct `list_ids` each row probes."""
    row_idx = np.arange(len(rows)).repeat(
        pc.list_value_length(rows["lists"]).to_numpy()
    )
    list_idx = (
        pc.index_in(pc.list_flatten(rows["lists"]), pa.array(list_ids))
        .fill_null(-1)
        .to_numpy()
    )
    mask = np.zeros((len(rows), len(list_ids)), bool)
    mask[row_idx[list_idx >= 0], list_idx[list_idx >= 0]] = True
    return mask


class _IvfSearch(NamedTuple):
    """Two-pass search over inverted-list tiles: candidate generation, then exact verification."""

    quantiser: Quantiser
    threshold: float

    def _shortlist(
        self, build: pa.Table, probe: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs. A pair that occurs in two lists is kept in only one."""
        unit_vectors = normalize_vectors(
            _to_scaled_vectors(build), self.quantiser.width
        )
        radius = cosine_to_distance(self.threshold)
        codes = probe["code"].to_pylist()
        probe_idx, build_idx = np.nonzero(
            self.quantiser.may_be_within(radius, codes, unit_vectors)
        )
        assigned_lists, list_idx = np.unique(
            probe["home"].to_numpy(), return_inverse=True
        )
        is_mutual = _probe_mask(build, assigned_lists)[build_idx, list_idx[probe_idx]]
        keep = ~is_mutual | (
            build["id"].to_numpy()[build_idx] < probe["id"].to_numpy()[probe_idx]
        )
        return build_idx[keep], probe_idx[keep]

    def shortlisted(self, tiles: pa.Table) -> Iterator[pa.Table]:
        """Yield the `id` and `list` of every entry that belongs to a candidate pair."""
        entries = [
            side.select(["id", "list"]).take(np.unique(row_idx))
            for sides in _split_build_and_probe(tiles)
            for side, row_idx in zip(sides, self._shortlist(*sides))
        ]
        if entries:
            yield pa.concat_tables(entries).combine_chunks()

    def _links(self, build: pa.Table, probe: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        build_idx, probe_idx = self._shortlist(build, probe)
        build_vecs = _to_scaled_vectors(build)
        probe_vecs = _to_scaled_vectors(probe)
        dot_products = np.zeros(len(build_idx))
        batch_size = max(1, _ELEMENTS_PER_BATCH // build_vecs.shape[1])
        for chunk in (
            slice(start, start + batch_size)
            for start in range(0, len(build_idx), batch_size)
        ):
            dot_products[chunk] = np.einsum(
                "ij,ij->i", build_vecs[build_idx[chunk]], probe_vecs[probe_idx[chunk]]
            )
        norm_products = (
            np.linalg.norm(build_vecs, axis=1)[build_idx]
            * np.linalg.norm(probe_vecs, axis=1)[probe_idx]
        )
        is_linked = dot_products / norm_products >= self.threshold
        return build_idx[is_linked], probe_idx[is_linked]

    def findings(self, tiles: pa.Table) -> Iterator[pa.Table]:
        """Yield partial `links` counts per `id`, and spanning-forest edges to a `parent`."""
        rows = []
        for build, probe in _split_build_and_probe(tiles):
            build_idx, probe_idx = self._links(build, probe)
            for (side, side_idx), (other, other_idx) in permutations(
                [(build, build_idx), (probe, probe_idx)]
            ):
                link_counts = np.bincount(
                    side_idx, other["copies"].to_numpy()[other_idx], len(side)
                )
                ids = side["id"].to_numpy()[link_counts > 0]
                rows.append(
                    np.stack([ids, link_counts[link_counts > 0].astype(np.int64), ids])
                )
            edges = {
                "node": build["id"].to_numpy()[build_idx],
                "parent": probe["id"].to_numpy()[probe_idx],
            }
            nodes, parents = (
                column.to_numpy() for column in to_star_edges(pa.table(edges)).columns
            )
            rows.append(np.stack([nodes, np.zeros_like(nodes), parents]))
        if rows:
            yield pa.table(list(np.hstack(rows)), names=["id", "links", "parent"])


def _build_list_entries(
    index: DataFrame, lists_col: str, with_vectors: bool
) -> DataFrame:
    """Explode the index on `lists_col`. A vector's assigned list always gets the full embedding."""
    return index.selectExpr(
        "*", f"explode({lists_col}) AS list", "lists[0] AS home"
    ).selectExpr(
        "shiftleft(bigint(size(embedding)), 32) + list AS cell",
        "list = home AS at_home",
        *("id", "copies", "list", "home", "code"),
        "if(list = home, lists, NULL) AS lists",
        f"if(list = home OR {with_vectors}, embedding, NULL) AS embedding",
    )


def _find_vector_links(
    distinct: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    tile_size: int,
) -> DataFrame:
    total = distinct.count()
    if not total:
        return distinct.sparkSession.createDataFrame([], _LINK_SUMMARY_SCHEMA)
    sample = hash_sample(distinct, col("key.low"), sample_size, total).select(
        "embedding"
    )
    quantiser = _fit_quantiser(sample.toArrow(), total, threshold, recall)

    vectors = distinct.select("id", "copies", "embedding")
    schema = f"{vectors.schema.toDDL()}, lists array<int>, code binary"
    encode = partial(
        _encode_partition, quantiser=quantiser, radius=cosine_to_distance(threshold)
    )
    index = materialize(vectors.mapInArrow(encode, schema), "index")

    search = _IvfSearch(quantiser, threshold)
    code_entries = _build_list_entries(index, "lists", with_vectors=False)
    candidates = compare_in_tiles(
        code_entries, search.shortlisted, "id long, list int", tile_size
    )
    candidate_lists = candidates.groupBy("id").agg(collect_set("list").alias("wanted"))
    vector_entries = _build_list_entries(
        index.join(materialize(candidate_lists, "wanted"), "id"),
        "wanted",
        with_vectors=True,
    )
    return materialize(
        compare_in_tiles(
            vector_entries, search.findings, _LINK_SUMMARY_SCHEMA, tile_size
        ),
        "links",
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 32_768,
    tile_size: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row (`vec_id`, `embedding`).

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    Identical vectors are always linked. Recall is about `recall` for pairs at the threshold, and
    higher for closer pairs. Near-duplicate clusters large enough to fill their own inverted lists
    are searched exhaustively. `component_id` is the minimum id in the connected component.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows count as identical vectors.
    A row with a null id has no links and a null component. Other columns are ignored, and empty
    input gives an empty result.

    The index is trained on at most `sample_size` vectors, then populated with all of them. It has
    at most one list per ten sampled vectors, so increase `sample_size` above a few million vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    key = when(col("vec_id").isNotNull(), _hash_vector(col("embedding")))
    keyed = vectors.select(col("vec_id").cast("long"), "embedding", key.alias("key"))
    distinct = keyed.filter("key IS NOT NULL").groupBy("key", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    distinct = materialize(distinct, "distinct-vectors")

    link_summary = _find_vector_links(
        distinct, threshold, recall, sample_size, tile_size
    )
    link_counts = link_summary.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(link_summary.select("id", "parent")).toDF(
        "id", "root"
    )
    results_by_key = (
        distinct.drop("embedding")
        .join(link_counts, "id", "left")
        .join(components, "id", "left")
    )
    return salted_join(
        keyed.drop("embedding"), results_by_key, ["key"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, id, vec_id) AS component_id",
    )
