"""Compute the connected components of a graph with string or numeric node IDs.

Each iteration shrinks the graph in three ways. Every task contracts its partition's edges into
stars. Leaf nodes are then deferred until their neighbour's component is known. The remaining
edges go through the large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which keep the iteration count low even for long chains. All steps
are aggregations and joins, so a high-degree node's neighbours are never collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickledger.operators.joins import salted_join
from clickledger.operators.keyed import aggregate_by_key
from clickledger.shipping import register_pickle_by_value
from clickledger.sources.store import materialize

# Approximate number of edges a task contracts at a time, which bounds its memory usage.
CHUNK_EDGES = 2_000_000


def to_star_edges(edges: pa.Table) -> pa.Table:
    """Contract each component into a star whose edges point to the component's minimum node."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    node_ids = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    root = np.arange(len(node_ids))
    while not np.array_equal(left_root := root[left], right_root := root[right]):
        np.minimum.at(
            root, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    leaves = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.table(
        {"node": node_ids.take(leaves), "parent": node_ids.take(root[leaves])}
    )


def _contract_edges_per_partition(edges: DataFrame, chunk_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_size:
                yield from to_star_edges(pa.Table.from_batches(chunk)).to_batches()
                chunk, num_edges = [], 0
        if num_edges:
            yield from to_star_edges(pa.Table.from_batches(chunk)).to_batches()

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _remap_parents(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each parent that appears as a `node` in `mapping` with its unique mapped `parent`."""
    joined = salted_join(edges, mapping.toDF("parent", "target"), ["parent"], "left")
    return joined.selectExpr("node", "coalesce(target, parent) AS parent")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return _remap_parents(
        edges, aggregate_by_key(edges, ["node"], "min(parent) AS parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = aggregate_by_key(edges, ["node"], "min(parent) AS least")
    neighbours = salted_join(edges, min_parents, ["node"]).filter("parent != least")
    return (
        min_parents.union(neighbours.select("parent", "least"))
        .toDF("node", "parent")
        .distinct()
    )


def _find_junction_nodes(stars: DataFrame) -> DataFrame:
    """Return the nodes that connect stars: those with a parent and at least one other edge."""
    endpoints = stars.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes = aggregate_by_key(
        endpoints, ["node"], "count(*) > 1 AND bool_or(is_child) AS is_junction"
    )
    return nodes.filter("is_junction")


def _compute_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    stars = materialize(_contract_edges_per_partition(edges, chunk_size), "stars")
    junctions = materialize(_find_junction_nodes(stars), "junctions")
    if junctions.isEmpty():
        return stars
    # A node has at most one parent per chunk, so these two joins have no hot key.
    core = materialize(stars.join(junctions, "node", "left_semi"), "core")
    leaves = stars.join(junctions, "node", "left_anti")
    core_components = _compute_components(
        _small_star(materialize(_large_star(core), "core")), chunk_size
    )
    return materialize(
        core_components.union(_remap_parents(leaves, core_components)), "components"
    )


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return each `node` with its component's minimum node as `parent`, omitting those roots.

    `edges` has two columns of the same type and is treated as undirected. Every step is
    materialized in the shared scratch folder. This truncates the query plan, and losing an
    executor only requires recomputing the current step.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    oriented_edges = non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    return _compute_components(oriented_edges, chunk_size)


register_pickle_by_value(__name__)
