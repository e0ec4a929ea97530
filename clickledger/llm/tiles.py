"""Pairwise comparison of the entries in each index cell, with tiling to handle skew.

An entry can belong to several cells, and `at_home` marks its home cells. Each cell compares its
home entries (hosts) with all of its entries (guests). An oversized cell is split into host-by-guest
tiles, so that every host-guest pair appears in exactly one tile of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from clickledger.llm.arrays import find_run_starts
from clickledger.sources.store import materialize

_TILE_IDS_SQL = """
    array_union(
        transform(sequence(0, host_parts - 1), part -> part * guest_parts + guest_part),
        transform(
            if(at_home, sequence(0, guest_parts - 1), array()),
            part -> host_part * guest_parts + part
        )
    )
"""


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    split_counts = entries.groupBy("cell").agg(
        ceil(count_if("at_home") / tile_size).alias("host_parts"),
        ceil(count("*") / tile_size).alias("guest_parts"),
    )
    oversized_cells = materialize(
        split_counts.filter("guest_parts > 1"), "crowded-cells"
    )
    return (
        entries.join(oversized_cells, "cell", "left")
        .withColumns(
            {name: greatest(name, lit(1)) for name in ("host_parts", "guest_parts")}
        )
        .withColumn("host_part", pmod(xxhash64("id"), "host_parts"))
        .withColumn("guest_part", pmod(xxhash64("id"), "guest_parts"))
        .withColumn(
            "tile", expr(f"explode(if(guest_parts = 1, array(0L), {_TILE_IDS_SQL}))")
        )
        .selectExpr(
            *entries.drop("at_home").columns,
            "tile",
            "at_home AND tile div guest_parts = host_part AS is_host",
            "tile % guest_parts = guest_part AS is_guest",
        )
    )


def find_tile_starts(tiles: pa.Table) -> np.ndarray:
    """Return the index of the first row of each tile."""
    return find_run_starts(tiles["cell"].to_numpy(), tiles["tile"].to_numpy())


def _align_batches_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no tile is split across batches."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        if last_tile_start := find_tile_starts(table)[-1]:
            yield table.slice(0, last_tile_start)
        pending_batches = table.slice(last_tile_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def compare_in_tiles(
    entries: DataFrame,
    compare: Callable[[pa.Table], Iterator[pa.Table]],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Apply `compare` to all tiles, each with up to about `tile_size` hosts and guests.

    `entries` has `cell`, `id`, `at_home` and any payload columns. `compare` receives one or more
    complete tiles per call, with `at_home` replaced by `is_host` and `is_guest`.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _align_batches_to_tiles(batches):
            for result in compare(tiles):
                yield from result.to_batches()

    partitioned = _assign_tiles(entries, tile_size).repartition("cell", "tile")
    return partitioned.sortWithinPartitions("cell", "tile").mapInArrow(
        compare_partition, schema
    )
