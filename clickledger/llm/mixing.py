"""Mix sources to target weights by upsampling and downsampling whole documents.

A source's target determines the expected number of copies of each document, which is rarely an
integer. The fractional parts are rounded with a size-weighted pivotal method (Deville and Tillé,
1998): probability is randomly transferred between two documents until one reaches 0 or 1. Each
step preserves both documents' expected values and the pair's total size, so a source's deviation
from its target is bounded by the single fraction left undecided at the end.

Sampling runs as a tree reduction. Each leaf processes a few hundred documents and passes its one
undecided fraction to its parent. The tree and all random draws are derived from the document ids,
so the mix is deterministic.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clickledger.sources.store import materialize

_TOLERANCE = 1e-12
_ROWS_PER_BATCH = 10_000


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize each document's `doc_id`, `source` and `size` in words.

    Null sources and ids are treated as regular key values. Rows with the same id and source count
    as one document: their sizes are summed and they get the same number of copies.
    """
    keys = col("doc_id").cast("long"), col("source").cast("string")
    row_sizes = docs.select(*keys, word_count("text").alias("size"))
    sizes = row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    return materialize(sizes, "document-sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(
        lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return sizes.select("source").distinct().withColumn("weight", weight)


def _join_on_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    lookup_df = source_df.withColumnRenamed("source", "known_source")
    return df.join(lookup_df, expr("source <=> known_source"), "left").drop(
        "known_source"
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Return the `documents` count, `source_size` and `target` for each `source`.

    A budget of `total_share` times the corpus size is allocated in proportion to `weight`. Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed by
    weight. Sources without a positive weight get a target of 0. If a source has several weights,
    the largest is used. Documents are pre-aggregated within each task, so only one row per source
    is sorted.
    """
    totals = sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = _join_on_source(
        totals, weights.groupBy("source").agg(F.max("weight").alias("weight"))
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_copies)

    # Water-filling: sources reach their caps in order of cap / weight. Assuming all preceding
    # sources are capped gives a candidate size per unit weight for the rest. The largest
    # candidate is the actual level.
    fill_order = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(all_sources) * float(total_share)
    size_left = budget - zeroifnull(F.sum(cap).over(preceding))
    weight_left = F.sum(weight).over(all_sources) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    levels = sources.withColumn(
        "level", when(weight > 0, try_divide(size_left, weight_left))
    )
    target = least(cap, weight * zeroifnull(F.max("level").over(all_sources)))
    return levels.select("source", "documents", "source_size", target.alias("target"))


@dataclass(slots=True)
class _SamplingUnit:
    """A document's sampling state, where `fraction` is its probability of one extra copy."""

    doc_id: int | None
    source: str | None
    size: int
    source_size: int
    target: float
    whole: int
    fraction: float
    node: int
    draw: float

    @property
    def is_open(self) -> bool:
        return _TOLERANCE < self.fraction < 1 - _TOLERANCE


def _apply_pivotal_step(pivot: _SamplingUnit, other: _SamplingUnit) -> None:
    """Transfer size-weighted probability until one fraction is 0 or 1, preserving expectations."""
    to_pivot = min(pivot.size * (1 - pivot.fraction), other.size * other.fraction)
    to_other = min(pivot.size * pivot.fraction, other.size * (1 - other.fraction))
    transfer = to_pivot if other.draw * (to_pivot + to_other) < to_other else -to_other
    pivot.fraction += transfer / pivot.size
    other.fraction -= transfer / other.size


def _sample_node(units: Iterable[_SamplingUnit]) -> Iterator[_SamplingUnit]:
    """Apply pivotal sampling to one tree node, yielding its units with at most one undecided."""
    pivot = None
    for unit in units:
        if not unit.size:
            unit.fraction = float(unit.draw < unit.fraction)
        if pivot and pivot.is_open and unit.is_open:
            _apply_pivotal_step(pivot, unit)
        if unit.is_open:
            pivot, unit = unit, pivot
        if unit:
            yield unit
    if pivot:
        yield pivot


def _sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schemas = []

    def iter_units() -> Iterator[_SamplingUnit]:
        for batch in batches:
            schemas[:] = [batch.schema]
            yield from map(_SamplingUnit, *batch.to_pydict().values())

    nodes = groupby(iter_units(), attrgetter("source", "node"))
    for chunk in batched(
        (unit for _, node in nodes for unit in _sample_node(node)), _ROWS_PER_BATCH
    ):
        columns = [
            [getattr(unit, name) for unit in chunk] for name in _SamplingUnit.__slots__
        ]
        yield pa.record_batch(columns, schema=schemas[0])


def _sample_level(units: DataFrame, level: int, seed: int) -> DataFrame:
    def seeded_hash(salt: str) -> Column:
        return xxhash64(lit(f"{salt} {seed} {level}"), "doc_id", "source")

    with_draws = units.withColumn(
        "draw", shiftrightunsigned(seeded_hash("draw"), 11) / 2.0**53
    )
    partitioned = with_draws.select(*_SamplingUnit.__slots__).repartition(
        "source", "node"
    )
    ordered = partitioned.sortWithinPartitions(
        "source", "node", seeded_hash("order"), "doc_id"
    )
    return materialize(
        ordered.mapInArrow(_sample_partition, partitioned.schema), "shares"
    )


def plan_copies(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 128
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to the output of `document_sizes`.

    A document's copy count is `target / source_size`, randomly rounded up or down without bias.
    The exception is each source's last undecided fraction, which is rounded to the nearest integer
    to keep the source within half a document of its target. Empty documents are sampled without
    using any budget, unless the whole source has no words. Empty input produces an empty plan.
    """
    targets = materialize(targets, "targets")
    rate = zeroifnull(try_divide("target", "source_size"))
    num_leaves = ceil(col("documents") / fan_in)
    units = _join_on_source(sizes, targets).withColumns(
        {
            "whole": floor(rate),
            "fraction": rate - floor(rate),
            "node": pmod(xxhash64(lit(seed), "doc_id"), num_leaves),
        }
    )

    is_undecided = (col("fraction") > _TOLERANCE) & (col("fraction") < 1 - _TOLERANCE)
    num_nodes = targets.select(F.max(num_leaves)).first()[0] or 1
    decided = []
    units = _sample_level(units, 0, seed)
    while num_nodes > 1:
        decided.append(units.filter(~is_undecided))
        pending = units.filter(is_undecided).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        units = _sample_level(pending, len(decided), seed)
        num_nodes = math.ceil(num_nodes / fan_in)
    copies = col("whole") + (col("fraction") >= 0.5).cast("long")
    return reduce(DataFrame.unionByName, decided, units).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its planned copy count, preserving the input columns."""
    rows = docs.select("doc_id", "source", struct("*").alias("row"))
    counts = plan.filter("copies > 0").selectExpr(
        "doc_id AS id", "source AS origin", "copies"
    )
    # The plan grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    # the document text.
    matched = rows.join(
        counts.hint("shuffle_hash"), expr("doc_id <=> id AND source <=> origin")
    )
    return matched.selectExpr("row", "explode(sequence(1, copies))").select("row.*")
