"""Split items into batches and build a request for each batch.

All items in a batch have the same platform and kind.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, posexplode, row_number

from clickledger.operators.payloads import ITEM_COLUMNS
from clickledger.vocabulary import (
    BATCH_LIMITS,
    CONVERSION,
    GOOGLE,
    KINDS,
    MICROSOFT,
    PLATFORMS,
    RETRACTION,
)

# The field that holds the list of items in a request body, by platform and kind.
LIST_FIELDS = {
    (GOOGLE, CONVERSION): "conversions",
    (GOOGLE, RETRACTION): "conversion_adjustments",
    (MICROSOFT, CONVERSION): "data",
    (MICROSOFT, RETRACTION): "data",
}

# Only a shard's last batch can be partial, so sharding adds at most one batch per this many.
BATCHES_PER_SHARD = 8


def _platform_kind_predicate(platform: str, kind: str) -> str:
    return f"platform = '{platform}' AND kind = '{kind}'"


def case_by_platform_kind(values: Mapping[tuple[str, str], object]) -> str:
    """Build a SQL CASE that selects the expression for each row's platform and kind."""
    cases = " ".join(
        f"WHEN {_platform_kind_predicate(*key)} THEN {value}"
        for key, value in values.items()
    )
    return f"CASE {cases} END"


def count_by_platform_kind(condition: str = "true") -> list[Column]:
    """Return aggregate columns that count items per platform and kind, for `assign_batches`."""
    return [
        expr(
            f"count_if({_platform_kind_predicate(platform, kind)} AND {condition}) AS {platform}_{kind}"
        )
        for platform in PLATFORMS
        for kind in KINDS
    ]


def assign_batches(
    items: DataFrame,
    counts: Mapping[str, int],
    limits: Mapping[str, int] = BATCH_LIMITS,
) -> DataFrame:
    """Assign each item a `shard`, a `batch_id` and its position `idx` within the batch.

    Numbering all of a platform's items in one window would run in a single task. Instead, items
    are hashed into shards of about `BATCHES_PER_SHARD` batches and numbered within each shard.
    Shard size is therefore independent of data volume, and shards are distributed evenly across
    partitions. `counts` holds the results of `count_by_platform_kind`. The assignment is
    deterministic regardless of input order or partitioning.
    """
    shard_exprs, total_shards = {}, 0
    for platform, kind in LIST_FIELDS:
        shard_size = limits[platform] * BATCHES_PER_SHARD
        num_shards = max(1, math.ceil(counts[f"{platform}_{kind}"] / shard_size))
        shard_exprs[platform, kind] = (
            f"{total_shards} + pmod(hash(event_id), {num_shards})"
        )
        total_shards += num_shards
    limit = case_by_platform_kind(
        {(platform, kind): limits[platform] for platform, kind in LIST_FIELDS}
    )
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_window = Window.partitionBy("shard", "platform", "kind").orderBy(
        "conversion_time", "event_id", "event_type"
    )
    return (
        items.selectExpr("*", f"{case_by_platform_kind(shard_exprs)} AS shard")
        .repartitionById(min(num_partitions, total_shards), "shard")
        .withColumn("position", row_number().over(shard_window) - 1)
        .selectExpr(
            "* EXCEPT (position)",
            f"concat_ws('-', platform, kind, shard, position div {limit}) AS batch_id",
            f"position % {limit} AS idx",
        )
    )


def _build_body_prefix(platform: str, kind: str, google_customer_id: str) -> str:
    """Build the request body up to its first item. Both flags let a batch partially succeed."""
    if platform == GOOGLE:
        settings = {"customer_id": google_customer_id, "partial_failure": True}
    else:
        settings = {"continueOnValidationError": True}
    empty_body = json.dumps(
        {**settings, LIST_FIELDS[platform, kind]: []}, separators=(",", ":")
    )
    return empty_body.removesuffix("]}")


def build_requests(batched_items: DataFrame, google_customer_id: str) -> DataFrame:
    """Return one row per batch, with its JSON `body` and its events in request order in `items`.

    Group size is bounded by the batch limits. No group spans shards, so no shuffle is needed.
    """
    prefixes = {
        key: repr(_build_body_prefix(*key, google_customer_id)) for key in LIST_FIELDS
    }
    entry = f"struct(idx, payload, struct({', '.join(ITEM_COLUMNS)}) AS item)"
    batches = batched_items.groupBy("shard", "platform", "kind", "batch_id").agg(
        expr(f"sort_array(collect_list({entry})) AS entries")
    )
    return batches.selectExpr(
        "batch_id",
        "kind",
        f"concat({case_by_platform_kind(prefixes)}, array_join(entries.payload, ','), ']}}') AS body",
        "entries.item AS items",
        "platform",
        "shard",
    )


def explode_request_items(requests: DataFrame) -> DataFrame:
    """Explode stored requests into one row per item, with `idx` and the other request columns."""
    exploded = requests.select("*", posexplode("items").alias("idx", "item"))
    return exploded.drop("body", "items", "platform").select("*", "item.*").drop("item")
