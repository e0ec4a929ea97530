"""Identity resolution: cluster accounts that the ad platforms would treat as the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, unhex

from clickledger.functions.hashing import normalize_email
from clickledger.operators.components import connected_components
from clickledger.operators.joins import salted_join
from clickledger.operators.keyed import aggregate_by_key
from clickledger.sources.store import materialize
from clickledger.vocabulary import CLICK_ID_NAMES

# Shorter click IDs are placeholders such as "undefined" and must not link accounts.
MIN_CLICK_ID_LENGTH = 20


def _click_tokens_sql(prefix: str) -> str:
    return ", ".join(
        f"CASE WHEN length({prefix}_{click_id_name}) >= {MIN_CLICK_ID_LENGTH}"
        f" THEN '{click_id_name}:' || {prefix}_{click_id_name} END"
        for click_id_name in CLICK_ID_NAMES.values()
    )


def build_identity_tokens(
    profiles: DataFrame, attribution: DataFrame, dotless_domains: Sequence[str]
) -> DataFrame:
    """Return a `token` for each user's email and click IDs: the SHA-256 of the type and value."""
    normalized_email = normalize_email("email", dotless_domains)
    profile_tokens = profiles.withColumn("mailbox", normalized_email).selectExpr(
        "user_id",
        f"explode(array('email:' || mailbox, {_click_tokens_sql('conversion')})) AS token",
    )
    attribution_tokens = attribution.selectExpr(
        "user_id", f"explode(array({_click_tokens_sql('first_touch')})) AS token"
    )
    tokens = profile_tokens.union(attribution_tokens).dropna()
    return tokens.withColumn("token", unhex(sha2("token", 256)))


def identity_clusters(
    profiles: DataFrame, attribution: DataFrame, dotless_domains: Sequence[str]
) -> DataFrame:
    """Cluster users by shared tokens and return each user's cluster ID and cluster size.

    The cluster ID is the minimum user ID in the cluster. Users sharing a token are linked to its
    minimum user ID rather than pairwise, so the edge count stays linear even for a token shared
    by a third of all users. Most tokens belong to a single user and are excluded from the graph.
    Shared tokens are materialized so that Spark has accurate size statistics when choosing a
    join strategy.
    """
    tokens = materialize(
        build_identity_tokens(profiles, attribution, dotless_domains), "tokens"
    )
    shared_tokens = aggregate_by_key(
        tokens, ["token"], "min(user_id) AS first_holder", "max(user_id) AS last_holder"
    ).filter("first_holder != last_holder")
    min_user_per_token = materialize(shared_tokens.drop("last_holder"), "shared-tokens")
    edges = salted_join(tokens, min_user_per_token, ["token"]).filter(
        "user_id != first_holder"
    )
    members = connected_components(edges.select("user_id", "first_holder").distinct())

    members = members.toDF("user_id", "cluster_id")
    cluster_sizes = aggregate_by_key(
        members, ["cluster_id"], "count(*) + 1 AS cluster_size"
    )
    clustered_users = salted_join(members, cluster_sizes, ["cluster_id"]).unionByName(
        cluster_sizes.withColumn("user_id", col("cluster_id"))
    )
    users = (
        profiles.select("user_id")
        .union(attribution.select("user_id"))
        .dropna()
        .distinct()
    )
    return users.join(clustered_users, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(cluster_id, user_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
