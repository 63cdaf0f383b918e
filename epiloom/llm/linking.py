"""Cluster similar nodes into connected components without enumerating all pairs in each bucket.

Two nodes are linked if they share a bucket and pass an exact comparison. Each bucket member is first
compared with the bucket's leader, which resolves a bucket of duplicates in linear time. After that, only
cross-group pairs can change the result, and each such pair includes an outsider: a node outside the
bucket's largest group. Outsiders are compared with the bucket's members in tiles of bounded size. The
resulting groups are identical to those from an all-pairs comparison within each bucket.
"""

from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epiloom.functions.frames import skew_join
from epiloom.graph.components import connected_components
from epiloom.llm.frames import store

_SAMPLING_INTERVAL = 256
_HOT_SAMPLE_COUNT = 16
_MAX_SALTED_BUCKETS = 100_000
_MAX_PEERS = 32


class NodeComparer(Protocol):
    """Interface for exact node comparison. Both methods return links as ``source`` and ``target`` columns."""

    def link_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose ``source`` and ``target`` nodes are similar."""

    def link_tiles(self, outsiders: DataFrame, members: DataFrame) -> DataFrame:
        """Return enough links between ``group`` IDs to connect every similar outsider-member pair in a ``tile``."""


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop the (``bucket``, ``node``) rows of single-member buckets in one shuffle.

    Small buckets list their nodes in ``peers`` and are rekeyed by the hash of that list, so buckets with the same
    nodes produce duplicate rows. Hot buckets are detected by sampling; their rows are salted and always kept.
    """
    sample_counts = (
        members.filter(pmod(xxhash64("node"), lit(_SAMPLING_INTERVAL)) == 0)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = sample_counts.filter(col("count") >= _HOT_SAMPLE_COUNT).orderBy(
        desc("count"), "bucket"
    )
    is_hot = col("count").isNotNull()
    salted = members.join(
        broadcast(hot_buckets.limit(_MAX_SALTED_BUCKETS)), "bucket", "left"
    ).select(
        when(is_hot, xxhash64("bucket", "node")).otherwise(col("bucket")).alias("key"),
        when(is_hot, col("bucket")).alias("hot_bucket"),
        "node",
    )
    key_window = Window.partitionBy("key")
    non_singletons = salted.withColumn("size", count("*").over(key_window)).filter(
        "size > 1 OR hot_bucket IS NOT NULL"
    )
    is_small = col("hot_bucket").isNull() & (col("size") <= _MAX_PEERS)
    peers = when(
        is_small, sort_array(collect_list(when(is_small, col("node"))).over(key_window))
    )
    bucket = when(is_small, xxhash64("peers")).otherwise(coalesce("hot_bucket", "key"))
    return non_singletons.withColumn("peers", peers).select(
        bucket.alias("bucket"), "node", "peers"
    )


def cluster_similar_nodes(
    members: DataFrame, comparer: NodeComparer, tile_weight: int
) -> DataFrame:
    """Return each ``node`` in ``members`` with its ``group``, the smallest node ID in its connected component.

    ``members`` must be materialized and have one row per ``bucket`` and ``node``, with the node's ``weight``.
    ``tile_weight`` is the approximate maximum weight of each side of a tile. Any extra columns are passed
    through to ``comparer.link_tiles``.
    """
    leader_links = comparer.link_pairs(_pairs_with_leaders(members))
    groups = store(_assign_groups(members.select("node").distinct(), leader_links))
    unresolved = store(
        _find_unresolved_buckets(members.join(groups, "node"), tile_weight)
    )
    if unresolved.isEmpty():
        return groups
    outsiders = _replicate_to_tiles(
        unresolved.filter("is_outsider"), own="row", other="column"
    )
    tile_links = comparer.link_tiles(
        outsiders, _replicate_to_tiles(unresolved, own="column", other="row")
    )
    merged = _assign_groups(groups.toDF("member", "node"), tile_links)
    return merged.select(col("member").alias("node"), "group")


def with_endpoint_values(
    pairs: DataFrame, node_values: DataFrame, col_name: str
) -> DataFrame:
    """Add ``source_<col_name>`` and ``target_<col_name>`` by joining ``node_values``, which is keyed by ``node``."""
    for endpoint in ("source", "target"):
        pairs = skew_join(
            pairs,
            node_values.select(
                col("node").alias(endpoint),
                col(col_name).alias(f"{endpoint}_{col_name}"),
            ),
            endpoint,
        )
    return pairs


def _assign_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(nodes, links).withColumnRenamed("component", "group")


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    leaders = members.groupBy("bucket").agg(F.min("node").alias("source"))
    pairs = skew_join(
        members.select("bucket", col("node").alias("target")), leaders, "bucket"
    )
    return (
        pairs.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )


def _find_unresolved_buckets(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return the members of buckets that still have cross-group pairs to compare."""
    group_stats = members.groupBy("bucket", "group").agg(
        count("*").alias("size"), F.sum("weight").alias("weight")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        count("*").alias("n_groups"),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.max(struct("weight", "group")).alias("largest"),
    )
    grids = bucket_stats.filter((col("n_groups") > 1) & (col("size") > 2)).select(
        "bucket",
        col("largest.group").alias("largest"),
        ceil((col("weight") - col("largest.weight")) / tile_weight).alias("n_rows"),
        ceil(col("weight") / tile_weight).alias("n_columns"),
    )
    with_grids = skew_join(members, grids, "bucket")
    return with_grids.withColumn("is_outsider", col("group") != col("largest")).drop(
        "largest"
    )


def _replicate_to_tiles(members: DataFrame, own: str, other: str) -> DataFrame:
    """Hash each node to an index on the ``own`` axis of its bucket's grid and replicate it along the ``other`` axis."""
    own_index = pmod(xxhash64("node"), col(f"n_{own}s"))
    other_index = explode(sequence(lit(0), col(f"n_{other}s") - 1))
    replicated = members.select("*", own_index.alias(own), other_index.alias(other))
    tile = xxhash64("bucket", "row", "column")
    return replicated.withColumn("tile", tile).drop(
        "row", "column", "n_rows", "n_columns", "weight"
    )
