"""Modularity-based community detection, used to find functional areas in the undirected travel network.

Communities grow by merging along links, so each is connected. At every level, a community proposes to
merge into the neighbour with the highest modularity gain, provided that neighbour is the larger of the
two. The network is then contracted to one node per community. Many communities can merge into the same
neighbour at once, so the number of levels is roughly logarithmic even around a hub.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from epiloom.functions.frames import skew_join
from epiloom.functions.numbers import sum_or_zero
from epiloom.graph.components import connected_components, filter_strong_links
from epiloom.graph.links import nodes_for_endpoint, symmetrize_links
from epiloom.workspace import LoopState, run_concurrently


def functional_areas(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each province's ``community``, the community's size and the overall modularity.

    A community is labelled with its minimum node. Merging is a heuristic, so the travel basins are
    scored too and the clustering with the higher modularity is returned.
    """

    def cluster_and_score(
        cluster_fn: Callable[[], DataFrame],
    ) -> tuple[float, DataFrame]:
        members = cluster_fn()
        return modularity(members, links), members

    methods = [
        partial(merge_communities, nodes, links),
        partial(connected_components, nodes, filter_strong_links(links)),
    ]
    candidates = run_concurrently(
        nodes.sparkSession, *(partial(cluster_and_score, method) for method in methods)
    )
    score, members = max(candidates, key=lambda candidate: candidate[0])
    communities = members.groupBy("component").agg(
        F.min("node").alias("community"), count("*").alias("community_size")
    )
    return skew_join(members, communities, "component").select(
        col("node").alias("province"),
        "community",
        "community_size",
        lit(score).alias("modularity"),
    )


def merge_communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each node a ``component`` by merging neighbouring communities until no merge improves modularity."""
    network = LoopState()
    proposals = LoopState()
    merges = LoopState()
    members = LoopState()
    total = network.advance(
        _sum_link_weights(symmetrize_links(links)), total=F.sum("weight")
    )["total"]
    labelled = nodes.select("node", col("node").alias("component"))
    while (
        total
        and proposals.advance(_propose_merges(network.rows, total), n_rows=count("*"))[
            "n_rows"
        ]
    ):
        merges.advance(_admissions(proposals.rows, total))
        contracted = _sum_link_weights(
            _apply_merges(
                _apply_merges(network.rows, "source", merges.rows),
                "target",
                merges.rows,
            )
        )
        relabelled = _apply_merges(labelled, "component", merges.rows)
        run_concurrently(
            nodes.sparkSession,
            partial(network.advance, contracted),
            partial(members.advance, relabelled),
        )
        labelled = members.rows
    return labelled


def modularity(members: DataFrame, links: DataFrame) -> float:
    """Return the fraction of weight within components minus the fraction expected at random, or 0 without links."""
    edges = skew_join(
        symmetrize_links(links),
        nodes_for_endpoint(members, "source", own="component"),
        "source",
    )
    edges = skew_join(
        edges, nodes_for_endpoint(members, "target", other="component"), "target"
    )
    internal_weight = sum_or_zero(when(col("own") == col("other"), col("weight")))
    components = edges.groupBy("own").agg(
        F.sum("weight").alias("volume"), internal_weight.alias("inside")
    )
    total = F.sum("volume")
    return (
        components.agg(
            F.sum("inside") / total - F.sum(col("volume") ** 2) / total**2
        ).first()[0]
        or 0.0
    )


def _propose_merges(network: DataFrame, total: float) -> DataFrame:
    """Return each community (``source``) whose best merge is with a larger neighbour (``target``), and its ``gain``."""
    volumes = network.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("volume")
    )
    gain = col("weight") - col("volume") * col("host_volume") / total
    non_loop_links = network.filter(col("source") != col("target"))
    links_with_volume = skew_join(
        non_loop_links, nodes_for_endpoint(volumes, "source", volume="volume"), "source"
    )
    return (
        skew_join(
            links_with_volume,
            nodes_for_endpoint(volumes, "target", host_volume="volume"),
            "target",
        )
        .filter(gain > 0)
        .groupBy("source", "volume")
        .agg(F.max(struct(gain.alias("gain"), "host_volume", "target")).alias("best"))
        .select("source", "volume", "best.*")
        .filter(
            _size_sort_key("host_volume", "target") > _size_sort_key("volume", "source")
        )
    )


def _admissions(applications: DataFrame, total: float) -> DataFrame:
    """Return the merge proposals accepted at this level, mapping a community (``node``) to its target (``joins``).

    A target cannot merge into another community at the same level, so only the last proposal in a chain
    would succeed. About half of the blocked proposals are therefore dropped, letting their sources act
    as targets. Sources that share a target also merge with each other, so each one's gain must exceed
    its half of that modularity penalty. The best proposal per target is exempt, which ensures progress.
    """

    def get_blocked_targets(df: DataFrame) -> DataFrame:
        return df.select(col("source").alias("target"), lit(True).alias("waits"))

    is_active = col("waits").isNull() | (xxhash64("source", "target") > 0)
    active_proposals = (
        skew_join(applications, get_blocked_targets(applications), "target", "left")
        .filter(is_active)
        .drop("waits")
    )
    target_stats = active_proposals.groupBy("target").agg(
        F.sum("volume").alias("guests"), F.max(struct("gain", "source")).alias("best")
    )
    penalty = col("volume") * (col("guests") - col("volume")) / (2 * total)
    return (
        skew_join(
            active_proposals,
            target_stats.join(
                get_blocked_targets(active_proposals), "target", "left_anti"
            ),
            "target",
        )
        .filter((col("gain") > penalty) | (col("source") == col("best.source")))
        .select(col("source").alias("node"), col("target").alias("joins"))
    )


def _size_sort_key(volume: str, name: str) -> Column:
    return struct(col(volume).alias("volume"), col(name).alias("name"))


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = skew_join(
        df, nodes_for_endpoint(merges, column, joins="joins"), column, "left"
    )
    return joined.withColumn(column, coalesce("joins", column)).select(*df.columns)


def _sum_link_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
