"""Connected components, and the travel basins formed by strong links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode, least

from epiloom.functions.frames import skew_join
from epiloom.graph.links import nodes_for_endpoint, symmetrize_links, with_outflow
from epiloom.workspace import LoopState, materialize


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with its ``component``: the minimum reachable node, treating links as undirected.

    Every node points to a parent. In each iteration, a node and its parent are pointed at the minimum
    grandparent in the node's neighbourhood (FastSV: Zhang, Azad and Hu, 2020), so chains of any length
    converge in a logarithmic number of iterations.
    """
    non_loop_links = links.filter(col("source") != col("target")).select(
        "source", "target"
    )
    edges = materialize(symmetrize_links(non_loop_links).distinct())
    state = LoopState()
    state.advance(
        edges.groupBy(col("target").alias("node")).agg(
            F.min(least("source", "target")).alias("parent")
        )
    )
    changed = True
    while changed:
        changed = state.advance(
            _propagate_min_parent(state.rows, edges), changed=bool_or("changed")
        )["changed"]
    labelled = nodes.join(state.rows.select("node", "parent"), "node", "left")
    return labelled.withColumn("component", coalesce("parent", "node")).drop("parent")


def with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add each group's row count as ``size_col``, using a skew join because one group may hold most rows."""
    sizes = members.groupBy(group_col).agg(count("*").alias(size_col))
    return skew_join(members, sizes, group_col).select(*members.columns, size_col)


def filter_strong_links(links: DataFrame) -> DataFrame:
    """Return the links that carry at least a third of their source's outflow."""
    return with_outflow(links).filter(3 * col("weight") >= col("outflow"))


def travel_basins(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each province's ``basin``, labelled with its minimum node, and the basin's size."""
    members = connected_components(nodes, filter_strong_links(links)).toDF(
        "province", "basin"
    )
    return with_group_size(members, "basin", "basin_size")


def _propagate_min_parent(parents: DataFrame, edges: DataFrame) -> DataFrame:
    grandparents = parents.select("node", "parent").join(
        nodes_for_endpoint(parents, "parent", offer="parent"), "parent"
    )
    candidates = (
        edges.join(nodes_for_endpoint(grandparents, "source", offer="offer"), "source")
        .join(nodes_for_endpoint(parents, "target", current="parent"), "target")
        .filter(col("offer") < col("current"))
        .select(explode(array("target", "current")).alias("node"), "offer")
    )
    return (
        grandparents.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("offer").alias("parent"),
            (F.min("offer") < F.min("parent")).alias("changed"),
        )
    )
