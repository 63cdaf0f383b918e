"""Centres and catchments in the forest formed by each province's largest outgoing link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from epiloom.graph.links import nodes_for_endpoint
from epiloom.workspace import LoopState


def find_dominant_parents(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's ``parent``: its top destination if that has a higher inflow than the node, otherwise null."""
    inflows = links.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("pull")
    )
    top_destination = F.min(struct(-col("weight"), "target"))["target"]
    parents = (
        links.groupBy(col("source").alias("node"))
        .agg(top_destination.alias("parent"))
        .join(nodes_for_endpoint(inflows, "parent", parent_pull="pull"), "parent")
        .join(inflows, "node", "left")
        .filter(col("parent_pull") > coalesce("pull", lit(0)))
    )
    return nodes.join(parents.select("node", "parent"), "node", "left")


def compute_forest_metrics(parents: DataFrame) -> DataFrame:
    """Compute each node's root (``centre``), ``depth`` and subtree size (``catchment_size``) by pointer jumping.

    After k iterations, a node points to its ancestor 2^k levels up, or its root, and its size includes the
    descendants fewer than 2^k levels down. The state has one row per node regardless of the forest's depth.
    """
    has_parent = col("parent").isNotNull()
    forest = parents.withColumns(
        {
            "centre": coalesce("parent", "node"),
            "depth": has_parent.cast("long"),
            "catchment_size": lit(1).cast("long"),
        }
    )
    state, stride = LoopState(), 1
    while state.advance(forest, n_open=count_if(col("depth") == stride))["n_open"]:
        forest = _pointer_jump(state.rows, stride)
        stride *= 2
    return state.rows


def _pointer_jump(forest: DataFrame, stride: int) -> DataFrame:
    descendant_counts = (
        forest.filter(col("depth") == stride)
        .groupBy(col("centre").alias("node"))
        .agg(F.sum("catchment_size").alias("further_down"))
    )
    ancestors = nodes_for_endpoint(
        forest, "centre", next_centre="centre", further_up="depth"
    )
    return (
        forest.join(ancestors, "centre")
        .join(descendant_counts, "node", "left")
        .select(
            "node",
            "parent",
            col("next_centre").alias("centre"),
            (col("depth") + col("further_up")).alias("depth"),
            (col("catchment_size") + coalesce("further_down", lit(0))).alias(
                "catchment_size"
            ),
        )
    )
