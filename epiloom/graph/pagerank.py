"""Weighted PageRank.

Up to a constant factor, the ranks solve ``rank = 1 + damping * inflow(rank)``, which needs no global
correction for dangling nodes. Plain iteration takes over a hundred passes on a network with mostly
local links, such as a road network. After each cycle of passes, the iterates are therefore combined to
minimize the residual (reduced-rank extrapolation). This needs only their inner products and saves
about two thirds of the shuffles.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit, posexplode

from epiloom.functions.frames import skew_join
from epiloom.graph.links import with_outflow
from epiloom.workspace import LoopState, materialize

_PASSES_PER_CYCLE = 12
_ITERATE_PAIRS = list(combinations_with_replacement(range(_PASSES_PER_CYCLE), 2))


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each node's ``score``, iterating until the maximum relative residual is within ``tolerance``."""
    share = damping * col("weight") / col("outflow")
    link_shares = with_outflow(links).select("source", "target", share.alias("share"))
    # Give every node a self-loop with a null share to carry its earlier iterates through each aggregation.
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    transitions = materialize(
        link_shares.unionByName(self_loops, allowMissingColumns=True)
    )

    iterates = LoopState()
    ranks = nodes.select("node", lit(1.0).alias("rank_0"))
    error = np.inf
    while error > tolerance:
        iterates.advance(_run_iteration_cycle(ranks, transitions))
        ranks, error = _extrapolate(iterates.rows)
    return ranks.select(
        "node", (col("rank_0") / ranks.agg(F.sum("rank_0")).scalar()).alias("score")
    )


def centrality(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each province's in-degree, out-degree and PageRank."""
    endpoints = links.select(
        posexplode(array("target", "source")).alias("outgoing", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum(1 - col("outgoing")).alias("n_in"), F.sum("outgoing").alias("n_out")
    )
    scored = (
        pagerank(nodes, links)
        .join(degrees, "node", "left")
        .fillna(0, ["n_in", "n_out"])
    )
    return scored.select(col("node").alias("province"), "n_in", "n_out", "score")


def _run_iteration_cycle(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one cycle of passes starting from ``rank_0`` and return one column per iterate."""
    for i in range(_PASSES_PER_CYCLE):
        previous_ranks = [
            expr(f"sum(if(share IS NULL, rank_{j}, 0)) AS rank_{j}")
            for j in range(i + 1)
        ]
        next_rank = expr(f"1 + coalesce(sum(share * rank_{i}), 0) AS rank_{i + 1}")
        messages = skew_join(
            transitions, ranks.withColumnRenamed("node", "source"), "source"
        )
        ranks = messages.groupBy(col("target").alias("node")).agg(
            *previous_ranks, next_rank
        )
    return ranks


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Extrapolate the next ``rank_0`` from a cycle's iterates and return it with its maximum relative residual."""
    latest_col = f"rank_{_PASSES_PER_CYCLE}"
    residuals = [f"(rank_{i + 1} - rank_{i})" for i in range(_PASSES_PER_CYCLE)]
    inner_products = array(
        *(
            expr(f"sum({residuals[i]} * {residuals[j]} / {latest_col})")
            for i, j in _ITERATE_PAIRS
        )
    )
    weights = _least_residual_weights(iterates.agg(inner_products).first()[0])
    extrapolated = sum(
        weight * col(f"rank_{i + 1}") for i, weight in enumerate(weights)
    )
    residual = sum(weight * expr(residuals[i]) for i, weight in enumerate(weights))
    error = iterates.agg(F.max(F.abs(residual) / col(latest_col))).first()[0]
    return (
        iterates.select("node", greatest(extrapolated, lit(1.0)).alias("rank_0")),
        error or 0.0,
    )


def _least_residual_weights(inner_products: list[float | None]) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of residuals."""
    gram = np.zeros((_PASSES_PER_CYCLE, _PASSES_PER_CYCLE))
    for (i, j), product in zip(_ITERATE_PAIRS, inner_products):
        gram[i, j] = gram[j, i] = product or 0
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return [0.0] * (_PASSES_PER_CYCLE - 1) + [1.0]
    cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(_PASSES_PER_CYCLE)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
