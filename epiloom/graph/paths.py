"""Shortest paths through the travel network, by effective distance and by earliest arrival time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    flatten,
    least,
    lit,
    log,
    min_by,
)

from epiloom.functions.frames import skew_join
from epiloom.graph.links import (
    nodes_for_endpoint,
    filter_interprovince_trips,
    with_outflow,
)
from epiloom.operators.trips import LINK_KEY
from epiloom.operators.weeks import pack_weeks
from epiloom.workspace import LoopState, materialize, materialize_all


def compute_min_path_costs(
    start_nodes: DataFrame, links: DataFrame, cost_fn: Callable[[Column], Column]
) -> DataFrame:
    """Compute the minimum ``cost`` of every node reachable from ``start_nodes`` (columns ``node`` and ``cost``).

    ``cost_fn`` maps the cost at a link's source to the cost at its target, or null if the link cannot be
    traversed. Each iteration relaxes only the links from nodes that just improved, until no cost improves.
    """
    state = LoopState()
    costs = start_nodes.withColumn("improved", lit(True))
    while state.advance(costs, n_improved=count_if("improved"))["n_improved"]:
        frontier = nodes_for_endpoint(
            state.rows.filter("improved"), "source", so_far="cost"
        )
        candidates = (
            skew_join(links, frontier, "source")
            .select("target", cost_fn(col("so_far")))
            .toDF("node", "offer")
        )
        min_cost = least(F.min("cost"), F.min("offer"))
        costs = (
            state.rows.unionByName(
                candidates.dropna(subset="offer"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                min_cost.alias("cost"),
                (~min_cost.eqNullSafe(F.min("cost"))).alias("improved"),
            )
        )
    return state.rows.drop("improved")


def effective_distances(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each province's effective distance from the one with the highest out-degree, or null if unreachable.

    Links that carry a larger share of their source's outflow are shorter (Brockmann and Helbing, 2013).
    """
    degrees = nodes.join(
        links.groupBy(col("source").alias("node")).count(), "node", "left"
    )
    hub = degrees.orderBy(desc_nulls_last("count"), "node").limit(1)
    length = (1 - log(col("weight") / col("outflow"))).alias("length")
    link_lengths = materialize(with_outflow(links).select("source", "target", length))
    distances = compute_min_path_costs(
        hub.select("node", lit(0.0).alias("cost")),
        link_lengths,
        lambda cost: cost + col("length"),
    )
    source = distances.agg(min_by("node", "cost")).scalar()
    return nodes.join(distances, "node", "left").select(
        col("node").alias("province"),
        source.alias("source"),
        col("cost").alias("distance"),
    )


def earliest_exposures(
    trips: DataFrame,
    panel: DataFrame,
    provinces: DataFrame,
    min_incidence: int = 500,
    min_flux: float = 500,
) -> DataFrame:
    """Return the first date each province has a severe outbreak or is reached from one by high-flux trips.

    Trip dates along a path must be strictly increasing.
    """
    severe_days = panel.filter(col("incidence_14") >= min_incidence)
    outbreaks = severe_days.groupBy(col("province").alias("node")).agg(
        F.min("date").alias("outbreak_date")
    )
    weekly_trips = pack_weeks(
        trips.filter(col("flux") >= min_flux), LINK_KEY, date="max"
    )
    link_dates = weekly_trips.groupBy(*LINK_KEY).agg(
        flatten(collect_list("date")).alias("dates")
    )
    outbreaks, link_dates = materialize_all(
        outbreaks, filter_interprovince_trips(link_dates, provinces)
    )

    def get_next_trip_date(exposed_on: Column) -> Column:
        return array_min(F.filter("dates", lambda date: date > exposed_on))

    exposures = compute_min_path_costs(
        outbreaks.withColumnRenamed("outbreak_date", "cost"),
        link_dates,
        get_next_trip_date,
    )
    return exposures.join(outbreaks, "node", "left").select(
        col("node").alias("province"),
        col("cost").alias("exposed_on"),
        "outbreak_date",
        (~col("cost").eqNullSafe(col("outbreak_date"))).alias("by_travel"),
    )
