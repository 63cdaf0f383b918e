"""Node and link tables for the travel network between provinces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from epiloom.functions.frames import skew_join
from epiloom.operators.travel import aggregate_weekly_links
from epiloom.operators.trips import filter_inter_area, join_on_endpoint


def province_nodes(provinces: DataFrame) -> DataFrame:
    """Return one node per official province name."""
    return provinces.select(col("province").alias("node")).distinct()


def filter_interprovince_trips(trips: DataFrame, provinces: DataFrame) -> DataFrame:
    """Keep trips between two different official provinces, renaming the endpoints to ``source`` and ``target``."""
    valid_origin_trips = join_on_endpoint(
        filter_inter_area(trips), "origin", provinces, "left_semi"
    )
    valid_trips = join_on_endpoint(
        valid_origin_trips, "destination", provinces, "left_semi"
    )
    return valid_trips.withColumnsRenamed({"origin": "source", "destination": "target"})


def travel_links(weekly_trips: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return directed links between provinces with positive flux, weighted by total flux over all dates."""
    totals = (
        aggregate_weekly_links(weekly_trips)
        .groupBy("origin", "destination")
        .agg(F.sum("flux").alias("weight"))
    )
    return filter_interprovince_trips(
        totals.filter(col("weight") > 0), provinces
    ).select("source", "target", "weight")


def with_outflow(links: DataFrame) -> DataFrame:
    """Add ``outflow``, the total weight of all links from the same source."""
    return skew_join(
        links, links.groupBy("source").agg(F.sum("weight").alias("outflow")), "source"
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link and its reverse in a single scan."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = [name for name in links.columns if name not in ("source", "target")]
    return links.select(inline(array(forward, backward)), *other_cols)


def nodes_for_endpoint(
    nodes: DataFrame, endpoint_col: str, **columns: str
) -> DataFrame:
    """Select ``node`` as the join key ``endpoint_col``; ``columns`` maps aliases to other columns to select."""
    return nodes.select(
        col("node").alias(endpoint_col),
        *(col(name).alias(alias) for alias, name in columns.items())
    )
