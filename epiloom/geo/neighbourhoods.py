"""Municipality adjacency, spatial smoothing, hotspot detection and outbreak clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from epiloom.functions.columns import first_matching_label
from epiloom.functions.frames import skew_join, sort_merge_join
from epiloom.functions.numbers import rate_per_100k
from epiloom.geo.features import SEGMENT_COLUMNS, extract_segments
from epiloom.graph.components import connected_components
from epiloom.workspace import materialize

# Critical z-score for a two-sided test at the 5% significance level.
_Z_SCORE_THRESHOLD = 1.96


def find_neighbours(features: DataFrame) -> DataFrame:
    """Return every ordered pair of adjacent codes with its number of shared border segments.

    A self-join on segments avoids pairwise geometry comparisons. Repeated features are deduplicated
    before the join. Spark's size estimate assumes one segment per feature, so a sort-merge join is
    forced to prevent a broadcast.
    """
    segments = extract_segments(features, "code").distinct()
    pairs = sort_merge_join(
        segments, segments.withColumnRenamed("code", "neighbour"), SEGMENT_COLUMNS
    )
    return (
        pairs.filter(col("code") != col("neighbour"))
        .groupBy("code", "neighbour")
        .agg(count("*").alias("n_segments"))
    )


def find_neighbours_among(areas: DataFrame, features: DataFrame) -> DataFrame:
    """Run :func:`find_neighbours` for the codes in ``areas``, filtering out other features before the self-join."""
    codes = areas.select(col("codigo").alias("code")).hint("merge")
    return find_neighbours(skew_join(features, codes, "code", "left_semi"))


def filter_populated_areas(latest_rates: DataFrame) -> DataFrame:
    """Return the latest cases, population and rate for municipalities with a positive population."""
    return latest_rates.filter(col("population") > 0).select(
        "codigo", "casos", "population", "incidence_100k"
    )


def neighbourhood_totals(areas: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return each area's raw rate and the size, totals and mean rate of its neighbourhood, including itself."""
    neighbour_pairs = adjacency.select(
        col("neighbour").alias("codigo"), col("code").alias("centre")
    )
    members = sort_merge_join(areas, neighbour_pairs, ["codigo"]).unionByName(
        areas.withColumn("centre", col("codigo"))
    )
    totals = members.groupBy("centre").agg(
        F.max(when(col("codigo") == col("centre"), col("incidence_100k"))).alias(
            "raw_100k"
        ),
        count("*").alias("n_areas"),
        F.sum("casos").alias("pooled_cases"),
        F.sum("population").alias("pooled_population"),
        avg("incidence_100k").alias("local_mean"),
    )
    return totals.dropna(subset="raw_100k").withColumnRenamed("centre", "codigo")


def smoothed_rates(areas: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Smooth each area's rate by pooling it with its neighbours, which stabilizes rates for small populations."""
    return neighbourhood_totals(areas, adjacency).select(
        "codigo",
        (col("n_areas") - 1).alias("n_neighbours"),
        "raw_100k",
        "pooled_cases",
        "pooled_population",
        rate_per_100k("pooled_cases", "pooled_population").alias("smoothed_100k"),
    )


def detect_hotspots(areas: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute the Getis-Ord statistic of each neighbourhood's rates and label significant hot and cold spots."""
    rate = col("incidence_100k")
    stddev = when(F.min(rate) < F.max(rate), stddev_pop(rate))
    global_stats = areas.agg(
        struct(
            count("*").alias("n"), avg(rate).alias("mean"), stddev.alias("deviation")
        )
    )
    k, n = col("n_areas"), col("overall.n")
    standard_error = col("overall.deviation") * sqrt(try_divide(k * (n - k), n - 1))
    z_score = try_divide(k * (col("local_mean") - col("overall.mean")), standard_error)
    label = first_matching_label(
        {
            "hot": col("z_score") > _Z_SCORE_THRESHOLD,
            "cold": col("z_score") < -_Z_SCORE_THRESHOLD,
        },
        "none",
    )
    return (
        neighbourhood_totals(areas, adjacency)
        .withColumn("overall", global_stats.scalar())
        .select("codigo", "n_areas", "local_mean", z_score.alias("z_score"))
        .withColumn("label", label)
    )


def find_outbreak_zones(
    areas: DataFrame, features: DataFrame, threshold_ratio: float = 1.2
) -> DataFrame:
    """Cluster adjacent areas whose rate exceeds ``threshold_ratio`` times the overall rate.

    Linking each area to the minimum code on each of its segments gives connectivity without generating all pairs.
    """
    overall_rate = areas.agg(
        rate_per_100k(F.sum("casos"), F.sum("population"))
    ).scalar()
    high_rate_areas = materialize(
        areas.filter(
            col("incidence_100k") > threshold_ratio * overall_rate
        ).withColumnRenamed("codigo", "node")
    )
    segments = extract_segments(
        features.withColumnRenamed("code", "node").join(
            high_rate_areas, "node", "left_semi"
        ),
        "node",
    )
    edges = skew_join(
        segments,
        segments.groupBy(*SEGMENT_COLUMNS).agg(F.min("node").alias("target")),
        SEGMENT_COLUMNS,
    )
    clustered_areas = connected_components(
        high_rate_areas, edges.select(col("node").alias("source"), "target")
    )
    cluster_totals = clustered_areas.groupBy("component").agg(
        count("*").alias("n_areas"),
        F.sum("casos").alias("cluster_cases"),
        F.sum("population").alias("cluster_population"),
    )
    return skew_join(clustered_areas, cluster_totals, "component").select(
        col("node").alias("codigo"),
        col("component").alias("cluster_code"),
        *cluster_totals.columns[1:]
    )
