"""Areas, centroids and map tiles for valid features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    posexplode,
    radians,
    sequence,
    signum,
    try_divide,
    when,
)

from epiloom.functions.globe import KM_PER_DEGREE, tile_x, tile_y
from epiloom.geo.features import describe_features, ring_edges

TILE_KEY = ["zoom", "tile_x", "tile_y"]
ZOOMS = (6, 7, 8, 9)


def compute_ring_moments(features: DataFrame) -> DataFrame:
    """Compute each ring's planar ``area`` (negative for holes) and first moments (area times centroid)."""
    rings = (
        features.select(
            "code", "feature_id", posexplode("polygons").alias("polygon_no", "polygon")
        )
        .select(
            "code",
            "feature_id",
            "polygon_no",
            posexplode("polygon").alias("ring_no", "ring"),
        )
        .withColumns({"lon": col("ring")[0][0], "lat": col("ring")[0][1]})
    )
    ring_key = [name for name in rings.columns if name != "ring"]
    # Use offsets from the ring's first vertex to preserve precision for small areas far from the origin.
    (x0, y0), (x1, y1) = (
        (col(point)[0] - col("lon"), col(point)[1] - col("lat"))
        for point in ("start", "end")
    )
    cross = x0 * y1 - x1 * y0
    sign = when(col("ring_no") == 0, 1).otherwise(-1) * signum(F.sum(cross))
    area = sign * F.sum(cross) / 2
    return (
        rings.select(*ring_key, inline(ring_edges(col("ring"))))
        .groupBy(*ring_key)
        .agg(
            area.alias("area"),
            (sign * F.sum((x0 + x1) * cross) / 6 + area * col("lon")).alias(
                "lon_moment"
            ),
            (sign * F.sum((y0 + y1) * cross) / 6 + area * col("lat")).alias(
                "lat_moment"
            ),
        )
    )


def population_density(features: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the centroid, area in square kilometres and population density for each code."""
    area = when(F.sum("area") > 0, F.sum("area"))
    centroid_lat = F.sum("lat_moment") / area
    measures = (
        compute_ring_moments(features)
        .groupBy("code")
        .agg(
            (F.sum("lon_moment") / area).alias("centre_lon"),
            centroid_lat.alias("centre_lat"),
            (area * KM_PER_DEGREE**2 * cos(radians(centroid_lat))).alias("area_km2"),
        )
    )
    populations = municipalities.select(col("codigo").alias("code"), "population")
    return measures.join(populations, "code", "left").withColumn(
        "density", try_divide("population", "area_km2")
    )


def tile_features(
    features: DataFrame, latest_rates: DataFrame, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Return one row per feature and tile intersecting its bounding box, with its geometry and latest rate."""
    rates = latest_rates.select(col("codigo").alias("code"), "incidence_100k")
    return (
        describe_features(features, "geometry_json")
        .join(rates, "code", "left")
        .withColumn("zoom", explode(lit(list(zooms))))
        .withColumn(
            "tile_x",
            explode(sequence(tile_x("min_lon", "zoom"), tile_x("max_lon", "zoom"))),
        )
        .withColumn(
            "tile_y",
            explode(sequence(tile_y("max_lat", "zoom"), tile_y("min_lat", "zoom"))),
        )
        .select(*TILE_KEY, "feature_id", "code", "incidence_100k", "geometry_json")
    )


def tile_summary(tiled_features: DataFrame) -> DataFrame:
    """Compute the feature count, distinct area count and maximum incidence per tile."""
    return tiled_features.groupBy(*TILE_KEY).agg(
        count("*").alias("n_features"),
        count_distinct("code").alias("n_areas"),
        F.max("incidence_100k").alias("max_incidence"),
    )
