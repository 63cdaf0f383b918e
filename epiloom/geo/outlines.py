"""Dissolve municipal boundaries into province geometries.

Internal borders are removed in Spark by counting segment occurrences. Only the remaining segments,
which make up the province's output geometry, are collected into one row and assembled into rings.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    hypot,
    lit,
    sort_array,
)

from epiloom.geo.features import SEGMENT_COLUMNS, extract_segments, to_geojson
from epiloom.geo.rings import assemble_polygons
from epiloom.geo.runs import as_geometries
from epiloom.operators.municipal import extract_province_id


def province_outlines(features: DataFrame) -> DataFrame:
    """Build a MultiPolygon per province from the segments that occur an odd number of times in its rings."""
    municipalities = features.withColumn(
        "province_id", extract_province_id("code")
    ).dropna(subset="province_id")
    segment_counts = (
        extract_segments(municipalities, "province_id")
        .groupBy("province_id", *SEGMENT_COLUMNS)
        .count()
    )
    outlines = (
        segment_counts.filter(col("count") % 2 == 1)
        .groupBy("province_id")
        .agg(
            count("*").alias("n_segments"),
            F.sum(
                hypot(col("lon_b") - col("lon_a"), col("lat_b") - col("lat_a"))
            ).alias("perimeter_deg"),
            flatten(sort_array(collect_list(array(*SEGMENT_COLUMNS)))).alias("outline"),
        )
    )
    polygons = arrow_udf(_assemble_geometries, "array<array<array<array<double>>>>")(
        "outline"
    )
    provinces = municipalities.groupBy("province_id").agg(
        count_distinct("code").alias("n_municipalities")
    )
    return (
        provinces.join(outlines, "province_id", "left")
        .fillna(0, ["n_segments", "perimeter_deg"])
        .withColumn("geometry_json", to_geojson(lit("MultiPolygon"), polygons))
        .drop("outline")
    )


def _assemble_geometries(outlines: pa.Array) -> pa.Array:
    all_segments = outlines.flatten().to_numpy().view(complex).reshape(-1, 2)
    end_offsets = np.cumsum(outlines.value_lengths().fill_null(0).to_numpy()) // 4
    geometries = [
        assemble_polygons(outline)
        for outline in np.split(all_segments, end_offsets)[:-1]
    ]
    polygons = list(chain.from_iterable(geometries))
    rings = list(chain.from_iterable(polygons))
    lengths = (list(map(len, level)) for level in (rings, polygons, geometries))
    return as_geometries(np.concatenate([np.empty(0, complex), *rings]), *lengths)
