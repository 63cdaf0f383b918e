"""Parse GeoJSON features into typed columns.

A valid geometry is parsed into ``polygons``: an array of polygons, each an array of rings, each an
array of ``[lon, lat]`` positions. A Polygon becomes a single-element array.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from epiloom.functions.columns import first_matching_label
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.functions.json_text import parse_json_object
from epiloom.functions.numbers import is_finite

# GeoJSON property keys for the municipality code and name.
CODE_PROPERTY, NAME_PROPERTY = "COD_INE", "NOMBRE"

SEGMENT_COLUMNS = ["lon_a", "lat_a", "lon_b", "lat_b"]
_POLYGON_SCHEMA = "array<array<array<double>>>"


def with_properties(boundaries: DataFrame) -> DataFrame:
    """Add ``code`` and ``area_name``; each is null unless the properties parse and contain it as a string."""

    def get_string_property(name: str) -> Column:
        value = col("properties")[name]
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    properties = parse_json_object(
        "properties_json", f"{CODE_PROPERTY}: variant, {NAME_PROPERTY}: variant"
    )
    parsed = with_column_evaluated_once(boundaries, "properties", properties)
    return parsed.withColumns(
        {
            "code": get_string_property(CODE_PROPERTY),
            "area_name": get_string_property(NAME_PROPERTY),
        }
    ).drop("properties")


def with_polygons(boundaries: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and ``polygons``, both null unless every polygon has rings and all are closed."""

    def parse_coordinates(schema: str) -> Column:
        return parse_json_object("geometry_json", f"coordinates: {schema}")[
            "coordinates"
        ]

    geometry_type = col("geometry_type")
    polygons = when(
        geometry_type == "Polygon", array(parse_coordinates(_POLYGON_SCHEMA))
    ).when(
        geometry_type == "MultiPolygon", parse_coordinates(f"array<{_POLYGON_SCHEMA}>")
    )
    parsed = with_column_evaluated_once(
        boundaries,
        "geometry_type",
        parse_json_object("geometry_json", "type: string")["type"],
    )
    parsed = with_column_evaluated_once(parsed, "nested", polygons)
    is_valid = _is_valid_array(
        col("nested"), 1, lambda polygon: _is_valid_array(polygon, 1, _is_ring)
    )
    validated = with_column_evaluated_once(
        parsed, "polygons", when(is_valid, col("nested"))
    ).drop("nested")
    return validated.withColumn(
        "geometry_type", when(col("polygons").isNotNull(), geometry_type)
    )


def parse_features(boundaries: DataFrame) -> DataFrame:
    """Parse the properties and polygons of each boundary."""
    return with_polygons(with_properties(boundaries))


def filter_valid_features(features: DataFrame) -> DataFrame:
    """Return the parsed features that have both a code and a valid geometry."""
    return features.filter(col("code").isNotNull() & col("polygons").isNotNull())


def describe_features(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each parsed feature's code, name, size and bounding box, followed by ``extra_cols``."""

    def count_items(items: Column) -> Column:
        return array_size(items).cast("long")

    rings = flatten("polygons")
    with_coords = features.withColumns(
        {
            "lons": transform(flatten(rings), lambda position: position[0]),
            "lats": transform(flatten(rings), lambda position: position[1]),
        }
    )
    return with_coords.select(
        "feature_id",
        "code",
        "area_name",
        col("polygons").isNotNull().alias("usable"),
        "geometry_type",
        count_items(col("polygons")).alias("n_polygons"),
        (count_items(rings) - count_items(col("polygons"))).alias("n_holes"),
        count_items(col("lons")).alias("n_positions"),
        array_min("lons").alias("min_lon"),
        array_min("lats").alias("min_lat"),
        array_max("lons").alias("max_lon"),
        array_max("lats").alias("max_lat"),
        *extra_cols,
    )


def get_rejected_features(feature_summary: DataFrame) -> DataFrame:
    """Return the rows from :func:`describe_features` that cannot be mapped, with a rejection ``reason``."""
    reason = first_matching_label(
        {"no_code": col("code").isNull(), "unusable_geometry": ~col("usable")}
    )
    return feature_summary.withColumn("reason", reason).dropna(subset="reason")


def ring_edges(ring: Column) -> Column:
    """Pair consecutive positions of a ring into an array of (``start``, ``end``) structs."""
    n_edges = size(ring) - 1
    return arrays_zip(
        F.slice(ring, 1, n_edges).alias("start"), F.slice(ring, 2, n_edges).alias("end")
    )


def extract_segments(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode rings into one row per segment of non-zero length, with the smaller endpoint first."""
    rings = features.select(*extra_cols, explode(flatten("polygons")).alias("ring"))
    edges = rings.select(*extra_cols, inline(ring_edges(col("ring")))).filter(
        col("start") != col("end")
    )
    endpoints = [least("start", "end"), greatest("start", "end")]
    return edges.select(
        *extra_cols, *(point[axis] for point in endpoints for axis in (0, 1))
    ).toDF(*extra_cols, *SEGMENT_COLUMNS)


def to_geojson(geometry_type: Column, polygons: Column) -> Column:
    """Serialize ``polygons`` to GeoJSON, using only the first element for a Polygon."""

    def serialize(coordinates: Column) -> Column:
        return to_json(
            struct(geometry_type.alias("type"), coordinates.alias("coordinates"))
        )

    return when(geometry_type == "Polygon", serialize(get(polygons, 0))).otherwise(
        serialize(polygons)
    )


def _is_valid_array(
    items: Column, min_size: int, predicate: Callable[[Column], Column]
) -> Column:
    return (size(items) >= min_size) & forall(items, predicate)


def _is_ring(ring: Column) -> Column:
    return _is_valid_array(ring, 4, _is_position) & (
        get(ring, 0) == try_element_at(ring, lit(-1))
    )


def _is_position(position: Column) -> Column:
    return (
        (size(position) == 2)
        & is_finite(get(position, 0))
        & is_finite(get(position, 1))
    )
