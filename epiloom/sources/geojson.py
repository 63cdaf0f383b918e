"""Read GeoJSON files into a DataFrame of boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

# Objects read as strings keep their raw JSON, so one column can hold both polygons and multipolygons.
_FEATURE_SCHEMA = "properties string, geometry string"
_COLLECTION_SCHEMA = "features array<struct<properties: string, geometry: string>>"
_COLUMNS = ("feature_id", "properties_json", "geometry_json")
# Common file extensions for newline-delimited GeoJSON.
_LINE_SUFFIXES = (".geojsonl", ".jsonl", ".ndjson")
# This control character never appears unescaped in valid JSON.
_RECORD_SEPARATOR = "\x1e"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read features from a file or directory, choosing the format by the suffix of ``path``."""
    return (
        read_feature_lines
        if path.endswith(_LINE_SUFFIXES)
        else read_feature_collections
    )(spark, path)


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read the FeatureCollection files at ``path`` into one row per feature.

    ``feature_id`` is a hash of the file path plus the feature's index in the file. A collection is a
    single JSON value and is not splittable, so supply large boundary sets as multiple files or as
    newline-delimited features for :func:`read_feature_lines`.
    """
    # Read each file as one record. With multiLine, Spark would re-read the file for each feature's raw JSON.
    collections = spark.read.schema(_COLLECTION_SCHEMA).json(
        path, lineSep=_RECORD_SEPARATOR, mode="FAILFAST"
    )
    features = collections.select(
        _id_base(), posexplode("features").alias("position", "feature")
    )
    return _to_boundary_schema(
        features.select(
            (col("base") + col("position")).alias("feature_id"), "feature.*"
        )
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited GeoJSON, a splittable format, into one row per feature.

    ``feature_id`` is derived from the file path and the feature's JSON, so it is independent of input splits.
    """
    features = (
        spark.read.schema(_FEATURE_SCHEMA)
        .json(path)
        .withColumn("base", _id_base("properties", "geometry"))
    )
    feature_counts = features.groupBy("base", "properties", "geometry").count()
    feature_ids = explode(sequence("base", col("base") + col("count") - 1))
    return _to_boundary_schema(feature_counts.withColumn("feature_id", feature_ids))


def _id_base(*extra_columns: str) -> Column:
    return shiftrightunsigned(xxhash64("_metadata.file_path", *extra_columns), 2).alias(
        "base"
    )


def _to_boundary_schema(features: DataFrame) -> DataFrame:
    return features.select("feature_id", "properties", "geometry").toDF(*_COLUMNS)
