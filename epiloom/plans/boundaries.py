"""Jobs that process municipal boundaries."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.geo import features, measures, neighbourhoods, outlines, simplify
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.sinks import write_quarantine, write_table
from epiloom.workspace import materialize, run_concurrently


def boundary_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all features, write the usable ones and quarantine those without a code or a usable geometry."""
    parsed, out_dir = features.parse_features(
        Inputs.read(spark, data_dir).boundaries
    ), resolve_output_dir(spark, out_dir)
    feature_details = materialize(
        features.describe_features(parsed, "properties_json", "geometry_json")
    )
    run_concurrently(
        spark,
        lambda: write_table(feature_details.filter("usable"), f"{out_dir}/boundaries"),
        lambda: write_quarantine(
            features.get_rejected_features(feature_details),
            out_dir,
            "municipal_boundaries",
        ),
    )
    return feature_details.drop("properties_json", "geometry_json")


def municipal_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that share a border."""
    return neighbourhoods.find_neighbours(Inputs.read(spark, data_dir).features)


def municipal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's area, label point and population density."""
    inputs = Inputs.read(spark, data_dir)
    return measures.population_density(inputs.features, inputs.municipalities)


def province_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve municipal boundaries into province geometries."""
    return outlines.province_outlines(Inputs.read(spark, data_dir).features)


def map_tile_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the features of each web map tile, partitioned by zoom and sorted by tile, and return a summary."""
    inputs = Inputs.read(spark, data_dir)
    tiled = measures.tile_features(inputs.features, inputs.latest)
    clustered = tiled.hint("rebalance", "zoom", "tile_x").sortWithinPartitions(
        *measures.TILE_KEY
    )
    return measures.tile_summary(
        write_table(
            clustered, f"{resolve_output_dir(spark, out_dir)}/map_tiles", ["zoom"]
        )
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = simplify.TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify boundaries for faster rendering without creating gaps between neighbours."""
    return simplify.simplify_features(
        features.with_polygons(Inputs.read(spark, data_dir).boundaries), tolerance
    )
