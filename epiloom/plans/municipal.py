"""Jobs that compute municipal case counts, incidence rates and hotspots."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.geo.neighbourhoods import (
    detect_hotspots,
    filter_populated_areas,
    find_neighbours_among,
    find_outbreak_zones,
    smoothed_rates,
)
from epiloom.operators import municipal
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.processed import MUNICIPAL_INCIDENCE
from epiloom.workspace import materialize


def municipal_incidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish incidence rates for every snapshot row, plus the placeholder area needed to complete the map."""
    rates = municipal.add_placeholder(Inputs.read(spark, data_dir).municipal_rates)
    return MUNICIPAL_INCIDENCE.write(rates, resolve_output_dir(spark, out_dir))


def municipal_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases and daily rates between consecutive cumulative snapshots."""
    inputs = Inputs.read(spark, data_dir)
    return municipal.compute_new_cases(
        municipal.get_cumulative_cases(inputs.snapshots, inputs.municipalities)
    )


def smoothed_municipal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the rates of small municipalities by pooling each with its neighbours."""
    inputs = Inputs.read(spark, data_dir)
    areas = materialize(filter_populated_areas(inputs.latest))
    return smoothed_rates(areas, find_neighbours_among(areas, inputs.features))


def municipal_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each municipality as a hotspot or cold spot based on the rates in its neighbourhood."""
    inputs = Inputs.read(spark, data_dir)
    areas = materialize(filter_populated_areas(inputs.latest))
    return detect_hotspots(areas, find_neighbours_among(areas, inputs.features))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-incidence municipalities into outbreak zones."""
    inputs = Inputs.read(spark, data_dir)
    return find_outbreak_zones(filter_populated_areas(inputs.latest), inputs.features)
