"""Jobs that run graph algorithms on the travel network between provinces."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.graph import communities, components, forest, pagerank, paths, propagation
from epiloom.graph.links import province_nodes, travel_links
from epiloom.operators.trips import filter_valid_trips
from epiloom.plans.inputs import Inputs
from epiloom.workspace import materialize_all


def mobility_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by PageRank centrality in the travel network."""
    return pagerank.centrality(*_materialize_network(spark, data_dir))


def travel_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provinces into basins, the connected components formed by strong travel links."""
    return components.travel_basins(*_materialize_network(spark, data_dir))


def mobility_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of provinces (functional areas) where most travel is internal."""
    return communities.functional_areas(*_materialize_network(spark, data_dir))


def dominant_flow_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forest of hubs and catchments, linking each province to the destination of its largest outflow."""
    parents = forest.find_dominant_parents(*_materialize_network(spark, data_dir))
    return forest.compute_forest_metrics(parents).withColumnRenamed("node", "province")


def effective_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's effective distance from the main hub of the travel network."""
    return paths.effective_distances(*_materialize_network(spark, data_dir))


def earliest_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest date each province could be exposed to a severe outbreak through observed trips."""
    inputs = Inputs.read(spark, data_dir)
    return paths.earliest_exposures(
        filter_valid_trips(inputs.table("province_flux")),
        inputs.panel,
        inputs.provinces,
    )


def multi_hop_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each province's incidence with that of locations up to five hops upstream."""
    inputs = Inputs.read(spark, data_dir)
    return propagation.network_risk(inputs.weekly_trips, inputs.panel)


def calibrate_survey_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate survey trips to the primary source's departure and arrival totals."""
    inputs = Inputs.read(spark, data_dir)
    return propagation.calibrate_to_margins(
        inputs.table("province_flux"), inputs.table("survey_flux")
    )


def _materialize_network(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the nodes and links so that downstream steps do not rescan the trips."""
    inputs = Inputs.read(spark, data_dir)
    return materialize_all(
        province_nodes(inputs.provinces),
        travel_links(inputs.weekly_trips, inputs.provinces),
    )
