"""Jobs that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.geo.features import with_properties
from epiloom.geo.outlines import province_outlines
from epiloom.labels import MUNICIPAL_METRICS, PROVINCE_METRICS
from epiloom.operators import dashboard, risk
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.plans.municipal import municipal_incidence
from epiloom.sources.processed import MUNICIPAL_INCIDENCE, PROVINCE_INCIDENCE
from epiloom.sources.sinks import concurrent_partition_writers, write_table
from epiloom.sources.tables import read_table
from epiloom.workspace import run_concurrently


def publish_dashboard(
    spark: SparkSession, base_dir: str, boundaries: DataFrame
) -> DataFrame:
    """Write all map layers and weekly series from the processed files in ``base_dir`` and return a summary."""
    rates = MUNICIPAL_INCIDENCE.read(spark, base_dir)
    panel = PROVINCE_INCIDENCE.read(spark, base_dir)
    layers = dashboard.build_map_layers(
        rates, with_properties(boundaries), list(MUNICIPAL_METRICS.values())
    )
    series = dashboard.region_series(
        dashboard.aggregate_region_weekly(panel), list(PROVINCE_METRICS.values())
    )
    with concurrent_partition_writers(
        spark, max(len(MUNICIPAL_METRICS), len(PROVINCE_METRICS))
    ):
        written_tables = run_concurrently(
            spark,
            lambda: write_table(layers, f"{base_dir}/dashboard/map", ["metric"]),
            lambda: write_table(series, f"{base_dir}/dashboard/lines", ["metric"]),
        )
    return dashboard.summarise_charts(*written_tables)


def build_dashboard_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the province and municipal incidence files, then build all dashboard tables from them."""
    inputs, out_dir = Inputs.read(spark, data_dir), resolve_output_dir(spark, out_dir)
    run_concurrently(
        spark,
        lambda: PROVINCE_INCIDENCE.write(inputs.panel, out_dir),
        lambda: municipal_incidence(spark, data_dir, out_dir),
    )
    return publish_dashboard(spark, out_dir, inputs.table("municipal_boundaries"))


def region_weekly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the province incidence file and average its five metrics by region and calendar week."""
    published = PROVINCE_INCIDENCE.write(
        Inputs.read(spark, data_dir).panel, resolve_output_dir(spark, out_dir)
    )
    return dashboard.aggregate_region_weekly(published)


def region_series(
    spark: SparkSession, data_dir: str, metric: str = dashboard.DEFAULT_LINE_METRIC
) -> DataFrame:
    """Build a date-ordered weekly time series of ``metric`` per region for a line chart."""
    return dashboard.region_series(
        dashboard.aggregate_region_weekly(Inputs.read(spark, data_dir).panel), [metric]
    )


def choropleth_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = dashboard.DEFAULT_MAP_METRIC,
) -> DataFrame:
    """Publish the municipal incidence file and join its latest rates to the municipal boundaries."""
    features = with_properties(read_table(spark, data_dir, "municipal_boundaries"))
    return dashboard.build_map_layers(
        municipal_incidence(spark, data_dir, out_dir), features, [metric]
    ).drop("metric")


def province_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each province's latest incidence, risk level and case import risk to its geometry."""
    inputs = Inputs.read(spark, data_dir)
    panel = inputs.stored_panel
    latest_risk = risk.get_latest_risk(
        inputs.provinces,
        panel,
        risk.import_risk(inputs.weekly_trips, panel, inputs.areas),
    )
    return latest_risk.join(
        province_outlines(inputs.features).select("province_id", "geometry_json"),
        "province_id",
    )


def province_metric_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the five province metrics to long format and write them partitioned by metric."""
    panel = Inputs.read(spark, data_dir).panel
    unpivoted = dashboard.unpivot_metrics(
        panel, ["province_id", "region_id", "date"], PROVINCE_METRICS
    )
    with concurrent_partition_writers(spark, len(PROVINCE_METRICS)):
        return write_table(
            unpivoted,
            f"{resolve_output_dir(spark, out_dir)}/province_metrics",
            ["metric"],
        )


def municipal_metric_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six municipal metrics in long format with quantile colour classes for the map."""
    return dashboard.assign_colour_classes(Inputs.read(spark, data_dir).latest)
