"""Jobs that clean and aggregate trips and estimate the risk of imported cases."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.functions.frames import repartition_by_key_range
from epiloom.operators import link_sketches, risk, travel, trips
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.sinks import (
    write_by_date,
    write_csv,
    write_quarantine,
    write_table,
)
from epiloom.sources.tables import read_table
from epiloom.workspace import materialize, run_concurrently


def clean_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one valid flow per day, origin and destination, partitioned by date, and quarantine rejected rows."""
    raw_trips, out_dir = read_table(
        spark, data_dir, "province_flux"
    ), resolve_output_dir(spark, out_dir)
    repartitioned = repartition_by_key_range(
        raw_trips, "trip_date", "province_origin", "province_destination"
    )
    written_trips, _ = run_concurrently(
        spark,
        lambda: write_by_date(
            trips.clean_trips(repartitioned), f"{out_dir}/trips", rebalance=False
        ),
        lambda: write_quarantine(
            trips.get_rejected_trips(raw_trips), out_dir, "province_flux"
        ),
    )
    return written_trips


def merge_flux_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a merged trip table, filling gaps in the primary source with rescaled survey values."""
    inputs = Inputs.read(spark, data_dir)
    merged = trips.merge_sources(
        inputs.table("province_flux"), inputs.table("survey_flux")
    )
    return write_table(merged, f"{resolve_output_dir(spark, out_dir)}/merged_trips")


def mobility_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily inflow, outflow and internal travel by location."""
    return travel.compute_daily_balance(Inputs.read(spark, data_dir).weekly_trips)


def mobility_baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily travel as a percentage of its day-of-week baseline."""
    return travel.compute_baseline_index(Inputs.read(spark, data_dir).weekly_trips)


def region_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips into a weekly origin-destination matrix between regions."""
    inputs = Inputs.read(spark, data_dir)
    return travel.aggregate_region_flows(inputs.weekly_trips, inputs.provinces)


def flow_map_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export weekly flows and their locations as CSV for a flow map, and return the flows."""
    inputs = Inputs.read(spark, data_dir)
    export_dir = f"{resolve_output_dir(spark, out_dir)}/flow_map"
    flows = materialize(
        travel.build_geocoded_flows(inputs.weekly_trips, inputs.located)
    )
    run_concurrently(
        spark,
        lambda: write_csv(flows, f"{export_dir}/flows"),
        lambda: write_csv(
            travel.get_flow_locations(flows, inputs.located), f"{export_dir}/locations"
        ),
    )
    return flows


def sample_flow_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of daily flows that keeps all large flows and preserves total travel."""
    return travel.sample_flows(Inputs.read(spark, data_dir).trips)


def approx_active_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable weekly sketches of travel links and use them to estimate the distinct active link count."""
    sketches = link_sketches.build_weekly_sketches(
        trips.filter_valid_trips(read_table(spark, data_dir, "province_flux"))
    )
    return link_sketches.estimate_active_links(
        write_table(sketches, f"{resolve_output_dir(spark, out_dir)}/link_sketches")
    )


def import_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each destination's daily risk of imported cases."""
    inputs = Inputs.read(spark, data_dir)
    return risk.import_risk(inputs.weekly_trips, inputs.panel, inputs.areas)


def top_risk_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origins by import risk for each destination and week."""
    inputs = Inputs.read(spark, data_dir)
    return risk.get_top_origins(inputs.weekly_trips, inputs.panel)


def trips_last_known_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trip to its origin's last known incidence so that reporting gaps do not drop trips."""
    inputs = Inputs.read(spark, data_dir)
    return risk.join_incidence_as_of(inputs.weekly_trips, inputs.panel)


def risk_case_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each province's import risk with its subsequent cases at lags of up to three weeks."""
    inputs = Inputs.read(spark, data_dir)
    return risk.compute_lag_correlation(
        risk.estimate_imported_cases(inputs.weekly_trips, inputs.panel), inputs.panel
    )


def mobility_around_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a province's outbound travel before and after it reaches the highest risk level."""
    inputs = Inputs.read(spark, data_dir)
    return risk.compare_travel_around_alerts(inputs.weekly_trips, inputs.panel)
