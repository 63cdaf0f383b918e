"""Intermediate tables behind the published results, in pipeline order.

Use them to debug a published figure by finding the step where a value was computed or a row was dropped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by

from epiloom.functions.dates import iso_date, week_end
from epiloom.functions.numbers import grouped_integer, leading_id, rounded_incidence
from epiloom.geo.features import with_properties
from epiloom.labels import MUNICIPAL_METRICS, PROVINCE_METRICS
from epiloom.operators import (
    cases,
    census,
    coverage,
    dashboard,
    matrix,
    municipal,
    trips,
)
from epiloom.operators.panel import PANEL_KEY, with_totals
from epiloom.operators.trends import HIGHEST_ALERT
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.extracts import get_area_id_column
from epiloom.sources.matrix_files import origin_columns
from epiloom.sources.processed import COVERAGE_REPORT, PROVINCE_INCIDENCE
from epiloom.sources.spain import CODE_ALIASES
from epiloom.sources.tables import CASE_COUNTS, read_table


def census_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census rows used for province populations."""
    return census.filter_province_totals(read_table(spark, data_dir, "province_census"))


def census_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each census label with its parsed province id."""
    census_df = read_table(spark, data_dir, "province_census")
    return census_df.select("provincias", leading_id("provincias").alias("province_id"))


def census_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw census total with its parsed integer value."""
    return read_table(spark, data_dir, "province_census").select(
        "total", grouped_integer("total").alias("inhabitants")
    )


def case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case row's raw date string with its parsed date."""
    return read_table(spark, data_dir, "daily_cases").select(
        "code", "case_date", iso_date("case_date").alias("date")
    )


def case_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated case row with its week-ending date."""
    return Inputs.read(spark, data_dir).cases.select("code", "date", week_end())


def case_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join case rows to province names by code. Unknown codes get a null name."""
    inputs = Inputs.read(spark, data_dir)
    return inputs.table("daily_cases").join(
        inputs.table("province_codes"), "code", "left"
    )


def cases_under_main_code(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = CODE_ALIASES
) -> DataFrame:
    """Return the case feed with ``aliases`` resolved to their canonical codes."""
    return cases.resolve_aliases(read_table(spark, data_dir, "daily_cases"), aliases)


def pcr_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the case feed columns used by the panel."""
    return Inputs.read(spark, data_dir).cases.select("code", "date", "pcr")


def province_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all six case counts by province and day."""
    inputs = Inputs.read(spark, data_dir)
    return cases.sum_by_province_day(inputs.cases, inputs.codes, CASE_COUNTS)


def daily_cases_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily PCR cases to province names and regions, including provinces without population data."""
    inputs = Inputs.read(spark, data_dir)
    return inputs.provinces.join(inputs.daily, "province_id")


def daily_cases_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily PCR cases to populations, dropping provinces without population data."""
    inputs = Inputs.read(spark, data_dir)
    return inputs.daily.join(
        inputs.areas.select("province_id", "population"), "province_id"
    )


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases per 100,000, rounded to an integer."""
    rate = rounded_incidence("cases_new", "population").alias("incidence_1")
    return daily_cases_with_population(spark, data_dir).select(*PANEL_KEY, rate)


def running_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative PCR cases per province."""
    return with_totals(Inputs.read(spark, data_dir).daily).select(
        *PANEL_KEY, "cases_new", "cases_acc"
    )


def case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage growth in cumulative cases per province."""
    return with_totals(Inputs.read(spark, data_dir).daily).select(
        *PANEL_KEY, "cases_acc", "cases_inc"
    )


def window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling case sums over each province's last 7 and 14 reports, null for incomplete windows."""
    return with_totals(Inputs.read(spark, data_dir).daily).select(
        *PANEL_KEY, "cases_7", "cases_14"
    )


def filled_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling sums used for incidence, with incomplete windows filled with 0."""
    return window_sums(spark, data_dir).fillna(0)


def window_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7- and 14-day incidence per province and day."""
    return Inputs.read(spark, data_dir).panel.select(
        *PANEL_KEY, "cases_new", "incidence_7", "incidence_14"
    )


def published_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panel to CSV and read it back."""
    return PROVINCE_INCIDENCE.write(
        Inputs.read(spark, data_dir).panel, resolve_output_dir(spark, out_dir)
    )


def reporting_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct provinces in the panel."""
    return (
        Inputs.read(spark, data_dir)
        .panel.select("province_id", "province", "region_id", "region")
        .distinct()
    )


def read_trips_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip feed without its id columns, which no job relies on."""
    return trips.select_trip_columns(read_table(spark, data_dir, "province_flux"))


def trips_between_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inter-area trips in the feed."""
    return trips.filter_inter_area(read_trips_without_ids(spark, data_dir))


def get_internal_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intra-area trips in the feed."""
    return trips.filter_intra_area(read_trips_without_ids(spark, data_dir))


def inbound_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inter-area trips whose origin reported that day, with the origin's incidence."""
    return matrix.get_inbound_trips(*Inputs.read(spark, data_dir).matrix_inputs)


def join_panel_with_internal_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows that match an intra-area trip, with that trip's flux."""
    return matrix.get_destination_days(*Inputs.read(spark, data_dir).matrix_inputs)


def build_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format matrix by matching inbound trips to panel rows on destination and date."""
    return matrix.build_long_matrix(*Inputs.read(spark, data_dir).matrix_inputs)


def sorted_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix sorted by province name, date and origin."""
    return matrix.build_long_matrix(
        *Inputs.read(spark, data_dir).matrix_inputs, order=["province"]
    )


def origin_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix with one row per destination and day, and measures keyed by origin."""
    return matrix.build_map_matrix(*Inputs.read(spark, data_dir).matrix_inputs)


def get_matrix_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column of the exported matrix files to its origin and measure."""
    return origin_columns(build_matrix_rows(spark, data_dir))


def count_matrix_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in the matrix for each province."""
    return coverage.count_days(
        coverage.get_matrix_days(Inputs.read(spark, data_dir).trip_support)
    )


def get_median_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median day count, which the coverage report uses as its baseline."""
    return coverage.compute_median_days(count_matrix_days(spark, data_dir))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing labels: the formatted coverage report lines and the dated map title."""
    report = coverage.build_coverage_report(count_matrix_days(spark, data_dir))
    coverage_labels = report.select(lit("coverage").alias("kind"), "label")
    snapshot_date_df = municipal.get_first_snapshot_date(
        Inputs.read(spark, data_dir).municipal_rates
    )
    return coverage_labels.union(
        snapshot_date_df.select(lit("title"), municipal.map_title("fecha"))
    )


def round_trip_coverage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the coverage report to CSV and read it back."""
    report = coverage.build_coverage_report(count_matrix_days(spark, data_dir))
    return COVERAGE_REPORT.write(report, resolve_output_dir(spark, out_dir))


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal census with columns renamed to match the output schema."""
    return Inputs.read(spark, data_dir).municipalities


def join_snapshots_with_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join snapshot rows to the census to add municipality name and population."""
    inputs = Inputs.read(spark, data_dir)
    return municipal.with_census(inputs.table("municipal_cases"), inputs.municipalities)


def compute_cases_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's cases per capita, with its case count and population."""
    rates = Inputs.read(spark, data_dir).municipal_rates
    return rates.select("fecha", "codigo", "casos", "population", "incidence_rel")


def compute_cases_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's cases per 100,000, with its case count and population."""
    rates = Inputs.read(spark, data_dir).municipal_rates
    return rates.select("fecha", "codigo", "casos", "population", "incidence_100k")


def get_placeholder_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first municipal row's date string, which is used for the placeholder row."""
    return municipal.get_first_snapshot_date(
        Inputs.read(spark, data_dir).municipal_rates
    )


def build_rates_with_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal rates with the placeholder row, ready to be written."""
    return municipal.add_placeholder(Inputs.read(spark, data_dir).municipal_rates)


def get_municipal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six municipal metrics to long format."""
    return dashboard.unpivot_metrics(
        build_rates_with_placeholder(spark, data_dir),
        ["fecha", "codigo"],
        MUNICIPAL_METRICS,
    )


def join_rates_with_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join municipal rows from all snapshots to boundary features by municipality code."""
    features = with_properties(read_table(spark, data_dir, "municipal_boundaries"))
    return dashboard.with_boundaries(
        build_rates_with_placeholder(spark, data_dir), features
    )


def get_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's name for charts, using the spelling from its province with the lowest id."""
    provinces = reporting_provinces(spark, data_dir)
    return provinces.groupBy("region_id").agg(
        min_by("region", "province_id").alias("region")
    )


def get_area_panel(
    spark: SparkSession,
    data_dir: str,
    level: str = "region",
    area_id: int | None = None,
) -> DataFrame:
    """Filter the panel to the region or province with ``area_id``, defaulting to the one with the most cases."""
    inputs = Inputs.read(spark, data_dir)
    id_column = get_area_id_column(level)
    if area_id is None:
        totals = (
            inputs.daily.join(inputs.areas, "province_id")
            .groupBy(id_column)
            .agg(F.sum("cases_new").alias("cases"))
        )
        area_id, _ = totals.orderBy(desc("cases"), id_column).first() or (None, None)
    return inputs.panel.filter(col(id_column) == area_id)


def filter_regions_on_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to regions where at least one province reached the highest risk level."""
    panel = Inputs.read(spark, data_dir).panel
    alert_regions = (
        panel.filter(col("incidence_14") >= HIGHEST_ALERT)
        .select("region_id")
        .distinct()
    )
    return panel.join(alert_regions, "region_id", "left_semi").select(*panel.columns)


def get_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly means per region for the weeks that have data."""
    return dashboard.compute_weekly_means(Inputs.read(spark, data_dir).panel)


def get_gap_filled_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly means per region, with rows added for missing weeks."""
    return dashboard.fill_empty_weeks(get_weekly_means(spark, data_dir))


def get_default_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of the default line chart, labelled with the metric name."""
    selected_metrics = [dashboard.DEFAULT_LINE_METRIC]
    return dashboard.unpivot_metrics(
        get_gap_filled_weekly_means(spark, data_dir),
        ["region_id", "week_end"],
        PROVINCE_METRICS,
        selected_metrics,
    )


def union_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the regional line chart points with the municipal metrics, keeping duplicates."""
    regional_points = dashboard.unpivot_metrics(
        get_gap_filled_weekly_means(spark, data_dir), ["region"], PROVINCE_METRICS
    )
    municipal_points = (
        get_municipal_metrics(spark, data_dir)
        .drop("fecha")
        .withColumnRenamed("codigo", "area")
    )
    return regional_points.withColumnRenamed("region", "area").unionByName(
        municipal_points
    )
