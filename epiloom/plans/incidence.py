"""Jobs that build the province incidence panel and its derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import census, trends
from epiloom.operators.cases import (
    get_rejected_cases,
    require_valid_cases,
    sum_by_province_day,
)
from epiloom.operators.panel import build_calendar_panel, build_technique_panel
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.processed import PROVINCE_INCIDENCE
from epiloom.sources.sinks import write_quarantine
from epiloom.sources.tables import CASE_COUNTS, read_table
from epiloom.workspace import run_concurrently


def province_incidence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    census_year: int = census.CENSUS_YEAR,
) -> DataFrame:
    """Publish new and cumulative PCR cases, growth, and 7- and 14-day incidence by province and day.

    Rows with an unknown code or an invalid date are quarantined; with ``strict`` they fail the job.
    """
    inputs, out_dir = Inputs.read(spark, data_dir, census_year), resolve_output_dir(
        spark, out_dir
    )
    cases = inputs.table("daily_cases")
    if strict:
        require_valid_cases(cases, inputs.codes)
    panel, _ = run_concurrently(
        spark,
        lambda: PROVINCE_INCIDENCE.write(inputs.panel, out_dir),
        lambda: write_quarantine(
            get_rejected_cases(cases, inputs.codes), out_dir, "daily_cases"
        ),
    )
    return panel


def clean_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    census_year: int = census.CENSUS_YEAR,
) -> DataFrame:
    """Extract each province's population from the raw census, quarantining rows that cannot be parsed."""
    raw_census = read_table(spark, data_dir, "province_census")
    write_quarantine(
        census.get_unparseable_totals(raw_census, census_year),
        resolve_output_dir(spark, out_dir),
        "province_census",
    )
    return census.get_province_population(raw_census, census_year)


def census_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population by province and year, pivoted by sex, with the year-over-year change."""
    return census.census_trends(read_table(spark, data_dir, "province_census"))


def cases_by_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, cumulative and growth metrics for all six case counts, with each test technique's share."""
    inputs = Inputs.read(spark, data_dir)
    return build_technique_panel(
        sum_by_province_day(inputs.cases, inputs.codes, CASE_COUNTS)
    )


def calendar_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence over calendar windows on a gap-filled series, with each window's completeness."""
    inputs = Inputs.read(spark, data_dir)
    return build_calendar_panel(inputs.daily, inputs.areas)


def hierarchy_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases to region and country level, with population-weighted incidence."""
    inputs = Inputs.read(spark, data_dir)
    return trends.roll_up(inputs.panel, inputs.areas)


def alert_level_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods each province spent at each risk level, with their durations."""
    return trends.find_alert_periods(Inputs.read(spark, data_dir).panel)


def daily_incidence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by 14-day incidence each day, nationally and within their region."""
    inputs = Inputs.read(spark, data_dir)
    return trends.compute_daily_ranks(inputs.panel)


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of 14-day incidence across provinces for fan charts and colour scales."""
    return trends.compute_daily_quantiles(Inputs.read(spark, data_dir).panel)


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's week-over-week case trend and doubling time."""
    return trends.doubling_time(Inputs.read(spark, data_dir).panel)


def wave_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the peaks of each province's epidemic waves and the troughs between them."""
    return trends.wave_peaks(Inputs.read(spark, data_dir).panel)


def case_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier daily counts relative to a province's recent baseline, such as backlogs and large corrections."""
    return trends.case_spikes(Inputs.read(spark, data_dir).panel)


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend for every province and week, and project it a week ahead."""
    return trends.fit_growth_rates(Inputs.read(spark, data_dir).panel)
