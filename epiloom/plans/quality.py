"""Data quality jobs for input validation, coverage and reconciliation."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import coverage, validation
from epiloom.operators.cases import sum_by_province_day
from epiloom.operators.municipal import get_cumulative_cases, reconcile_with_panel
from epiloom.operators.names import resolve_names
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.sinks import write_quarantine, write_table
from epiloom.workspace import run_concurrently


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and quarantine raw rows that would fail a job, be dropped by a join or distort a result."""
    inputs, out_dir = Inputs.read(spark, data_dir), resolve_output_dir(spark, out_dir)

    def quarantine_and_report(audit: validation.AuditResult) -> DataFrame:
        return replace(
            audit,
            failures=write_quarantine(audit.failures, out_dir, f"{audit.table}_rules"),
        ).report()

    reports = run_concurrently(
        spark,
        lambda: quarantine_and_report(
            validation.audit_cases(inputs.table("daily_cases"), inputs.codes)
        ),
        lambda: quarantine_and_report(
            validation.audit_trips(inputs.table("province_flux"), inputs.provinces)
        ),
        lambda: quarantine_and_report(
            validation.audit_snapshots(
                inputs.table("municipal_cases"), inputs.municipalities
            )
        ),
    )
    return write_table(reduce(DataFrame.union, reports), f"{out_dir}/validation_report")


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each province's days in the mobility matrix and flag counts that differ from the median."""
    matrix_days = coverage.get_matrix_days(Inputs.read(spark, data_dir).trip_support)
    return coverage.build_coverage_report(coverage.count_days(matrix_days))


def matrix_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why province-days in the panel are missing from the mobility matrix."""
    return coverage.get_dropped_rows(Inputs.read(spark, data_dir).trip_support)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with missing case reports for each province."""
    inputs = Inputs.read(spark, data_dir)
    return coverage.reporting_gaps(
        sum_by_province_day(inputs.cases, inputs.codes), inputs.provinces
    )


def resolve_trip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled location names in the trip feed to official province names."""
    inputs = Inputs.read(spark, data_dir)
    return resolve_names(inputs.table("province_flux"), inputs.provinces)


def municipal_province_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile summed municipal cases with the province's cumulative count at each snapshot."""
    inputs = Inputs.read(spark, data_dir)
    return reconcile_with_panel(
        get_cumulative_cases(inputs.snapshots, inputs.municipalities), inputs.panel
    )
