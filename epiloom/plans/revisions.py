"""Jobs that track case count revisions and measure their impact."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import revisions
from epiloom.operators.panel import compare_panels, build_province_panel
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.sinks import write_table


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows whose daily cases or 14-day incidence change after applying revisions."""
    inputs = Inputs.read(spark, data_dir)
    revised_cases = revisions.apply_pcr_revisions(
        inputs.cases, inputs.revisions, inputs.codes
    )
    return compare_panels(
        inputs.panel, build_province_panel(revised_cases, inputs.areas)
    )


def case_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every published version of each revised count with its validity period (SCD Type 2)."""
    history = revisions.build_version_history(Inputs.read(spark, data_dir).revisions)
    return write_table(history, f"{resolve_output_dir(spark, out_dir)}/case_versions")


def cases_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time 14-day case count for each release, alongside its final value."""
    inputs = Inputs.read(spark, data_dir)
    return revisions.compute_point_in_time_counts(inputs.cases, inputs.revisions)


def revision_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much case counts are still revised after a delay of one, two or more weeks."""
    inputs = Inputs.read(spark, data_dir)
    return revisions.compute_delay_profile(
        inputs.cases, revisions.build_version_history(inputs.revisions)
    )
