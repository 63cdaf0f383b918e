"""File ingestion and incremental update jobs. Rerunning with the same ``out_dir`` resumes from stored state."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from epiloom.functions.dates import parse_day_first_date
from epiloom.incremental.counts import RevisedCounts
from epiloom.incremental.feeds import get_initial_batch_label
from epiloom.incremental.files import FileLoader
from epiloom.incremental.matrix import IncrementalMatrix
from epiloom.incremental.panel import IncrementalPanel
from epiloom.incremental.snapshots import LatestSnapshots
from epiloom.operators.panel import PANEL_KEY
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources import deliveries
from epiloom.sources.tables import read_table


def ingest_case_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new case files, mapping columns by position, and report each line's status."""
    return _ingest(spark, data_dir, out_dir, deliveries.CASES)


def ingest_flux_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new trip files, mapping columns by each file's header, and report each line's status."""
    return _ingest(spark, data_dir, out_dir, deliveries.FLUX)


def ingest_municipal_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new municipal files, preserving any extra columns, and report each line's status."""
    return _ingest(spark, data_dir, out_dir, deliveries.MUNICIPAL)


def weekly_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the stored panel with any changes to the case feed and its revisions."""
    inputs = Inputs.read(spark, data_dir)
    panel = IncrementalPanel(
        f"{resolve_output_dir(spark, out_dir)}/revised_panel",
        inputs.codes,
        inputs.areas,
    )
    panel.add_cases(inputs.table("daily_cases"), "initial")
    panel.apply_revisions(inputs.table("daily_cases"), inputs.table("case_revisions"))
    return panel.read()


def append_new_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered case files into the stored panel; ``is_new`` flags days added since the initial load."""
    inputs = Inputs.read(spark, data_dir)
    panel = IncrementalPanel(
        f"{resolve_output_dir(spark, out_dir)}/extended_panel",
        inputs.codes,
        inputs.areas,
    )
    panel.add_cases(
        inputs.table("daily_cases"),
        get_initial_batch_label(panel.store, inputs.table("daily_cases")),
    )
    panel.add_files(inputs.table("landed_lines"))
    initial_keys = panel.read_initial().select(*PANEL_KEY, lit(True).alias("existed"))
    current_df = panel.read()
    return current_df.join(initial_keys, PANEL_KEY, "left").select(
        *current_df.columns, col("existed").isNull().alias("is_new")
    )


def refresh_mobility_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply revisions, then delivered files, keeping the stored panel, matrix and coverage report in sync."""
    inputs = Inputs.read(spark, data_dir, aliases=aliases)
    feeds = inputs.table("daily_cases"), inputs.table("province_flux")
    matrix = IncrementalMatrix(
        f"{resolve_output_dir(spark, out_dir)}/refreshed_matrix",
        inputs.codes,
        inputs.areas,
        *feeds,
    )
    matrix.start()
    matrix.refresh(revisions=inputs.table("case_revisions"))
    matrix.refresh(landed=inputs.table("landed_lines"))
    return matrix.matrix_with_states()


def upsert_case_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored daily counts in two batches: earlier releases, then the latest."""
    counts = RevisedCounts(
        spark, f"{resolve_output_dir(spark, out_dir)}/revised_counts"
    )
    counts.initialize(read_table(spark, data_dir, "daily_cases"))
    for batch in _split_by_latest_date(
        read_table(spark, data_dir, "case_revisions"), to_date("published_at")
    ):
        counts.merge(batch)
    return counts.read()


def municipal_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert earlier snapshots, then the most recent, into a table of the latest counts per municipality."""
    inputs = Inputs.read(spark, data_dir)
    latest_snapshots = LatestSnapshots(
        f"{resolve_output_dir(spark, out_dir)}/municipal_latest", inputs.municipalities
    )
    for batch in _split_by_latest_date(
        inputs.table("municipal_cases"), parse_day_first_date("fecha")
    ):
        latest_snapshots.merge(batch)
    return latest_snapshots.read()


def _ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: deliveries.DeliveryFormat,
) -> DataFrame:
    loader = FileLoader(spark, f"{resolve_output_dir(spark, out_dir)}/deliveries")
    loader.load(read_table(spark, data_dir, "landed_lines"), only=kind)
    return loader.line_report(kind)


def _split_by_latest_date(df: DataFrame, date: Column) -> list[DataFrame]:
    is_latest = date.eqNullSafe(lit(df.agg(F.max(date)).first()[0]))
    return [df.filter(~is_latest), df.filter(is_latest)]
