"""Incrementally maintain the province panel table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from epiloom.incremental.files import (
    LOADED_FILES,
    REJECTED_LINES,
    build_file_audit,
    filter_unloaded_lines,
)
from epiloom.operators.cases import (
    aggregate_daily_pcr,
    parse_case_dates,
    get_rejected_cases,
)
from epiloom.operators.panel import (
    PANEL_KEY,
    compute_panel_upserts,
    build_province_panel,
)
from epiloom.operators.revisions import apply_pcr_revisions
from epiloom.sources import deliveries
from epiloom.sources.processed import PROVINCE_INCIDENCE
from epiloom.sources.store import Store, Table, build_changeset
from epiloom.sources.tables import SCHEMAS
from epiloom.workspace import materialize

# The panel is hash-partitioned by province so that a batch reads only the partitions it needs.
N_PARTITIONS = 16
PANEL = Table(
    "panel",
    f"{PROVINCE_INCIDENCE.schema}, part int",
    key=["part", *PANEL_KEY],
    partition_by=["part"],
)
REJECTED_ROWS = Table("rejected_rows", f"{SCHEMAS['daily_cases']}, reason string")


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add the ``part`` partition column, derived from a hash of ``province_id``."""
    return df.withColumn("part", pmod(F.hash("province_id"), lit(N_PARTITIONS)))


def get_invalid_case_lines(parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """Return delivered case lines that failed validation or have an unknown code."""
    unmatched = parsed.filter(col("status") == deliveries.OK).join(
        codes, "code", "left_anti"
    )
    return deliveries.rejected(
        parsed.unionByName(unmatched.withColumn("status", lit("unknown_code")))
    )


class IncrementalPanel:
    """Maintain the panel for the populated ``areas`` as cases are added or revised."""

    def __init__(self, path: str, codes: DataFrame, areas: DataFrame):
        self.store = Store(codes.sparkSession, path)
        self._codes = codes
        self._areas = areas

    def read(self) -> DataFrame:
        """Return the current panel."""
        return self.store.read(PANEL).drop("part")

    def read_initial(self) -> DataFrame:
        """Return the panel as of the initial load."""
        return self.store.read(PANEL, n_batches=1).drop("part")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current panel partitions containing the provinces in ``df``, pruning all others."""
        partition_ids = with_partition_id(df).agg(collect_set("part")).first()[0]
        return (
            self.store.read(PANEL).filter(col("part").isin(partition_ids)).drop("part")
        )

    def add_cases(self, cases: DataFrame, label: str) -> None:
        """Add raw feed rows to the case counts, skipping the batch if its ``label`` is already committed."""
        if not self.store.has_batch(label):
            rejected = get_rejected_cases(cases, self._codes)
            self.store.commit(
                {
                    PANEL: self._additions(parse_case_dates(cases)),
                    REJECTED_ROWS: rejected,
                },
                label,
            )

    def add_files(self, landed: DataFrame) -> None:
        """Add delivered case files to the case counts, skipping files that are already loaded."""
        lines = filter_unloaded_lines(deliveries.CASES.lines(landed), self.store)
        if lines.isEmpty():
            return
        parsed = materialize(deliveries.CASES.parse(lines))
        self.store.commit(
            {
                PANEL: self._additions(deliveries.get_valid_rows(parsed)),
                REJECTED_LINES: get_invalid_case_lines(parsed, self._codes),
                LOADED_FILES: build_file_audit(lines, parsed),
            }
        )

    def apply_revisions(self, cases: DataFrame, revisions: DataFrame) -> None:
        """Recompute the panel from the revised feed and write only the changed rows.

        Both arguments are complete feeds, and either may have gained or lost rows since the last run.
        """
        daily = apply_pcr_revisions(
            parse_case_dates(cases), parse_case_dates(revisions), self._codes
        )
        recomputed = with_partition_id(build_province_panel(daily, self._areas))
        self.store.commit(
            {PANEL: build_changeset(self.store.read(PANEL), recomputed, PANEL.key)}
        )

    def _additions(self, parsed_cases: DataFrame) -> DataFrame:
        daily = aggregate_daily_pcr(parsed_cases, self._codes)
        if self.store.is_empty:
            return with_partition_id(build_province_panel(daily, self._areas))
        daily = materialize(daily)
        return with_partition_id(
            compute_panel_upserts(self.read_near(daily), daily, self._areas)
        )
