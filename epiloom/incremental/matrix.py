"""Incrementally maintain the panel, mobility matrix and coverage report with atomic commits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, when

from epiloom.errors import DataQualityError
from epiloom.functions.columns import first_matching_label
from epiloom.functions.frames import repartition_by_key_range
from epiloom.incremental.feeds import rows_checksum
from epiloom.incremental.files import (
    LOADED_FILES,
    REJECTED_LINES,
    TABLES_BY_KIND,
    build_file_audit,
    filter_unloaded_lines,
)
from epiloom.incremental.panel import get_invalid_case_lines
from epiloom.operators import coverage
from epiloom.operators.cases import (
    aggregate_daily_pcr,
    parse_case_dates,
    get_rejected_cases,
)
from epiloom.operators.matrix import (
    deduplicate_trips,
    build_long_matrix,
    pack_panel_weeks,
)
from epiloom.operators.panel import PANEL_KEY, build_province_panel
from epiloom.operators.revisions import apply_pcr_revisions
from epiloom.sources import deliveries, processed
from epiloom.sources.store import DELETED, Store, Table, build_changeset
from epiloom.sources.tables import SCHEMAS
from epiloom.workspace import (
    materialize,
    materialize_all,
    shuffle_cleanup,
    scratch_scope,
)

PANEL = Table("panel", processed.PROVINCE_INCIDENCE.schema, key=["date"], grouped=True)
MATRIX = Table(
    "matrix", processed.MOBILITY_INCIDENCE.schema, key=["date"], grouped=True
)
COVERAGE = Table("coverage", processed.COVERAGE_REPORT.schema, key=["province"])
REVISIONS = Table("revisions", SCHEMAS["case_revisions"], distinct=True)
REJECTED_ROWS = Table(
    "rejected_rows", f"{SCHEMAS['case_revisions']}, reason string", distinct=True
)
TRIP_CHECKSUMS = Table("trip_digests", "date date, digest string", key=["date"])

_TRIP_COLUMNS = ("trip_date", "province_origin", "province_destination", "flux")
_ROW_KEY = ("province", "date", "origin")
# Label for batches that contain all panel and matrix rows for each date they cover.
_WHOLE_DATES = "whole-dates"


class IncrementalMatrix:
    """Maintain the panel, matrix and coverage report from ``cases``, ``trips`` and later revisions and files.

    Revisions and accepted lines are persisted, so results do not depend on their order or batching. A refresh
    commits them atomically with the three output tables, overwriting the matrix only for dates where the
    panel or trips differ from the stored state. This also picks up changes to the source feeds.
    """

    def __init__(
        self,
        path: str,
        codes: DataFrame,
        areas: DataFrame,
        cases: DataFrame,
        trips: DataFrame,
    ):
        self.store = Store(codes.sparkSession, path)
        if not self.store.is_empty and not self.store.has_batch(_WHOLE_DATES):
            raise DataQualityError(
                f"{path} does not hold the matrix by whole dates; use a new folder"
            )
        self._codes = codes
        self._areas = areas
        self._cases = cases
        self._trips = trips

    def start(self) -> None:
        """Run the initial load from the source feeds if the store is empty."""
        if self.store.is_empty:
            self.refresh()

    def refresh(
        self, revisions: DataFrame | None = None, landed: DataFrame | None = None
    ) -> None:
        """Apply case ``revisions`` and load any new case and trip files from ``landed``."""
        with scratch_scope(self.store.spark), shuffle_cleanup(self.store.spark):
            self._commit_news(revisions, landed)

    def matrix_with_states(self) -> DataFrame:
        """Return the matrix with a ``row_state`` (new, changed or same) relative to the initial load."""
        initial = self.store.read(MATRIX, n_batches=1)
        current = self.store.read(MATRIX)
        combined = initial.withColumn("is_current", lit(False)).union(
            current.withColumn("is_current", lit(True))
        )
        values = struct(*(name for name in current.columns if name not in _ROW_KEY))
        window = (
            Window.partitionBy(*_ROW_KEY)
            .orderBy("is_current")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        initial_values = first(when(~col("is_current"), values)).over(window)
        paired = (
            repartition_by_key_range(combined, *_ROW_KEY)
            .withColumn("first", initial_values)
            .filter("is_current")
        )
        state = first_matching_label(
            {"new": col("first").isNull(), "same": values.eqNullSafe(col("first"))},
            "changed",
        )
        return paired.select(*current.columns, state.alias("row_state"))

    def _commit_news(
        self, revisions: DataFrame | None, landed: DataFrame | None
    ) -> None:
        incoming = {} if revisions is None else {REVISIONS: revisions}
        if landed is not None:
            incoming |= self._new_files(landed)
        log_tables = (
            REVISIONS,
            TABLES_BY_KIND[deliveries.CASES],
            TABLES_BY_KIND[deliveries.FLUX],
        )
        all_revisions, case_lines, trip_lines = (
            self._with_news(table, incoming) for table in log_tables
        )
        trips = self._trips.select(*_TRIP_COLUMNS).union(
            trip_lines.select("date", "origin", "destination", "flux")
        )
        panel, checksums = materialize_all(
            self._panel(all_revisions, case_lines),
            trips.groupBy(col("trip_date").alias("date"))
            .agg(rows_checksum(*_TRIP_COLUMNS))
            .dropna(),
        )
        checksum_changes = self._changes(TRIP_CHECKSUMS, checksums)
        panel_changes = build_changeset(self.store.read(PANEL), panel, PANEL_KEY)
        affected_dates = materialize(
            panel_changes.select("date")
            .union(checksum_changes.select("date"))
            .distinct()
        )
        province_dates = self._stage_dates(trips, panel, affected_dates)
        coverage_changes = self._changes(
            COVERAGE,
            coverage.build_coverage_report(coverage.count_days(province_dates)),
        )
        changes = {
            **incoming,
            TRIP_CHECKSUMS: checksum_changes,
            COVERAGE: coverage_changes,
        }
        case_rows = all_revisions.unionByName(self._cases, allowMissingColumns=True)
        changes[REJECTED_ROWS] = get_rejected_cases(case_rows, self._codes)
        self.store.commit(changes, _WHOLE_DATES, staged=[PANEL, MATRIX])

    def _new_files(self, landed: DataFrame) -> dict[Table, DataFrame]:
        lines = filter_unloaded_lines(
            deliveries.CASES.lines(landed).union(deliveries.FLUX.lines(landed)),
            self.store,
        )
        cases, trips = materialize_all(
            deliveries.CASES.parse(lines), deliveries.FLUX.parse(lines)
        )
        return {
            TABLES_BY_KIND[deliveries.CASES]: deliveries.get_valid_rows(cases),
            TABLES_BY_KIND[deliveries.FLUX]: deliveries.get_valid_rows(trips),
            REJECTED_LINES: get_invalid_case_lines(cases, self._codes).union(
                deliveries.rejected(trips)
            ),
            LOADED_FILES: build_file_audit(lines, cases, trips),
        }

    def _with_news(
        self, table: Table, incoming: Mapping[Table, DataFrame]
    ) -> DataFrame:
        stored = self.store.read(table)
        return (
            stored.union(table.conform(incoming[table]))
            if table in incoming
            else stored
        )

    def _panel(self, revisions: DataFrame, case_lines: DataFrame) -> DataFrame:
        """Build the panel. Delivered lines are always additive, so they are summed in after revisions are applied."""
        revised = apply_pcr_revisions(
            parse_case_dates(self._cases), parse_case_dates(revisions), self._codes
        )
        combined = revised.union(
            aggregate_daily_pcr(case_lines, self._codes)
        ).repartition("province_id")
        return build_province_panel(
            combined.groupBy(*PANEL_KEY).agg(F.sum("cases_new").alias("cases_new")),
            self._areas,
        )

    def _stage_dates(
        self, trips: DataFrame, panel: DataFrame, affected_dates: DataFrame
    ) -> DataFrame:
        """Stage panel and matrix overwrites for ``affected_dates``; return all (province, date) pairs in the matrix."""
        dates = [row.date for row in affected_dates.collect()]
        is_affected = col("date").isin(dates)
        affected_trips = deduplicate_trips(trips.filter(col("trip_date").isin(dates)))
        recomputed = build_long_matrix(
            *materialize_all(
                affected_trips, pack_panel_weeks(panel.filter(is_affected))
            )
        )
        # Write a tombstone per date so that dates with no remaining rows are overwritten too.
        tombstones = affected_dates.withColumn(DELETED, lit(True))
        _, staged_matrix = self.store.stage(
            {
                table: df.withColumn(DELETED, lit(False)).unionByName(
                    tombstones, allowMissingColumns=True
                )
                for table, df in {
                    PANEL: panel.filter(is_affected),
                    MATRIX: recomputed,
                }.items()
            }
        )
        return (
            self.store.read(MATRIX)
            .filter(~is_affected)
            .union(staged_matrix)
            .select("province", "date")
            .dropna()
            .distinct()
        )

    def _changes(self, table: Table, recomputed: DataFrame) -> DataFrame:
        return (
            recomputed
            if self.store.is_empty
            else build_changeset(self.store.read(table), recomputed, table.key)
        )
