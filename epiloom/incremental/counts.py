"""Daily counts by code and weekly province totals, updated incrementally as revisions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epiloom.functions.dates import week_end
from epiloom.incremental.feeds import get_initial_batch_label
from epiloom.operators.cases import (
    parse_case_dates,
    sum_by_code_day,
    get_invalid_key_cases,
)
from epiloom.operators.revisions import CASE_KEY, revision_order, get_latest_revisions
from epiloom.sources.store import DELETED, Store, Table, filter_newer_rows
from epiloom.sources.tables import CASE_COUNTS, SCHEMAS
from epiloom.workspace import materialize

# Withdrawn keys are kept as tombstones so that a late-arriving older revision cannot restore them.
COUNTS = Table(
    "counts",
    f"code string, date date, {', '.join(f'{name} bigint' for name in CASE_COUNTS)}, "
    "revision_id bigint, published_at timestamp_ntz, withdrawn boolean",
    key=CASE_KEY,
)
REJECTED_ROWS = Table(
    "rejected_rows", f"{SCHEMAS['case_revisions']}, reason string", distinct=True
)
WEEKLY_TOTALS = Table(
    "weekly_totals",
    "province_id bigint, week_end date, pcr bigint, total bigint, n_revised bigint, n_rows bigint",
    key=["province_id", "week_end"],
)


class RevisedCounts:
    """Counts keyed by code and day, with idempotent, order-independent upserts of revisions."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def read(self) -> DataFrame:
        """Return the current, non-withdrawn counts with the ``revision_id`` that last updated each."""
        return (
            self.store.read(COUNTS)
            .filter(~col("withdrawn"))
            .drop("published_at", "withdrawn")
        )

    def initialize(self, cases: DataFrame) -> None:
        """Load the unrevised feed if the store is empty; raise if it was initialized from a different feed."""
        label = get_initial_batch_label(self.store, cases)
        if self.store.is_empty:
            revision_defaults = {
                "revision_id": lit(None),
                "published_at": lit(None),
                "withdrawn": lit(False),
            }
            counts = sum_by_code_day(parse_case_dates(cases), CASE_COUNTS)
            self._commit(
                counts.withColumns(revision_defaults),
                get_invalid_key_cases(cases).withColumns(revision_defaults),
                label,
            )

    def merge(self, revisions: DataFrame, label: str | None = None) -> None:
        """Upsert revisions newer than the stored rows. Skip the batch if ``label`` is already committed."""
        if not self.store.has_batch(label):
            latest_revisions = get_latest_revisions(parse_case_dates(revisions)).fillna(
                0, CASE_COUNTS
            )
            updates = filter_newer_rows(
                latest_revisions, self.store.read(COUNTS), CASE_KEY, revision_order()
            )
            self._commit(updates, get_invalid_key_cases(revisions), label)

    def _commit(
        self, counts: DataFrame, rejected: DataFrame, label: str | None
    ) -> None:
        self.store.commit({COUNTS: counts, REJECTED_ROWS: rejected}, label)


class RevisedTotals(RevisedCounts):
    """Revised counts with incrementally maintained totals by province and week."""

    def __init__(self, path: str, codes: DataFrame):
        super().__init__(codes.sparkSession, path)
        self._codes = codes

    def weekly_totals(self) -> DataFrame:
        """Return the totals for each province and week with at least one non-withdrawn count."""
        return self.store.read(WEEKLY_TOTALS).drop("n_rows")

    def _commit(
        self, counts: DataFrame, rejected: DataFrame, label: str | None
    ) -> None:
        """Commit the batch, updating weekly totals by adding the new rows and subtracting the rows they replace."""
        counts = materialize(COUNTS.conform(counts))
        replaced = self.store.read(COUNTS).join(counts, CASE_KEY, "left_semi")
        deltas = self._contributions(counts, 1).unionByName(
            self._contributions(replaced, -1)
        )
        affected_keys = counts.join(self._codes, "code").select(
            "province_id", week_end()
        )
        previous_totals = self.store.read(WEEKLY_TOTALS).join(
            affected_keys, WEEKLY_TOTALS.key, "left_semi"
        )
        sums = [
            F.sum(name).alias(name) for name in ("pcr", "total", "n_revised", "n_rows")
        ]
        totals = (
            previous_totals.unionByName(deltas).groupBy(*WEEKLY_TOTALS.key).agg(*sums)
        )
        totals = totals.withColumn(DELETED, col("n_rows") == 0)
        self.store.commit(
            {COUNTS: counts, REJECTED_ROWS: rejected, WEEKLY_TOTALS: totals}, label
        )

    def _contributions(self, counts: DataFrame, sign: int) -> DataFrame:
        return (
            counts.filter(~col("withdrawn"))
            .join(self._codes, "code")
            .select(
                "province_id",
                week_end(),
                (sign * col("pcr")).alias("pcr"),
                (sign * col("total")).alias("total"),
                (sign * col("revision_id").isNotNull().cast("long")).alias("n_revised"),
                lit(sign).alias("n_rows"),
            )
        )
