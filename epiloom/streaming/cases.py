"""Streaming jobs that consume case reports or their revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from epiloom.functions.dates import days_between
from epiloom.incremental.counts import RevisedTotals
from epiloom.incremental.panel import IncrementalPanel
from epiloom.operators.cases import parse_case_dates, sum_by_province_day
from epiloom.sources.store import Store, Table, build_changeset
from epiloom.streaming.runner import StreamJob
from epiloom.workspace import materialize

EPISODES = Table(
    "episodes",
    "province_id bigint, start_date date, end_date date, n_reports bigint, cases bigint",
    key=["province_id", "start_date"],
)
# Any batch can change the lag of every province, so each batch writes a full snapshot.
FEED_STATUS = Table(
    "feed_status",
    "province_id bigint, n_reports bigint, last_date date, days_behind bigint, silent boolean",
    key=["province_id"],
    snapshot_every=1,
)


class LivePanel(StreamJob):
    """Maintains the province panel. A late record updates its own date and all later dates for its province."""

    def __init__(self, path: str, codes: DataFrame, areas: DataFrame):
        self._panel = IncrementalPanel(path, codes, areas)
        self.store = self._panel.store

    def apply(self, batch: DataFrame, label: str) -> None:
        self._panel.add_cases(batch, label)

    def read(self) -> DataFrame:
        return self._panel.read()


class LiveTotals(StreamJob):
    """Maintains weekly totals per province, initialized from ``cases`` and updated from a stream of revisions."""

    def __init__(self, path: str, codes: DataFrame, cases: DataFrame):
        self._totals = RevisedTotals(path, codes)
        self._totals.initialize(cases)
        self.store = self._totals.store

    def apply(self, batch: DataFrame, label: str) -> None:
        self._totals.merge(batch, label)

    def read(self) -> DataFrame:
        return self._totals.weekly_totals()


class TransmissionEpisodes(StreamJob):
    """Sessionizes positive reports at most ``max_gap_days`` apart into episodes, which a late report may merge.

    Episodes are the only state: each new date starts as a one-day episode and is merged with the stored ones.
    """

    def __init__(self, path: str, codes: DataFrame, max_gap_days: int = 3):
        self.store = Store(codes.sparkSession, path)
        self._codes = codes
        self._max_gap_days = max_gap_days

    def apply(self, batch: DataFrame, label: str) -> None:
        reports = (
            parse_case_dates(batch)
            .filter(col("pcr") > 0)
            .withColumn("n_reports", lit(1))
        )
        daily_episodes = sum_by_province_day(
            reports, self._codes, ["n_reports", "pcr"]
        ).select(
            "province_id",
            col("date").alias("start_date"),
            col("date").alias("end_date"),
            "n_reports",
            col("pcr").alias("cases"),
        )
        incoming = materialize(merge_episodes(daily_episodes, self._max_gap_days))
        stored = self.read().join(incoming, "province_id", "left_semi")
        merged = merge_episodes(stored.unionByName(incoming), self._max_gap_days)
        self.store.commit(
            {EPISODES: build_changeset(stored, merged, EPISODES.key)}, label
        )

    def read(self) -> DataFrame:
        return self.store.read(EPISODES)


def merge_episodes(episodes: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each province's episodes that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy("province_id").orderBy("start_date")
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = coalesce(
        datediff("start_date", max_prior_end) > max_gap_days, lit(True)
    )
    return (
        episodes.withColumn(
            "start_date", F.max(when(is_new_episode, col("start_date"))).over(window)
        )
        .groupBy("province_id", "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            F.sum("n_reports").alias("n_reports"),
            F.sum("cases").alias("cases"),
        )
    )


class FeedMonitor(StreamJob):
    """Flags provinces that lag the latest report from any province by ``silent_after_days`` or more."""

    def __init__(
        self,
        path: str,
        codes: DataFrame,
        provinces: DataFrame,
        silent_after_days: int = 3,
    ):
        self.store = Store(codes.sparkSession, path)
        self._codes = codes
        self._provinces = provinces
        self._silent_after_days = silent_after_days

    def apply(self, batch: DataFrame, label: str) -> None:
        incoming = (
            parse_case_dates(batch)
            .groupBy("code")
            .agg(count("*").alias("n_reports"), F.max("date").alias("last_date"))
        )
        status = self._status(
            self.read().unionByName(
                incoming.join(self._codes, "code"), allowMissingColumns=True
            )
        )
        self.store.commit({FEED_STATUS: status}, label)

    def read(self) -> DataFrame:
        stored = self.store.read(FEED_STATUS)
        return self._status(stored) if self.store.is_empty else stored

    def _status(self, stats: DataFrame) -> DataFrame:
        all_provinces = self._provinces.select("province_id", lit(0).alias("n_reports"))
        totals = (
            stats.unionByName(all_provinces, allowMissingColumns=True)
            .groupBy("province_id")
            .agg(
                F.sum("n_reports").alias("n_reports"),
                F.max("last_date").alias("last_date"),
            )
        )
        with_lag = totals.withColumn(
            "days_behind",
            days_between(stats.agg(F.max("last_date")).scalar(), "last_date"),
        )
        return with_lag.withColumn(
            "silent", coalesce(col("days_behind") >= self._silent_after_days, lit(True))
        )
