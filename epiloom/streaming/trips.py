"""Streaming jobs that consume trips. Each batch reads stored trips only for the days or weeks it covers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lit,
    when,
)

from epiloom.functions.dates import week_end
from epiloom.functions.frames import (
    repartition_by_key_range,
    skew_join,
    estimate_task_count,
)
from epiloom.operators.cases import aggregate_daily_pcr, parse_case_dates
from epiloom.operators.trips import LINK_KEY, filter_inter_area, weekly_trips
from epiloom.operators.weeks import (
    aggregate_by_day,
    count_non_null_days,
    day_accessor,
    pack_weeks,
    unpack_weeks,
    sum_over_week,
)
from epiloom.sources.store import Store, Table
from epiloom.sources.tables import SCHEMAS
from epiloom.streaming.runner import StreamJob, build_date_filter

_WEEK_PARTITION_COLUMNS = ["week_end"]
DISTINCT_ROWS = Table(
    "rows",
    f"{SCHEMAS['province_flux']}, week_end date",
    partition_by=_WEEK_PARTITION_COLUMNS,
    sort_by=["trip_date"],
    rebalance=False,
)
UNDATED_ROWS = Table("rejected_rows", f"{SCHEMAS['province_flux']}, reason string")
# Several batches may write the same week. For each day, readers take the maximum flux and the sum of cases.
_WEEKLY_TRIPS_SCHEMA = (
    "week_end date, origin string, destination string, flux array<double>"
)
TRIP_LOG = Table(
    "trips",
    _WEEKLY_TRIPS_SCHEMA,
    partition_by=_WEEK_PARTITION_COLUMNS,
    sort_by=LINK_KEY,
    rebalance=False,
)
TRIP_UPSERTS = Table(
    "raised_trips",
    f"{TRIP_LOG.schema}, inflow double, n_trips bigint",
    partition_by=_WEEK_PARTITION_COLUMNS,
)
CASE_LOG = Table(
    "cases",
    "week_end date, origin string, population bigint, cases_new array<bigint>",
    partition_by=_WEEK_PARTITION_COLUMNS,
)
WINDOWS = Table(
    "windows",
    "destination string, window_end date, inflow double, n_trips bigint, peak_flux double",
    key=["destination", "window_end"],
)
PRESSURE = Table(
    "pressure",
    "destination string, date date, n_origins bigint, inflow double, pressure double",
    key=["destination", "date"],
)


class DistinctTrips(StreamJob):
    """Deduplicates the trip feed, however late duplicates arrive, and rejects rows with a null date."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def apply(self, batch: DataFrame, label: str) -> None:
        has_null_date = col("trip_date").isNull()
        stored = self.read_near(batch).withColumn("stored", lit(True))
        combined = batch.filter(~has_null_date).unionByName(
            stored, allowMissingColumns=True
        )
        # A single null-safe aggregation deduplicates both within the batch and against the stored rows.
        grouped = repartition_by_key_range(
            combined, "trip_date", "province_origin", "province_destination"
        ).groupBy(*batch.columns)
        new_trips = grouped.agg(count("stored").alias("n_stored")).filter(
            col("n_stored") == 0
        )
        new_trips = new_trips.withColumn("week_end", week_end("trip_date"))
        rejected = batch.filter(has_null_date).withColumn("reason", lit("null_date"))
        self.store.commit({DISTINCT_ROWS: new_trips, UNDATED_ROWS: rejected}, label)

    def read(self) -> DataFrame:
        return self.store.read(DISTINCT_ROWS).drop("week_end")

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read the stored rows for the dates in ``batch``, pruning partitions by week."""
        dates, weeks = batch.agg(
            collect_set("trip_date"), collect_set(week_end("trip_date"))
        ).first()
        pruned = self.store.read(DISTINCT_ROWS).filter(col("week_end").isin(weeks))
        return pruned.filter(col("trip_date").isin(dates)).drop("week_end")


class SlidingInflow(StreamJob):
    """Aggregates inflow per destination over sliding windows of ``n_weeks`` weeks, ending each Sunday."""

    def __init__(self, spark: SparkSession, path: str, n_weeks: int = 2):
        self.store = Store(spark, path)
        self._n_weeks = n_weeks

    def apply(self, batch: DataFrame, label: str) -> None:
        stored = self.store.read(TRIP_UPSERTS).filter(
            build_date_filter(batch.select(week_end("trip_date")), "week_end")
        )
        (upserts,) = self.store.stage({TRIP_UPSERTS: get_trip_upserts(batch, stored)})
        window_ends = array(
            *(date_add("week_end", 7 * week) for week in range(self._n_weeks))
        )
        deltas = upserts.withColumn("window_end", explode(window_ends)).withColumn(
            "peak_flux", array_max("flux")
        )
        stored_windows = self.read().filter(build_date_filter(deltas, "window_end"))
        windows = (
            stored_windows.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*WINDOWS.key)
            .agg(
                F.sum("inflow").alias("inflow"),
                F.sum("n_trips").alias("n_trips"),
                F.max("peak_flux").alias("peak_flux"),
                count("week_end").alias("n_gains"),
            )
        )
        self.store.commit(
            {WINDOWS: windows.filter(col("n_gains") > 0)}, label, staged=[TRIP_UPSERTS]
        )

    def read(self) -> DataFrame:
        return self.store.read(WINDOWS)


def get_trip_upserts(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return weekly trips where ``feed`` adds or increases a daily flux, with ``inflow`` and ``n_trips`` deltas."""
    existing = stored.select(
        *LINK_KEY, "week_end", "flux", col("flux").alias("stored_flux")
    )
    combined = filter_inter_area(weekly_trips(feed)).unionByName(
        existing, allowMissingColumns=True
    )
    max_exprs = [
        aggregate_by_day(F.max, day_accessor(name)).alias(name)
        for name in ("flux", "stored_flux")
    ]
    weeks = combined.groupBy(*LINK_KEY, "week_end").agg(*max_exprs)
    return weeks.filter(~col("flux").eqNullSafe(col("stored_flux"))).withColumns(
        {
            "inflow": sum_over_week(day_accessor("flux"))
            - sum_over_week(day_accessor("stored_flux")),
            "n_trips": count_non_null_days("flux") - count_non_null_days("stored_flux"),
        }
    )


class ImportPressure(StreamJob):
    """Estimates daily imported cases per destination from the trip and case streams.

    Late data on either side can change a result, and a stream-stream join cannot retract its output.
    Both sides are therefore stored, and each batch recomputes the weeks it affects from them.
    """

    def __init__(self, path: str, codes: DataFrame, areas: DataFrame):
        self.store = Store(codes.sparkSession, path)
        self._codes = codes
        self._areas = areas

    @staticmethod
    def combine(trip_stream: DataFrame, case_stream: DataFrame) -> DataFrame:
        """Union the two streams into this job's input stream, so that one checkpoint covers both."""
        return trip_stream.unionByName(case_stream, allowMissingColumns=True)

    def apply(self, batch: DataFrame, label: str) -> None:
        weekly_cases = pack_weeks(
            aggregate_daily_pcr(parse_case_dates(batch), self._codes),
            ["province_id"],
            cases_new="sum",
        )
        new_trips, new_cases = self.store.stage(
            {
                TRIP_LOG: filter_inter_area(weekly_trips(batch)),
                CASE_LOG: weekly_cases.join(
                    self._areas, "province_id"
                ).withColumnRenamed("province", "origin"),
            }
        )
        week_filter = build_date_filter(
            new_trips.select("week_end").union(new_cases.select("week_end")), "week_end"
        )

        def union_with_stored(incoming: DataFrame, log_table: Table) -> DataFrame:
            stored = self.store.read(log_table).filter(week_filter)
            return incoming.withColumn("touched", lit(True)).union(
                stored.withColumn("touched", lit(False))
            )

        pressure = recompute_affected_pressure(
            union_with_stored(new_trips, TRIP_LOG),
            union_with_stored(new_cases, CASE_LOG),
        )
        self.store.commit({PRESSURE: pressure}, label, staged=[TRIP_LOG, CASE_LOG])

    def read(self) -> DataFrame:
        return self.store.read(PRESSURE)


def recompute_affected_pressure(trip_log: DataFrame, case_log: DataFrame) -> DataFrame:
    """Recompute daily pressure for each destination and week affected by a ``touched`` row in either log."""
    flux = day_accessor("flux")
    cases_new = day_accessor("cases_new")

    def get_flux_if_cases_reported(day: int) -> Column:
        return when(cases_new(day).isNotNull(), flux(day))

    cases = case_log.groupBy("origin", "week_end").agg(
        aggregate_by_day(F.sum, cases_new).alias("cases_new"),
        F.max("population").alias("population"),
        bool_or("touched").alias("cases_touched"),
    )
    joined = skew_join(trip_log, cases.hint("merge"), ["origin", "week_end"])
    # Both aggregations reuse this shuffle: merging batches per link, then summing links per destination.
    repartitioned = joined.repartition(
        estimate_task_count(trip_log, weight=2), "destination", "week_end"
    )
    trips = repartitioned.groupBy(*LINK_KEY, "week_end").agg(
        aggregate_by_day(F.max, flux).alias("flux"),
        aggregate_by_day(F.max, cases_new).alias("cases_new"),
        F.max("population").alias("population"),
        bool_or(col("touched") | col("cases_touched")).alias("touched"),
    )
    weeks = trips.groupBy("destination", "week_end").agg(
        aggregate_by_day(F.sum, get_flux_if_cases_reported).alias("inflow"),
        aggregate_by_day(count, get_flux_if_cases_reported).alias("n_origins"),
        aggregate_by_day(
            F.sum, lambda day: flux(day) * cases_new(day) / col("population")
        ).alias("pressure"),
        bool_or("touched").alias("touched"),
    )
    return unpack_weeks(
        weeks.filter("touched"), ["destination"], "inflow", "n_origins", "pressure"
    )
