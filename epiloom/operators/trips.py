"""The trip table shared by mobility analyses. Places are keyed by name because the feed's IDs are unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, try_divide, when

from epiloom.functions.columns import all_of, first_matching_label
from epiloom.functions.frames import repartition_by_key_range, skew_join
from epiloom.functions.numbers import is_finite
from epiloom.operators.weeks import pack_weeks
from epiloom.workspace import materialize

LINK_KEY = ["origin", "destination"]
TRIP_KEY = ["date", *LINK_KEY]


def select_trip_columns(feed: DataFrame) -> DataFrame:
    """Select the feed's trip columns as ``date``, ``origin``, ``destination`` and ``flux``."""
    return feed.select(
        "trip_date", "province_origin", "province_destination", "flux"
    ).toDF(*TRIP_KEY, "flux")


def drop_null_key_trips(feed: DataFrame) -> DataFrame:
    """Drop rows with a null date, origin or destination, without validating flux."""
    return select_trip_columns(feed).filter(
        all_of(col(name).isNotNull() for name in TRIP_KEY)
    )


def filter_valid_trips(feed: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a finite, non-negative flux."""
    return drop_null_key_trips(feed).filter((col("flux") >= 0) & is_finite("flux"))


def clean_trips(feed: DataFrame) -> DataFrame:
    """Deduplicate valid trips by date, origin and destination. Duplicates are re-estimates, so keep the maximum flux."""
    return (
        filter_valid_trips(feed)
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("flux").alias("flux"),
            (col("origin") == col("destination")).alias("internal"),
            count("*").alias("n_rows"),
            (F.min("flux") != F.max("flux")).alias("conflict"),
        )
    )


def weekly_trips(feed: DataFrame) -> DataFrame:
    """Return cleaned trips with one row per link and ``week_end``, and ``flux`` as an array of daily values."""
    return pack_weeks(filter_valid_trips(feed), LINK_KEY, flux="max")


def get_rejected_trips(feed: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_trips`, with a ``reason`` column."""
    reason = first_matching_label(
        {
            "null_date": col("trip_date").isNull(),
            "null_place": col("province_origin").isNull()
            | col("province_destination").isNull(),
            "null_flux": col("flux").isNull(),
            "non_finite_flux": ~is_finite("flux"),
            "negative_flux": col("flux") < 0,
        }
    )
    return feed.withColumn("reason", reason).dropna(subset="reason")


def filter_inter_area(trips: DataFrame) -> DataFrame:
    """Keep trips whose origin and destination differ, including those with a null endpoint."""
    return trips.filter(coalesce(col("origin") != col("destination"), lit(True)))


def filter_intra_area(trips: DataFrame) -> DataFrame:
    """Keep trips with the same origin and destination."""
    return trips.filter(col("origin") == col("destination"))


def join_on_endpoint(
    trips: DataFrame,
    endpoint: str,
    provinces: DataFrame,
    how: str = "inner",
    **columns: str
) -> DataFrame:
    """Join trips to a lookup table by exact match between ``endpoint`` and its ``province`` column.

    ``columns`` maps output column names to columns of the lookup table.
    """
    return skew_join(
        trips, _rename_for_endpoint(provinces, endpoint, columns), endpoint, how
    )


def join_on_endpoint_week(
    trips: DataFrame,
    endpoint: str,
    weekly_lookup: DataFrame,
    how: str = "inner",
    **columns: str
) -> DataFrame:
    """Join weekly trips like :func:`join_on_endpoint`, adding ``week_end`` to the join key. Skewed partitions are split."""
    lookup = _rename_for_endpoint(
        weekly_lookup, endpoint, {"week_end": "week_end", **columns}
    )
    return skew_join(trips, lookup.hint("merge"), [endpoint, "week_end"], how)


def align_sources(main_feed: DataFrame, survey_feed: DataFrame) -> DataFrame:
    """Return the cleaned ``main_flux`` and ``survey_flux`` of every trip in either feed, using a single aggregation."""
    main_trips = filter_valid_trips(main_feed).withColumnRenamed("flux", "main_flux")
    survey_trips = filter_valid_trips(survey_feed).withColumnRenamed(
        "flux", "survey_flux"
    )
    return (
        repartition_by_key_range(
            main_trips.unionByName(survey_trips, allowMissingColumns=True), *TRIP_KEY
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("main_flux").alias("main_flux"),
            F.max("survey_flux").alias("survey_flux"),
        )
    )


def get_common_trips(main_feed: DataFrame, survey_feed: DataFrame) -> DataFrame:
    """Return the rows of :func:`align_sources` that are present in both feeds.

    The distinct survey dates (at most one row per day) are broadcast to filter out other dates before the shuffle.
    """
    survey_dates = broadcast(survey_feed.select("trip_date").distinct())
    return align_sources(
        main_feed.join(survey_dates, "trip_date", "left_semi"), survey_feed
    ).dropna()


def merge_sources(main_feed: DataFrame, survey_feed: DataFrame) -> DataFrame:
    """Impute trips missing from the main feed with survey values, scaled per origin to correct for undercounting."""
    main_flux = col("main_flux")
    survey_flux = col("survey_flux")
    scale_factor = try_divide(F.sum(main_flux), F.sum(survey_flux)).alias("factor")
    origin_factors = materialize(
        get_common_trips(main_feed, survey_feed).groupBy("origin").agg(scale_factor)
    )
    aligned = align_sources(main_feed, survey_feed)
    # Only survey-only trips need a scale factor, so join just those to avoid reshuffling the rest.
    survey_only = aligned.filter(main_flux.isNull()).join(
        origin_factors, "origin", "left"
    )
    return (
        aligned.filter(main_flux.isNotNull())
        .unionByName(survey_only, allowMissingColumns=True)
        .select(
            *TRIP_KEY,
            main_flux,
            survey_flux,
            coalesce(main_flux, survey_flux * col("factor"), survey_flux).alias("flux"),
            when(main_flux.isNotNull(), "main").otherwise("survey").alias("source"),
        )
    )


def _rename_for_endpoint(
    provinces: DataFrame, endpoint: str, columns: dict[str, str]
) -> DataFrame:
    return provinces.select("province", *columns.values()).toDF(endpoint, *columns)
