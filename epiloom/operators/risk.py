"""Case importation risk, estimated from cleaned trips and the incidence at their origin.

Joins use place name and week as keys and are structured so that Spark can split the skewed partitions
of travel hubs. Sums by destination are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from epiloom.functions.frames import skew_join, sort_merge_join
from epiloom.functions.numbers import PER_100K, rate_per_100k
from epiloom.functions.series import date_ordered_window
from epiloom.operators.travel import sum_daily_departures
from epiloom.operators.trends import HIGHEST_ALERT, alert_level
from epiloom.operators.trips import (
    LINK_KEY,
    TRIP_KEY,
    filter_inter_area,
    join_on_endpoint,
    join_on_endpoint_week,
)
from epiloom.operators.weeks import (
    aggregate_by_day,
    pack_weeks,
    unpack_weeks,
    sum_over_week,
)


def estimate_imported_cases(weekly_trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Return arrivals from reporting provinces and the expected cases among them, per destination and date."""
    return _daily_imports(_weekly_imports(weekly_trips, panel))


def import_risk(
    weekly_trips: DataFrame, panel: DataFrame, areas: DataFrame
) -> DataFrame:
    """Extend :func:`estimate_imported_cases` with the destination's incidence and imported cases per 100,000 people."""
    local_incidence = _weekly_incidence(panel).withColumnsRenamed(
        {"province": "destination", "incidence_14": "own_incidence"}
    )
    imports = sort_merge_join(
        _weekly_imports(weekly_trips, panel),
        local_incidence,
        ["destination", "week_end"],
        "left",
    )
    daily = _daily_imports(imports, "own_incidence")
    return join_on_endpoint(
        daily, "destination", areas, "left", population="population"
    ).select(
        *daily.columns, rate_per_100k("imported_cases", "population").alias("risk_100k")
    )


def get_latest_risk(
    provinces: DataFrame, panel: DataFrame, risks: DataFrame
) -> DataFrame:
    """Return each province's latest incidence, alert level and :func:`import_risk` result, with their dates."""
    latest_incidence = panel.groupBy("province_id").agg(
        F.max("date").alias("incidence_date"),
        max_by("incidence_14", "date").alias("incidence_14"),
    )
    latest_risk = risks.groupBy(col("destination").alias("province")).agg(
        F.max("date").alias("risk_date"), max_by("risk_100k", "date").alias("risk_100k")
    )
    level = alert_level().alias("alert_level")
    return (
        provinces.join(latest_incidence, "province_id", "left")
        .join(latest_risk, "province", "left")
        .select(
            "province_id",
            "province",
            "incidence_date",
            "incidence_14",
            level,
            "risk_date",
            "risk_100k",
        )
    )


def get_top_origins(weekly_trips: DataFrame, panel: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` origins by imported cases per destination and week, with their share of the total.

    The total is aggregated separately so that Spark can limit each task to ``k`` rows per destination
    and week before the ranking shuffle.
    """
    group_keys = ["destination", "week_end"]
    loads = _with_origin_incidence(weekly_trips, panel).select(
        *group_keys, "origin", sum_over_week(_import_load).alias("load")
    )
    loads = loads.filter(col("load") > 0)
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("load"), "origin")
    )
    top_origins = loads.withColumn("risk_rank", rank).filter(col("risk_rank") <= k)
    return top_origins.join(
        loads.groupBy(*group_keys).agg(F.sum("load").alias("total")), group_keys
    ).select(
        *group_keys,
        "risk_rank",
        "origin",
        (col("load") / PER_100K).alias("imported_cases"),
        (col("load") / col("total")).alias("share"),
    )


def join_incidence_as_of(
    weekly_trips: DataFrame, panel: DataFrame, max_age_days: int = 14
) -> DataFrame:
    """Left join each inter-area trip to its origin's latest report as of the trip date, at most ``max_age_days`` old.

    Each report is forward-filled over the days on which it is the latest. This turns the as-of join into
    an equi-join and avoids sorting all trips of a skewed origin in one task.
    """
    days_until_next = (
        datediff(lead("date").over(date_ordered_window("province_id")), "date") - 1
    )
    forward_filled = (
        panel.withColumn("last_age", least(days_until_next, lit(max_age_days)))
        .withColumn("age_days", explode(sequence(lit(0), "last_age")))
        .withColumn("date", date_add("date", "age_days"))
    )
    report_cols = ["age_days", "incidence_14", "incidence_7"]
    reports = pack_weeks(
        forward_filled, ["province"], **dict.fromkeys(report_cols, "max")
    ).withColumnRenamed("province", "origin")
    joined = skew_join(
        filter_inter_area(weekly_trips),
        reports.hint("merge"),
        ["origin", "week_end"],
        "left",
    )
    return unpack_weeks(joined, LINK_KEY, "flux", *report_cols).select(
        *TRIP_KEY,
        "flux",
        date_sub("date", "age_days").alias("incidence_date"),
        *report_cols,
    )


def compute_lag_correlation(
    imports: DataFrame, panel: DataFrame, lags: Sequence[int] = (0, 7, 14, 21)
) -> DataFrame:
    """Compute the Pearson correlation between imported cases and new cases ``lag_days`` later, per province and lag."""
    lagged = panel.withColumn("lag_days", explode(lit(list(lags))))
    shifted = lagged.withColumn("date", date_sub("date", "lag_days"))
    pairs = sort_merge_join(
        imports.withColumnRenamed("destination", "province"),
        shifted,
        ["province", "date"],
    )
    x, y = col("imported_cases"), col("cases_new")
    is_defined = (count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return pairs.groupBy("province_id", "lag_days").agg(
        count("*").alias("n_pairs"), when(is_defined, correlation).alias("correlation")
    )


def compare_travel_around_alerts(
    weekly_trips: DataFrame,
    panel: DataFrame,
    threshold: int = HIGHEST_ALERT,
    n_days: int = 14,
) -> DataFrame:
    """Compare mean daily outflow in the ``n_days`` before and after a province's incidence rises to ``threshold``."""
    incidence = col("incidence_14")
    offset = col("offset")
    crosses_threshold = (incidence >= threshold) & (
        lag(incidence).over(date_ordered_window("province_id")) < threshold
    )
    alert_windows = (
        panel.withColumn("crossed", crosses_threshold)
        .filter("crossed")
        .select(
            "province_id",
            col("province").alias("origin"),
            col("date").alias("alert_date"),
        )
        .withColumn("offset", explode(sequence(lit(-n_days), lit(n_days))))
        .withColumn("date", date_add("alert_date", offset))
    )
    outflow = sum_daily_departures(filter_inter_area(weekly_trips), "outflow")
    outflow_before = when(offset < 0, col("outflow"))
    outflow_after = when(offset > 0, col("outflow"))
    return (
        sort_merge_join(alert_windows, outflow, ["origin", "date"], "left")
        .groupBy("province_id", "alert_date")
        .agg(
            count(outflow_before).alias("days_before"),
            avg(outflow_before).alias("mean_before"),
            count(outflow_after).alias("days_after"),
            avg(outflow_after).alias("mean_after"),
            try_divide(avg(outflow_after), avg(outflow_before)).alias("ratio"),
        )
    )


def _weekly_incidence(panel: DataFrame) -> DataFrame:
    return pack_weeks(panel, ["province"], incidence_14="max")


def _with_origin_incidence(weekly_trips: DataFrame, panel: DataFrame) -> DataFrame:
    return join_on_endpoint_week(
        filter_inter_area(weekly_trips),
        "origin",
        _weekly_incidence(panel),
        incidence="incidence_14",
    )


def _weekly_imports(weekly_trips: DataFrame, panel: DataFrame) -> DataFrame:
    def flux_with_known_incidence(day: int) -> Column:
        return when(get("incidence", day).isNotNull(), get("flux", day))

    return (
        _with_origin_incidence(weekly_trips, panel)
        .groupBy("destination", "week_end")
        .agg(
            aggregate_by_day(F.sum, flux_with_known_incidence).alias("inflow"),
            aggregate_by_day(count, _import_load).alias("n_origins"),
            aggregate_by_day(F.sum, _import_load).alias("load"),
        )
    )


def _daily_imports(weekly_imports: DataFrame, *extra_cols: str) -> DataFrame:
    return unpack_weeks(
        weekly_imports, ["destination"], "inflow", "n_origins", "load", *extra_cols
    ).select(
        "destination",
        "date",
        "n_origins",
        "inflow",
        (col("load") / PER_100K).alias("imported_cases"),
        try_divide("load", "inflow").alias("origin_incidence"),
        *extra_cols,
    )


def _import_load(day: int) -> Column:
    """Return a trip's flux multiplied by the 14-day incidence at its origin."""
    return get("flux", day) * get("incidence", day)
