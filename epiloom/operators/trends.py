"""Alert levels, epidemic waves and growth rates derived from the province panel.

Per-province windows hold at most one row per date and reuse the panel's partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    get,
    greatest,
    grouping,
    lag,
    lead,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from epiloom.functions.columns import first_matching_label
from epiloom.functions.dates import date_range_window, days_between, week_end
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.functions.numbers import at_least_zero, rate_per_100k
from epiloom.functions.series import date_ordered_window, rolling_sum, running_total
from epiloom.operators.ranking import with_rank
from epiloom.workspace import materialize

# Minimum 14-day incidence for alert levels 1 to 4.
ALERT_THRESHOLDS = (25, 50, 150, 250)
HIGHEST_ALERT = ALERT_THRESHOLDS[-1]
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def roll_up(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute daily cases and 14-day incidence for each region and for the country (``area_id`` 0)."""

    def aggregate_by_level(
        df: DataFrame, keys: list[str], *measures: Column
    ) -> DataFrame:
        level = (
            when(grouping("region_id") == 1, "country")
            .otherwise("region")
            .alias("level")
        )
        totals = df.groupingSets([[*keys, "region_id"], keys], *keys, "region_id").agg(
            level, *measures
        )
        return totals.withColumn("area_id", coalesce("region_id", lit(0))).drop(
            "region_id"
        )

    daily = aggregate_by_level(
        panel,
        ["date"],
        count("*").alias("n_reporting"),
        F.sum("cases_new").alias("cases_new"),
    )
    reporting_provinces = (
        panel.select("province_id").distinct().join(areas, "province_id")
    )
    populations = aggregate_by_level(
        reporting_provinces, [], F.sum("population").alias("population")
    )
    area_keys = ["level", "area_id"]
    return (
        daily.withColumn(
            "cases_14", F.sum("cases_new").over(date_range_window(area_keys, -13, 0))
        )
        .join(populations, area_keys)
        .select(
            *area_keys, "date", "n_reporting", "population", "cases_new", "cases_14"
        )
        .withColumn("incidence_14", rate_per_100k("cases_14", "population"))
    )


def alert_level(thresholds: Sequence[int] = ALERT_THRESHOLDS) -> Column:
    """Return a row's alert level: the number of ``thresholds`` that its 14-day incidence meets or exceeds."""
    return sum(
        (col("incidence_14") >= threshold).cast("int") for threshold in thresholds
    )


def find_alert_periods(
    panel: DataFrame, thresholds: Sequence[int] = ALERT_THRESHOLDS
) -> DataFrame:
    """Group each province's consecutive rows at the same alert level into periods. Date gaps do not end a period."""
    province_window = date_ordered_window("province_id")
    level_changed = ~col("alert_level").eqNullSafe(
        lag("alert_level").over(province_window)
    )
    periods = (
        panel.withColumn("alert_level", alert_level(thresholds))
        .withColumn("spell", running_total(level_changed.cast("int"), province_window))
        .groupBy("province_id", "spell", "alert_level")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_rows"),
            F.max("incidence_14").alias("peak_incidence"),
        )
    )
    period_window = Window.partitionBy("province_id").orderBy("spell")
    return periods.select(
        "province_id",
        "start_date",
        "end_date",
        "alert_level",
        "n_rows",
        "peak_incidence",
        lag("alert_level").over(period_window).alias("previous_level"),
        lead("spell").over(period_window).isNull().alias("ongoing"),
    )


def compute_daily_ranks(panel: DataFrame) -> DataFrame:
    """Rank provinces daily by 14-day incidence, nationally and regionally, with the weekly change in national rank."""
    daily_incidence = materialize(
        panel.select("province_id", "region_id", "date", "incidence_14")
    )
    ranked = with_rank(daily_incidence, "national_rank", ["date"], "incidence_14")
    ranked = with_rank(
        ranked,
        "region_rank",
        ["region_id", "date"],
        "incidence_14",
        among=daily_incidence,
    )
    previous_week_rank = F.max("national_rank").over(
        date_range_window(["province_id"], -7, -7)
    )
    rank_change = (previous_week_rank - col("national_rank")).alias("places_risen")
    return ranked.select(
        "province_id",
        "date",
        "incidence_14",
        "national_rank",
        "region_rank",
        rank_change,
    )


def compute_daily_quantiles(panel: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate the daily quantiles of 14-day incidence using mergeable sketches with rank error 1/``accuracy``."""
    daily_stats = panel.groupBy("date").agg(
        count("*").alias("n_provinces"),
        F.min("incidence_14").alias("lowest"),
        percentile_approx("incidence_14", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("incidence_14").alias("highest"),
    )
    quantiles = [col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return daily_stats.select("date", "n_provinces", "lowest", *quantiles, "highest")


def doubling_time(panel: DataFrame) -> DataFrame:
    """Compute week-on-week growth for dates with a complete 14-day window. Negative ``doubling_days`` are halving times."""
    province_window = date_ordered_window("province_id")
    cases_7, cases_14 = (
        rolling_sum("cases_new", "cases_acc", n, province_window) for n in (7, 14)
    )
    weekly_totals = panel.select(
        "province_id",
        "date",
        cases_7.alias("cases_week"),
        (cases_14 - cases_7).alias("cases_week_before"),
        (datediff("date", lag("date", 13).over(province_window)) == 13).alias(
            "complete"
        ),
    )
    current = col("cases_week")
    previous = col("cases_week_before")
    ratio = col("ratio")
    return (
        weekly_totals.filter("complete")
        .drop("complete")
        .withColumn("ratio", when((current > 0) & (previous > 0), current / previous))
        .withColumns(
            {
                "doubling_days": try_divide(lit(7 * math.log(2)), log(ratio)),
                "trend": first_matching_label(
                    {"rising": current > previous, "falling": current < previous},
                    "flat",
                ),
            }
        )
    )


def wave_peaks(
    panel: DataFrame, min_incidence: int = 100, radius_days: int = 21
) -> DataFrame:
    """Find local incidence maxima within ``radius_days`` on either side, each with the trough since the previous peak."""
    incidence = col("incidence_14")
    is_peak = col("is_peak")
    max_before = F.max(incidence).over(
        date_range_window(["province_id"], -radius_days, -1)
    )
    max_after = F.max(incidence).over(
        date_range_window(["province_id"], 0, radius_days)
    )
    peak_condition = (
        (incidence >= min_incidence)
        & coalesce(incidence > max_before, lit(True))
        & (incidence == max_after)
    )
    # A wave spans the rows after the previous peak, up to and including its own peak.
    n_prior_peaks = count_if(is_peak).over(
        date_ordered_window("province_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    is_between_peaks = ~is_peak & (col("wave_no") > 1)
    trough = F.min(when(is_between_peaks, struct(incidence, "date")))
    return (
        panel.withColumn("is_peak", peak_condition)
        .withColumn("wave_no", n_prior_peaks + 1)
        .groupBy("province_id", "wave_no")
        .agg(
            F.max(when(is_peak, col("date"))).alias("peak_date"),
            F.max(when(is_peak, incidence)).alias("peak_incidence"),
            trough["date"].alias("trough_date"),
            trough["incidence_14"].alias("trough_incidence"),
        )
        .dropna(subset="peak_date")
    )


def case_spikes(panel: DataFrame, n_rows: int = 14, threshold: float = 10) -> DataFrame:
    """Find counts more than ``threshold`` median absolute deviations from the median of the preceding ``n_rows``."""

    def array_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        return (
            get(sorted_values, (n_rows - 1) // 2) + get(sorted_values, n_rows // 2)
        ) / 2

    province_window = date_ordered_window("province_id")
    history = panel.select(
        "province_id",
        "date",
        "cases_new",
        collect_list("cases_new")
        .over(province_window.rowsBetween(-n_rows, -1))
        .alias("recent"),
        (days_between("date", lag("date").over(province_window)) - 1).alias(
            "days_missed"
        ),
    )
    deviation = col("cases_new") - col("usual")
    abs_deviations = array(
        *(F.abs(get("recent", i) - col("usual")) for i in range(n_rows))
    )
    with_median = with_column_evaluated_once(
        history.filter(size("recent") == n_rows), "usual", array_median(col("recent"))
    )
    return (
        with_column_evaluated_once(
            with_median.filter(F.abs(deviation) > threshold),
            "spread",
            array_median(abs_deviations),
        )
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter(F.abs("score") > threshold)
        .select(
            "province_id",
            "date",
            "cases_new",
            "usual",
            "spread",
            "score",
            "days_missed",
        )
    )


def fit_growth_rates(
    panel: DataFrame, n_weeks: int = 3, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares line to log(1 + cases) over the trailing ``n_weeks`` for each province and reported week."""
    days_ahead = explode(lit([7 * week for week in range(n_weeks)])).alias("days_ahead")
    points = panel.select(
        "province_id", "date", log1p(at_least_zero("cases_new")).alias("y"), days_ahead
    )
    points = points.withColumn("week_end", date_add(week_end(), "days_ahead"))
    t = datediff("date", "week_end")
    fits = points.groupBy("province_id", "week_end").agg(
        count("*").alias("n_days"),
        F.min("days_ahead").alias("nearest_week"),
        regr_intercept("y", t).alias("level"),
        regr_slope("y", t).alias("slope"),
    )
    return fits.filter((col("n_days") >= min_days) & (col("nearest_week") == 0)).select(
        "province_id",
        "week_end",
        "n_days",
        exp("slope").alias("daily_factor"),
        exp("level").alias("level_now"),
        exp(col("level") + 7 * col("slope")).alias("level_next_week"),
    )
