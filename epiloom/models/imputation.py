"""Impute missing daily measurements for regularly observed travel links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    dayofmonth,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from epiloom.functions.dates import date_bounds_subquery, week_end
from epiloom.operators.trips import LINK_KEY
from epiloom.operators.weeks import (
    aggregate_by_day,
    count_non_null_days,
    build_week_array,
    day_accessor,
    unpack_weeks,
    sum_over_week,
)
from epiloom.workspace import materialize

# Days of the month held out for model evaluation.
HOLDOUT_DAYS = (10, 20, 30)
# Weight, in days, of the prior that shrinks a link's flux towards its usual level.
_PRIOR_DAYS = 0.2


def impute_flux(
    weekly_trips: DataFrame, min_rows: int = 30, half_window_days: int = 3
) -> DataFrame:
    """Return a ``predicted`` flux for each missing or held-out feed day of links with at least ``min_rows`` training rows.

    The prediction is the link's mean for that weekday, scaled by the ratio of observed flux to the
    weekday means over the training days within ``half_window_days``.
    """
    day = col("day")

    def get_weekday_mean(offset: int) -> Column:
        return get("weekday_means", pmod(day + offset, lit(7)))

    def get_training_flux(offset: int) -> Column:
        return get("visible", day + offset)

    offsets = [
        offset for offset in range(-half_window_days, half_window_days + 1) if offset
    ]
    prior = _PRIOR_DAYS * col("baseline")
    observed = prior + sum(
        coalesce(get_training_flux(offset), lit(0.0)) for offset in offsets
    )
    expected = prior + sum(
        when(get_training_flux(offset).isNotNull(), get_weekday_mean(offset)).otherwise(
            0.0
        )
        for offset in offsets
    )
    predicted = get_weekday_mean(0) * coalesce(try_divide(observed, expected), lit(1))
    return (
        _build_link_series(materialize(weekly_trips), min_rows)
        .select("*", posexplode("measured").alias("day", "actual"))
        .withColumn("date", date_add("first_monday", day))
        .filter(
            get_training_flux(0).isNull()
            & col("date").between(col("period.first"), col("period.last"))
        )
        .select("date", *LINK_KEY, "actual", "baseline", predicted.alias("predicted"))
    )


def _build_link_series(weekly_trips: DataFrame, min_rows: int) -> DataFrame:
    """Return each eligible link's means and daily flux arrays: ``measured`` (all days) and ``visible`` (holdout masked)."""

    def mask_holdout_flux(day: int) -> Column:
        return when(
            ~dayofmonth(date_add("week_end", day - 6)).isin(*HOLDOUT_DAYS),
            get("flux", day),
        )

    n_visible = F.sum(count_non_null_days("visible"))
    baseline = try_divide(F.sum(sum_over_week(day_accessor("visible"))), n_visible)
    links = (
        weekly_trips.withColumn("visible", build_week_array(mask_holdout_flux))
        .repartition(*LINK_KEY)
        .groupBy(*LINK_KEY)
        .agg(
            n_visible.alias("n_visible"),
            baseline.alias("baseline"),
            aggregate_by_day(
                lambda flux: coalesce(avg(flux), baseline), day_accessor("visible")
            ).alias("weekday_means"),
            map_from_entries(
                collect_list(struct("week_end", struct("flux", "visible")))
            ).alias("weeks"),
        )
    )
    sundays = sequence(
        week_end("period.first"), week_end("period.last"), expr("INTERVAL 7 DAYS")
    )

    def build_daily_array(field_name: str) -> Column:
        empty_week = array_repeat(lit(None), 7)
        return flatten(
            transform(
                sundays,
                lambda day: coalesce(
                    try_element_at("weeks", day)[field_name], empty_week
                ),
            )
        )

    period = date_bounds_subquery(unpack_weeks(weekly_trips, [], "flux"))
    return (
        links.filter(col("n_visible") >= min_rows)
        .withColumn("period", period)
        .withColumns(
            {
                "first_monday": date_sub(week_end("period.first"), 6),
                "measured": build_daily_array("flux"),
                "visible": build_daily_array("visible"),
            }
        )
    )
