"""Estimate the effective reproduction number, the current mean of secondary infections per case (Cori et al., 2013)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from epiloom.functions.numbers import at_least_zero
from epiloom.functions.series import date_ordered_window, rolling_sum, running_total
from epiloom.operators.panel import PANEL_KEY

# Gamma prior from Cori et al., with a mean and standard deviation of 5.
_PRIOR_SHAPE, _PRIOR_RATE = 1, 0.2
_Z_SCORE_95 = 1.96


def serial_interval(
    mean_days: float = 4.7, sd_days: float = 2.9, max_days: int = 14
) -> list[float]:
    """Return serial interval weights for lags of 1 to ``max_days`` days, from a discretised gamma density."""
    shape = (mean_days / sd_days) ** 2
    scale = sd_days**2 / mean_days
    density = [
        day ** (shape - 1) * math.exp(-day / scale) for day in range(1, max_days + 1)
    ]
    return [value / sum(density) for value in density]


def estimate_reproduction_numbers(
    daily_cases: DataFrame, interval_weights: Sequence[float], window_days: int = 7
) -> DataFrame:
    """Estimate ``r`` over the trailing ``window_days``, with a 95% credible interval, from gap-free daily series.

    A day is returned only if its series covers the window plus the preceding serial interval and has
    earlier cases to attribute the window's cases to. Negative corrections are clipped to 0.
    """
    province_window = date_ordered_window("province_id")
    infectiousness = sum(
        weight * F.lag("cases", lag).over(province_window)
        for lag, weight in enumerate(interval_weights, start=1)
    )
    rolling_cases = (
        daily_cases.withColumn("counted", at_least_zero("cases_new"))
        .withColumn("so_far", running_total("counted", province_window))
        .withColumn(
            "cases", rolling_sum("counted", "so_far", window_days, province_window)
        )
        .withColumn("infectious", infectiousness)
    )
    shape = col("cases") + _PRIOR_SHAPE
    mean = shape / (col("infectious") + _PRIOR_RATE)

    def approximate_quantile(z_score: float) -> Column:
        """Return a quantile of the gamma posterior using the Wilson-Hilferty approximation."""
        return mean * (1 - 1 / (9 * shape) + z_score / (3 * sqrt(shape))) ** 3

    bounds = [
        approximate_quantile(-_Z_SCORE_95).alias("r_lower"),
        approximate_quantile(_Z_SCORE_95).alias("r_upper"),
    ]
    return rolling_cases.filter(col("infectious") > 0).select(
        *PANEL_KEY, "cases", mean.alias("r"), *bounds
    )
