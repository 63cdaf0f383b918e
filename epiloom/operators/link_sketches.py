"""Approximate distinct counts of travel links, using HyperLogLog sketches that can be merged across weeks."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from epiloom.functions.dates import date_range_window, week_end
from epiloom.operators.trips import filter_inter_area

# 2^15 registers: 16 KiB per sketch and a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def build_weekly_sketches(trips: DataFrame) -> DataFrame:
    """Aggregate inter-area trips with positive flux into a weekly row count and HLL ``sketch`` of links."""
    link_hash = xxhash64("origin", "destination")
    return (
        filter_inter_area(trips)
        .filter(col("flux") > 0)
        .groupBy(week_end())
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(link_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_active_links(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct link counts.

    The windows are unpartitioned because the input has only one row per week.
    """

    def estimate_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(
                date_range_window([], start_offset, 0, "week_end")
            )
        )

    return sketches.select(
        "week_end",
        "n_rows",
        hll_sketch_estimate("sketch").alias("links_week"),
        estimate_since(-21).alias("links_4_weeks"),
        estimate_since(Window.unboundedPreceding).alias("links_to_date"),
    )


def estimate_links_between(
    sketches: DataFrame, first_week: datetime.date, last_week: datetime.date
) -> DataFrame:
    """Return a single row with the estimated ``n_links`` for a range of weeks, without rescanning the trips."""
    in_range = sketches.filter(col("week_end").between(first_week, last_week))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_links"))
