"""Completeness checks for the case series and the mobility matrix, with reasons for missing rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    format_string,
    get,
    inline,
    lag,
    lead,
    lit,
    median,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from epiloom.functions.columns import first_matching_label
from epiloom.functions.dates import days_between, date_bounds_subquery
from epiloom.functions.frames import skew_join
from epiloom.functions.series import date_ordered_window
from epiloom.operators.weeks import sum_over_week
from epiloom.workspace import materialize

_MASK_DAYS = 64


def trip_support(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Flag, for each panel row, which of the trips required for a matrix row are present.

    Only existence matters, so the matrix is never built. Each link's days are aggregated into 64-bit
    masks before the first shuffle, so downstream joins process far fewer rows.
    """
    return _compute_support(
        _build_day_bitmasks(trips, "origin", "destination"),
        _build_day_bitmasks(panel, "province"),
        _MASK_DAYS,
    )


def weekly_trip_support(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute :func:`trip_support` from week-packed trips and panel, converting each row directly to a bitmask."""
    link_masks = _build_week_bitmasks(trips, "n_rows", "origin", "destination")
    return _compute_support(
        link_masks, _build_week_bitmasks(panel, "cases_new", "province"), 7
    )


def get_dropped_rows(support: DataFrame) -> DataFrame:
    """Return the panel rows missing from the matrix, with the first failed check as the ``reason``."""
    reason = first_matching_label(
        {
            "no_internal_trip": ~col("has_internal"),
            "no_inbound_trip": ~col("has_inbound"),
            "no_origin_incidence": ~col("has_known_origin"),
        }
    )
    return support.withColumn("reason", reason).dropna(subset="reason")


def get_matrix_days(support: DataFrame) -> DataFrame:
    """Return the ``province`` and ``date`` of the panel rows present in the matrix."""
    return support.filter(col("has_internal") & col("has_known_origin")).select(
        "province", "date"
    )


def count_days(province_days: DataFrame) -> DataFrame:
    """Count days per province as ``n_rows``. Expects one row per province and day."""
    return province_days.groupBy("province").agg(count("*").alias("n_rows"))


def compute_median_days(counts: DataFrame) -> DataFrame:
    """Compute the exact median of the day counts.

    The aggregation buffer holds one counter per distinct count, so it is bounded by the number of days.
    """
    return counts.agg(median("n_rows").alias("median_rows"))


def build_coverage_report(counts: DataFrame) -> DataFrame:
    """Flag provinces whose count differs from the median, and add a display ``label`` to every row."""
    counts = materialize(counts)
    flagged = counts.withColumn("median_rows", compute_median_days(counts).scalar())
    flagged = flagged.withColumn("irregular", col("n_rows") != col("median_rows"))
    marker = when(col("irregular"), "*").otherwise("")
    return flagged.withColumn(
        "label", format_string("%s: %d %s", "province", "n_rows", marker)
    )


def reporting_gaps(reported_days: DataFrame, provinces: DataFrame) -> DataFrame:
    """Find each province's gaps of consecutive unreported days within the overall reporting period."""
    period_start = col("period.first")
    period_end = col("period.last")
    date = col("date")
    window = date_ordered_window("province_id")
    # A province that never reported gets one row with a null date, whose gap_before spans the whole period.
    province_days = (
        provinces.select("province_id")
        .join(reported_days, "province_id", "left")
        .withColumns(
            {
                "previous": lag(date).over(window),
                "is_last": lead(date).over(window).isNull(),
            }
        )
    )
    gap_before = struct(
        coalesce(date_add("previous", 1), period_start).alias("gap_start"),
        coalesce(date_sub(date, 1), period_end).alias("gap_end"),
    )
    gap_after = struct(
        when(col("is_last"), date_add(date, 1)).alias("gap_start"),
        period_end.alias("gap_end"),
    )
    is_leading = col("gap_start") == period_start
    is_trailing = col("gap_end") == period_end
    kind = first_matching_label(
        {
            "never": is_leading & is_trailing,
            "leading": is_leading,
            "trailing": is_trailing,
        },
        "inner",
    )
    return (
        province_days.withColumn("period", date_bounds_subquery(reported_days))
        .select("province_id", "period", inline(array(gap_before, gap_after)))
        .withColumn("n_days", days_between("gap_end", "gap_start") + 1)
        .filter(col("n_days") > 0)
        .select("province_id", "gap_start", "gap_end", "n_days", kind.alias("kind"))
    )


def _compute_support(
    link_masks: DataFrame, report_masks: DataFrame, mask_days: int
) -> DataFrame:
    province_masks = report_masks.withColumnRenamed("days", "reported")
    origin_masks = province_masks.withColumnRenamed("province", "origin")
    is_inbound = col("origin") != col("destination")
    mask_exprs = {
        "has_internal": when(~is_inbound, col("days")),
        "has_inbound": when(is_inbound, col("days")),
        "has_known_origin": when(is_inbound, col("days").bitwiseAND(col("reported"))),
    }
    support_masks = (
        skew_join(link_masks, origin_masks, ["origin", "block"], "left")
        .groupBy(col("destination").alias("province"), "block")
        .agg(*(bit_or(mask).alias(name) for name, mask in mask_exprs.items()))
    )
    flags = [bit_get(name, "bit").eqNullSafe(1).alias(name) for name in mask_exprs]
    return (
        province_masks.join(support_masks, ["province", "block"], "left")
        .withColumn("bit", explode(sequence(lit(0), lit(mask_days - 1))))
        .filter(bit_get("reported", "bit") == 1)
        .select(
            "province",
            date_from_unix_date(col("block") + col("bit")).alias("date"),
            *flags
        )
    )


def _build_day_bitmasks(df: DataFrame, *keys: str) -> DataFrame:
    """Encode the dates present as a ``days`` bitmask per key and ``block`` (the block's first epoch day)."""
    epoch_day = unix_date("date")
    bit = pmod(epoch_day, lit(_MASK_DAYS))
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    return df.groupBy(*keys, (epoch_day - bit).alias("block")).agg(
        bit_or(mask).alias("days")
    )


def _build_week_bitmasks(weekly: DataFrame, measure: str, *keys: str) -> DataFrame:
    mask = sum_over_week(lambda day: when(get(measure, day).isNotNull(), 1 << day))
    return weekly.select(
        *keys, (unix_date("week_end") - 6).alias("block"), mask.alias("days")
    )
