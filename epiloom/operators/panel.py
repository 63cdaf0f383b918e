"""The province panel: new and cumulative cases, growth and incidence by province and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from epiloom.functions.columns import first_matching_label
from epiloom.functions.numbers import rounded_incidence
from epiloom.functions.series import (
    date_ordered_window,
    percent_change,
    rolling_sum,
    running_total,
)
from epiloom.sources.tables import CASE_COUNTS

INCIDENCE_WINDOWS = (7, 14)
PANEL_KEY = ["province_id", "date"]


def with_totals(
    daily: DataFrame, window_sizes: Sequence[int] = INCIDENCE_WINDOWS
) -> DataFrame:
    """Add the running total ``cases_acc``, its growth ``cases_inc``, and the N-row rolling sums ``cases_N``."""
    window = date_ordered_window("province_id")
    return daily.withColumn(
        "cases_acc", running_total("cases_new", window)
    ).withColumns(
        {
            "cases_inc": percent_change("cases_acc", window),
            **{
                f"cases_{n}": rolling_sum("cases_new", "cases_acc", n, window)
                for n in window_sizes
            },
        }
    )


def build_province_panel(
    daily: DataFrame, areas: DataFrame, window_sizes: Sequence[int] = INCIDENCE_WINDOWS
) -> DataFrame:
    """Build the panel from ``daily`` counts (one row per province and date) for the populated ``areas``.

    ``incidence_N`` covers a province's last N reports, so it spans more than N days across a reporting
    gap, and is 0 until N reports exist. Names are joined last to keep them out of the shuffle and sort.
    """
    incidence_cols = [
        rounded_incidence(f"cases_{n}", "population").alias(f"incidence_{n}")
        for n in window_sizes
    ]
    return (
        with_totals(daily, window_sizes)
        .join(areas, "province_id")
        .select(
            "province_id",
            "province",
            "region_id",
            "region",
            "date",
            "cases_new",
            "cases_acc",
            "cases_inc",
            *incidence_cols,
        )
    )


def build_calendar_panel(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute incidence over calendar-day windows, zero-filling unreported days within each series."""
    window = date_ordered_window("province_id")
    fill_until = coalesce(date_sub(lead("date").over(window), 1), col("date"))
    is_reported = col("offset") == 0
    filled = (
        daily.withColumn("until", fill_until)
        .select(
            "province_id",
            "cases_new",
            posexplode(sequence("date", "until")).alias("offset", "date"),
        )
        .withColumns(
            {
                "reported": is_reported,
                "cases_new": when(is_reported, col("cases_new")).otherwise(0),
            }
        )
        .withColumn(
            "days_reported_14", count_if("reported").over(window.rowsBetween(-13, 0))
        )
    )
    incidence_cols = [
        rounded_incidence(f"cases_{n}", "population").alias(f"incidence_{n}")
        for n in INCIDENCE_WINDOWS
    ]
    with_population = with_totals(filled).join(areas, "province_id")
    return with_population.select(
        *PANEL_KEY, "reported", "cases_new", *incidence_cols, "days_reported_14"
    )


def build_technique_panel(daily: DataFrame) -> DataFrame:
    """Compute daily, cumulative and growth metrics for all six counts, with one row per technique.

    The window functions run before the unpivot, so they sort only a sixth as many rows.
    """
    window = date_ordered_window("province_id")
    wide = daily.withColumns(
        {f"{name}_acc": running_total(name, window) for name in CASE_COUNTS}
    )
    wide = wide.withColumns(
        {f"{name}_inc": percent_change(f"{name}_acc", window) for name in CASE_COUNTS}
    )
    techniques = [
        struct(
            lit(name).alias("technique"),
            col(name).alias("cases_new"),
            col(f"{name}_acc").alias("cases_acc"),
            col(f"{name}_inc").alias("cases_inc"),
            try_divide(name, "total").alias("share"),
        )
        for name in CASE_COUNTS
    ]
    return wide.select(*PANEL_KEY, inline(array(*techniques)))


def compute_panel_upserts(
    existing_panel: DataFrame, new_daily: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the rows to upsert when ``new_daily`` counts are added to ``existing_panel``.

    Only provinces with new counts are recomputed, using their stored daily counts, and only rows on
    or after each province's earliest date in ``new_daily`` are returned.
    """
    history = existing_panel.select(*PANEL_KEY, "cases_new").join(
        new_daily, "province_id", "left_semi"
    )
    combined = (
        history.unionByName(
            new_daily.withColumn("touched", lit(1)), allowMissingColumns=True
        )
        .repartition("province_id")
        .groupBy(*PANEL_KEY)
        .agg(F.sum("cases_new").alias("cases_new"), count("touched").alias("touched"))
    )
    first_new_dates = (
        combined.filter(col("touched") > 0)
        .groupBy("province_id")
        .agg(F.min("date").alias("first_new"))
    )
    panel = build_province_panel(combined, areas)
    return (
        panel.join(first_new_dates, "province_id")
        .filter(col("date") >= col("first_new"))
        .drop("first_new")
    )


def compare_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the province-days that were added or removed, or whose cases or 14-day incidence changed."""

    def select_with_prefix(panel: DataFrame, prefix: str) -> DataFrame:
        cases = col("cases_new")
        incidence = col("incidence_14")
        return panel.select(
            *PANEL_KEY,
            cases.alias(f"{prefix}_cases"),
            incidence.alias(f"{prefix}_incidence"),
        )

    change_type = first_matching_label(
        {
            "added": col("old_cases").isNull(),
            "removed": col("new_cases").isNull(),
            "changed": (col("old_cases") != col("new_cases"))
            | (col("old_incidence") != col("new_incidence")),
        }
    )
    return (
        select_with_prefix(old_panel, "old")
        .join(select_with_prefix(new_panel, "new"), PANEL_KEY, "full")
        .select(
            *PANEL_KEY,
            change_type.alias("change"),
            "old_cases",
            "new_cases",
            "old_incidence",
            "new_incidence",
        )
        .dropna(subset="change")
    )
