"""Case count revisions from weekly releases. A revision replaces all rows for its code and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from epiloom.functions.numbers import sum_or_zero
from epiloom.functions.series import running_total
from epiloom.operators.cases import roll_up_to_province, sum_by_code_day
from epiloom.sources.tables import CASE_COUNTS
from epiloom.workspace import materialize

CASE_KEY = ["code", "date"]


def revision_order() -> Column:
    """Return the sort key for revisions of the same record. It has null fields for unrevised counts, which sort first."""
    return struct("published_at", "revision_id")


def get_latest_revisions(revisions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest of the dated ``revisions`` for each case key and any ``extra_keys``."""
    latest = F.max(
        struct("published_at", "revision_id", "withdrawn", *CASE_COUNTS)
    ).alias("newest")
    return (
        revisions.groupBy(*CASE_KEY, *extra_keys)
        .agg(latest)
        .select(*CASE_KEY, "newest.*")
    )


def apply_pcr_revisions(
    cases: DataFrame, revisions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return ``cases_new`` by province and date after upserting revised counts and deleting withdrawn ones."""
    unrevised = sum_by_code_day(cases, ["pcr"]).join(
        revisions.select(*CASE_KEY).distinct(), CASE_KEY, "left_anti"
    )
    revised = (
        get_latest_revisions(revisions)
        .filter(~col("withdrawn"))
        .select(*unrevised.columns)
    )
    return roll_up_to_province(
        unrevised.union(revised), codes, ["pcr"]
    ).withColumnRenamed("pcr", "cases_new")


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revised counts, with one row and validity period per state change.

    Revisions are deduplicated by key and publication time before any window function runs, so the size
    of each window partition is bounded by the number of releases.
    """
    version_window = Window.partitionBy(*CASE_KEY).orderBy("published_at")
    state = struct("withdrawn", when(~col("withdrawn"), struct(*CASE_COUNTS)))
    state_changes = (
        get_latest_revisions(revisions, col("published_at"))
        .withColumn("opens", ~state.eqNullSafe(lag(state).over(version_window)))
        .filter("opens")
    )
    return state_changes.select(
        *CASE_KEY,
        row_number().over(version_window).cast("long").alias("version_no"),
        "revision_id",
        "withdrawn",
        when(~col("withdrawn"), col("pcr")).alias("pcr"),
        col("published_at").alias("valid_from"),
        lead("published_at").over(version_window).alias("valid_to"),
    )


def build_change_log(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each key's PCR count as a series of deltas (``change``) with their publication dates (``known_on``).

    The initial report has a null ``known_on``. The count as of any date is the sum of the deltas known
    by then, so point-in-time queries need no as-of join.
    """
    initial_reports = sum_by_code_day(cases, ["pcr"])
    revised = get_latest_revisions(revisions, to_date("published_at")).select(
        *CASE_KEY,
        coalesce(when(~col("withdrawn"), col("pcr")), lit(0)).alias("pcr"),
        to_date("published_at").alias("known_on"),
    )
    previous_count = lag("pcr", 1, 0).over(
        Window.partitionBy(*CASE_KEY).orderBy("known_on")
    )
    versions = initial_reports.unionByName(revised, allowMissingColumns=True)
    return versions.select(
        *CASE_KEY, "known_on", (col("pcr") - previous_count).alias("change")
    )


def build_release_windows(revisions: DataFrame, n_days: int) -> DataFrame:
    """Return one row per ``release_date`` and ``date`` in the preceding ``n_days``.

    The result is materialized so that Spark knows it is small and avoids shuffling the counts by date.
    """
    releases = revisions.select(
        to_date("published_at").alias("release_date")
    ).distinct()
    lookback_dates = sequence(
        date_sub("release_date", n_days), date_sub("release_date", 1)
    )
    return materialize(releases.withColumn("date", explode(lookback_dates)))


def count_as_of_release() -> Column:
    """Return an aggregate that sums the :func:`build_change_log` deltas known as of ``release_date``."""
    is_known = col("known_on").isNull() | (col("known_on") <= col("release_date"))
    return sum_or_zero(when(is_known, col("change")))


def compute_point_in_time_counts(
    cases: DataFrame, revisions: DataFrame, n_days: int = 14
) -> DataFrame:
    """Sum each code's PCR cases over the ``n_days`` before each release, as of that release and after all revisions."""
    changes_in_window = build_change_log(cases, revisions).join(
        build_release_windows(revisions, n_days), "date"
    )
    return changes_in_window.groupBy("release_date", "code").agg(
        count_as_of_release().alias("pcr_then"), F.sum("change").alias("pcr_final")
    )


def compute_delay_profile(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise the count changes in ``history`` by reporting delay, in whole weeks since the diagnosis date."""
    current_count = coalesce("pcr", lit(0))
    previous_count = lag(current_count).over(
        Window.partitionBy(*CASE_KEY).orderBy("valid_from")
    )
    initial_reports = sum_by_code_day(cases, ["pcr"]).withColumnRenamed(
        "pcr", "first_report"
    )
    versions = history.withColumn("previous", previous_count).join(
        initial_reports, CASE_KEY, "left"
    )
    change = current_count - coalesce("previous", "first_report", lit(0))
    profile = versions.groupBy(
        floor(datediff(to_date("valid_from"), "date") / 7).alias("delay_weeks")
    ).agg(
        count("*").alias("n_versions"),
        count_if(change > 0).alias("n_raised"),
        count_if(change < 0).alias("n_lowered"),
        F.sum(change).alias("net_change"),
        F.sum(F.abs(change)).alias("abs_change"),
    )
    # An unpartitioned window is safe here because only one row per week of delay remains.
    delay_window = Window.orderBy("delay_weeks")
    total = F.sum("abs_change").over(
        delay_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return profile.withColumn(
        "settled_share", try_divide(running_total("abs_change", delay_window), total)
    )
