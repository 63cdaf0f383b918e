"""Nowcast the final values of recent case counts that are still subject to revision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from epiloom.functions.numbers import at_least_zero, sum_or_zero
from epiloom.operators.revisions import build_change_log
from epiloom.workspace import materialize

_PROVINCE_DAY_KEY = ["province_id", "date"]
_N_QUANTILES = 200


def nowcast_cases(
    cases: DataFrame,
    revisions: DataFrame,
    codes: DataFrame,
    n_days: int = 21,
    maturity_days: int = 42,
    coverage: float = 0.9,
) -> DataFrame:
    """Estimate each province's final PCR counts for the ``n_days`` ending on the latest case date.

    Counts at least ``maturity_days`` old are used to estimate, per age, the ``revision_chance`` and, separately,
    the size of a revision relative to the count. ``nowcast`` is the median outcome, which minimises absolute
    error and equals the reported count unless most counts of that age are revised in the same direction.
    ``expected`` is the mean and should be used for sums. The interval from ``lower`` to ``upper`` contains the
    reported count and, conditional on a revision, a ``coverage`` fraction of the outcomes. Without revision
    history, all estimates equal the reported count.
    """
    changes = materialize(
        build_change_log(cases, revisions).join(codes, "code").drop("code")
    )
    latest_case_date, as_of_date = changes.agg(
        F.max("date"), F.max(greatest("date", "known_on"))
    ).first()
    min_age = (as_of_date - latest_case_date).days if latest_case_date else 0
    ages = range(min_age, min_age + n_days)
    changes_with_age = changes.withColumn("age_days", datediff(lit(as_of_date), "date"))
    revision_stats = _estimate_revision_distribution(
        changes_with_age.filter(col("age_days") >= maturity_days), ages
    )
    recent_counts = (
        changes_with_age.filter(col("age_days") <= ages[-1])
        .groupBy(*_PROVINCE_DAY_KEY, "age_days")
        .agg(F.sum("change").alias("reported"))
    )

    def apply_revision(relative_change: Column) -> Column:
        revised_count = at_least_zero(
            col("reported") + relative_change * _revision_scale()
        )
        return (
            when(relative_change.isNotNull(), revised_count)
            .otherwise(col("reported"))
            .cast("double")
        )

    def get_quantile(probability: Column) -> Column:
        return get("quantiles", F.round(probability * _N_QUANTILES).cast("int"))

    revision_prob = col("rises") + col("falls")
    median_position = when(col("rises") > 0.5, 1 - 0.5 / revision_prob).when(
        col("falls") > 0.5, 0.5 / revision_prob
    )
    nowcast = apply_revision(get_quantile(median_position))
    lower, upper = (
        apply_revision(get_quantile(lit(probability)))
        for probability in ((1 - coverage) / 2, (1 + coverage) / 2)
    )
    # The statistics have one row per age, so at most n_days rows are broadcast.
    return recent_counts.join(broadcast(revision_stats), "age_days", "left").select(
        *_PROVINCE_DAY_KEY,
        "age_days",
        "reported",
        nowcast.alias("nowcast"),
        least(lower, nowcast, "reported").alias("lower"),
        greatest(upper, nowcast, "reported").alias("upper"),
        coalesce(revision_prob, lit(0.0)).alias("revision_chance"),
        apply_revision(revision_prob * col("mean_change")).alias("expected"),
    )


def _estimate_revision_distribution(
    mature_changes: DataFrame, ages: range
) -> DataFrame:
    """Estimate, per age, the fractions of counts later revised up or down and the relative size of the revisions.

    Only days with at least one revision are replayed at each age; the others are just counted.
    """
    revised = mature_changes.join(
        mature_changes.dropna(subset="known_on"), _PROVINCE_DAY_KEY, "left_semi"
    )
    changes_by_age = revised.withColumn("age_days", explode(lit(list(ages))))
    was_known = col("known_on").isNull() | (
        datediff("known_on", "date") <= col("age_days")
    )
    snapshots = changes_by_age.groupBy(*_PROVINCE_DAY_KEY, "age_days").agg(
        F.sum(when(was_known, col("change"))).alias("reported"),
        sum_or_zero(when(~was_known, col("change"))).alias("to_come"),
    )
    change = when(col("reported").isNotNull() & (col("to_come") != 0), col("to_come"))
    revision_stats = snapshots.groupBy("age_days").agg(
        count_if(change > 0).alias("rises"),
        count_if(change < 0).alias("falls"),
        count_if(col("reported").isNull()).alias("n_unreported"),
        (F.sum(change) / F.sum(when(change.isNotNull(), _revision_scale()))).alias(
            "mean_change"
        ),
        percentile_approx(
            change / _revision_scale(),
            [n / _N_QUANTILES for n in range(_N_QUANTILES + 1)],
        ).alias("quantiles"),
    )
    n_counts = mature_changes.agg(count_distinct(*_PROVINCE_DAY_KEY)).scalar() - col(
        "n_unreported"
    )
    return revision_stats.withColumns(
        {name: try_divide(name, n_counts) for name in ("rises", "falls")}
    )


def _revision_scale() -> Column:
    return F.abs("reported") + 1
