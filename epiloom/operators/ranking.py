"""Exact ranks within groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log2, signum

from epiloom.functions.frames import skew_join

_BUCKETS_PER_DOUBLING = 1024
# Below the base-2 logarithm of the smallest positive double.
_MIN_EXPONENT = -1100


def compute_rank_counts(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Compute the row counts ``n_below``, ``n_equal`` and ``n_above`` for each distinct non-null value in a group.

    Equal values are pre-aggregated before the shuffle. The distinct values are split into narrow buckets
    that are sorted independently, and only the bucket totals are accumulated across the group.
    """
    bucket_keys = [*group_cols, "band"]
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n_equal"))
        .withColumn("band", _log_bucket(col(value_col)))
        .repartition(*bucket_keys)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        counts.groupBy(*bucket_keys)
        .agg(F.sum("n_equal").alias("n_band"))
        .select(
            *bucket_keys,
            (F.sum("n_band").over(group_window.orderBy("band")) - col("n_band")).alias(
                "n_before"
            ),
            F.sum("n_band").over(group_window).alias("n_total"),
        )
    )
    bucket_running_count = F.sum("n_equal").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    cumulative_count = col("n_before") + col("in_band")
    return (
        counts.withColumn("in_band", bucket_running_count)
        .join(offsets, bucket_keys)
        .select(
            *group_cols,
            value_col,
            (cumulative_count - col("n_equal")).alias("n_below"),
            "n_equal",
            (col("n_total") - cumulative_count).alias("n_above"),
        )
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    group_cols: list[str],
    value_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_col``, the descending rank of ``value_col`` within each group, with ties handled as in SQL ``RANK``.

    ``value_col`` must not contain nulls. ``among`` may supply the same rows in a form that is cheaper to rescan.
    """
    rank_counts = compute_rank_counts(
        df if among is None else among, group_cols, value_col
    )
    ranks = rank_counts.select(
        *group_cols, value_col, (col("n_above") + 1).alias(rank_col)
    )
    return skew_join(df, ranks.hint("merge"), [*group_cols, value_col])


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket id that is non-decreasing in ``value``. Values in a bucket differ by under 0.07%."""
    magnitude = (
        log2(F.abs(value.cast("double"))) - _MIN_EXPONENT
    ) * _BUCKETS_PER_DOUBLING
    return coalesce(floor(signum(value) * magnitude), lit(0))
