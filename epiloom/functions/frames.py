"""DataFrame helpers that steer Spark towards efficient query plans."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

# Number of narrow rows that one task can group and sort without spilling.
ROWS_PER_TASK = 500_000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With ``withColumn``, the optimizer inlines the expression into every downstream filter that
    references the column. Wrapping it in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, which can spill to disk, for two tables that both scale with the input.

    Without the hint, Spark broadcasts millions of rows when they compress to a few megabytes.
    """
    return left.join(right.hint("merge"), on, how)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions of ``left``.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. An upstream aggregation or join on the same keys violates the
    first condition, and a downstream aggregation violates the second. Adding a temporary join key
    derived from the other keys satisfies both.
    """
    keys = [on] if isinstance(on, str) else on
    hash_col = unique_column_name("route", left, right)
    key_hash = F.hash(*(col(key).cast(left.schema[key].dataType) for key in keys))
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def estimate_task_count(df: DataFrame, weight: int = 1) -> int:
    """Estimate the tasks needed to use all cores and fit ``df`` in memory, scaling its row count by ``weight``."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.count() * weight / ROWS_PER_TASK),
    )


def repartition_by_key_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` evenly by ``keys``, so that grouping by them needs no further shuffle.

    This preserves row locality, which gives much better compression than hash partitioning.
    ``df`` is also scanned for counting and sampling, so it should be cheap to compute.
    """
    return df.repartitionByRange(estimate_task_count(df), *keys)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
