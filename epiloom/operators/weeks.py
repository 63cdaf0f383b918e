"""Helpers for packing daily values into arrays with one row per week.

The origin and destination names make up most of a trip row's size, and join and aggregation costs are
mostly per row. Storing a link's seven days in one array cuts the row count by a factor of seven after
the first aggregation, while expressions can still be evaluated per day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    get,
    lit,
    posexplode,
    weekday,
)

from epiloom.functions.dates import week_end

_DAY_OFFSETS = range(7)
# Maps a day index within a packed week (Monday = 0) to a column expression.
DayExpression = Callable[[int], Column]


def pack_weeks(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Pack each measure into an array of seven daily values per key and ``week_end``, with nulls for missing days.

    ``measures`` maps each column to the SQL aggregate function, such as ``"max"``, applied to each day's rows.
    """

    def pack_measure(name: str, agg_func: str) -> Column:
        daily_sql = ", ".join(
            f"{agg_func}(if(weekday = {day}, {name}, NULL))" for day in _DAY_OFFSETS
        )
        return expr(f"array({daily_sql})").alias(name)

    by_week = df.withColumn("weekday", weekday("date")).groupBy(*keys, week_end())
    return by_week.agg(
        *(pack_measure(name, agg_func) for name, agg_func in measures.items())
    )


def unpack_weeks(packed: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Explode packed ``measures`` into one row per key and ``date``, dropping days where the first measure is null."""
    exploded = packed.select("*", posexplode(measures[0]).alias("day", "first")).filter(
        col("first").isNotNull()
    )
    daily_values = [get(name, "day").alias(name) for name in measures]
    return exploded.select(
        *keys, date_add("week_end", col("day") - 6).alias("date"), *daily_values
    )


def day_accessor(measure: str) -> DayExpression:
    """Return a function that reads a packed measure by day index."""
    return col(measure).getItem


def build_week_array(day_expr: DayExpression) -> Column:
    """Build a seven-element array by evaluating ``day_expr`` for each day of the week."""
    return array(*map(day_expr, _DAY_OFFSETS))


def aggregate_by_day(
    agg_func: Callable[[Column], Column], day_expr: DayExpression
) -> Column:
    """Aggregate ``day_expr`` over a group with ``agg_func``, such as ``F.sum``, into an array of daily results."""
    return build_week_array(lambda day: agg_func(day_expr(day)))


def count_non_null_days(measure: str) -> Column:
    """Count the non-null daily values of a packed measure in each row."""
    return sum_over_week(lambda day: get(measure, day).isNotNull().cast("long"))


def sum_over_week(day_expr: DayExpression) -> Column:
    """Sum ``day_expr`` over the seven days of each row, treating nulls as 0."""
    return sum(coalesce(day_expr(day), lit(0)) for day in _DAY_OFFSETS)
