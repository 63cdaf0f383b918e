"""Strict date parsing and calendar weeks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    datediff,
    next_day,
    struct,
    unix_date,
    when,
)

from epiloom.functions.columns import ColumnOrName, as_column

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date, returning null for other formats and invalid dates."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}\z"),
        iso_text.try_cast("date"),
    )


def week_end(date: ColumnOrName = "date") -> Column:
    """Return the Sunday on or after ``date``, which identifies its Monday-to-Sunday week."""
    return next_day(date_sub(date, 1), "SUN").alias("week_end")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end`` as a long."""
    return datediff(end, start).cast("long")


def date_range_window(
    keys: list[str], start: int, end: int, date_col: str = "date"
) -> WindowSpec:
    """Build a window partitioned by ``keys``, spanning day offsets ``start`` to ``end`` inclusive."""
    return (
        Window.partitionBy(*keys).orderBy(unix_date(date_col)).rangeBetween(start, end)
    )


def date_bounds_subquery(df: DataFrame) -> Column:
    """Return a scalar subquery with the ``first`` and ``last`` date of ``df`` as a struct."""
    return df.agg(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    ).scalar()
