"""Window expressions for time series. Expressions over the same window share one shuffle and sort."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lit

from epiloom.functions.columns import ColumnOrName, as_column
from epiloom.functions.numbers import signed_ratio


def date_ordered_window(*keys: str) -> WindowSpec:
    """Build a date-ordered window per key. With one row per day, the date range bounds the partition size."""
    return Window.partitionBy(*keys).orderBy("date")


def running_total(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the cumulative sum up to and including the current row."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def percent_change(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the percent change from the previous row: 0 for the first row and for 0/0, infinite for x/0."""
    pct_change = (signed_ratio(value, lag(value).over(window)) - 1) * 100
    return coalesce(pct_change, lit(0.0))


def rolling_sum(
    value: ColumnOrName, cumulative_sum: ColumnOrName, n_rows: int, window: WindowSpec
) -> Column:
    """Sum an integer column over the last ``n_rows`` rows, returning null until that many exist.

    The result is computed by differencing ``cumulative_sum``, so its cost does not depend on ``n_rows``.
    """
    cumulative_sum = as_column(cumulative_sum)
    return cumulative_sum - lag(cumulative_sum - as_column(value), n_rows - 1).over(
        window
    )
