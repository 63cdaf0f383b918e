"""Number parsing, ratios and rates. These expressions never raise, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    nanvl,
    regexp_extract,
    replace,
    rint,
    signum,
    try_divide,
    when,
)

from epiloom.functions.columns import ColumnOrName, as_column

PER_100K = 100_000


def strict_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign as a long; return null for other input."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def strict_decimal(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign and decimal part as a double; return null for other input."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def leading_id(label: ColumnOrName) -> Column:
    """Parse the first token of a label such as ``02 Name`` as a long; return null unless it has 1 to 18 digits."""
    return regexp_extract(label, r"(?U)\A\s*([0-9]{1,18})(\s|\z)", 1).try_cast("long")


def grouped_integer(text: ColumnOrName) -> Column:
    """Parse an integer with dots as thousands separators (``84.200``); return null unless it has 1 to 18 digits."""
    digits = replace(text, lit("."), lit(""))
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long"))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(value) < math.inf


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0))


def at_least_zero(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(as_column(value), lit(0))


def signed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning signed infinity for x/0 and null for 0/0 or a null operand."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    is_infinite = (denominator == 0) & (numerator != 0)
    return when(is_infinite, signum(numerator) * math.inf).otherwise(
        try_divide(numerator, denominator)
    )


def rate_per_100k(count: ColumnOrName, population: ColumnOrName) -> Column:
    """Return the unrounded rate per 100,000 inhabitants, or null if the population is not positive."""
    population = as_column(population)
    return when(population > 0, as_column(count).cast("double") * PER_100K / population)


def rounded_incidence(count: ColumnOrName, population: ColumnOrName) -> Column:
    """Return the incidence per 100,000 inhabitants as published: an integer, with 0 for a null count.

    Divides before scaling and rounds half to even. Both choices affect the result: 3 cases in a
    population of 40,000 give 7, not 8.
    """
    return coalesce(rint(try_divide(count, population) * PER_100K), lit(0)).cast("long")
