"""Aggregate the raw case feed into daily counts by province."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from epiloom.errors import DataQualityError
from epiloom.functions.columns import first_matching_label
from epiloom.functions.dates import iso_date
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.functions.numbers import sum_or_zero


def parse_case_dates(cases: DataFrame) -> DataFrame:
    """Parse ``case_date`` into ``date``, dropping rows with a null code or an invalid date."""
    parsed_cases = with_column_evaluated_once(
        cases, "date", iso_date("case_date")
    ).drop("case_date")
    return parsed_cases.filter(col("code").isNotNull() & col("date").isNotNull())


def resolve_aliases(cases: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Replace each alias in ``code`` with its canonical code."""
    return cases.replace(dict(aliases), subset="code") if aliases else cases


def sum_by_code_day(parsed_cases: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Sum the counts by code and day, including late-arriving rows, corrections and duplicates."""
    return _sum_by(parsed_cases, ["code", "date"], count_cols)


def roll_up_to_province(
    daily_by_code: DataFrame, code_lookup: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Roll up daily counts from code level to province level, dropping unknown codes.

    The result is partitioned by province, so downstream per-province windows need no further shuffle.
    """
    return _sum_by(
        daily_by_code.join(code_lookup, "code").repartition("province_id"),
        ["province_id", "date"],
        count_cols,
    )


def sum_by_province_day(
    parsed_cases: DataFrame, code_lookup: DataFrame, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cases to one row per province and reported day.

    Rows are pre-aggregated by code so that a hot key in the feed does not skew the join.
    """
    return roll_up_to_province(
        sum_by_code_day(parsed_cases, count_cols), code_lookup, count_cols
    )


def aggregate_daily_pcr(parsed_cases: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Sum PCR-confirmed cases by ``province_id`` and ``date`` as ``cases_new``, the basis for incidence."""
    return sum_by_province_day(parsed_cases, code_lookup, ["pcr"]).withColumnRenamed(
        "pcr", "cases_new"
    )


def get_rejected_cases(cases: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Return rows with an unknown code or an invalid date, with the rejection ``reason``."""
    known_codes = code_lookup.select("code", lit(True).alias("known")).distinct()
    reason = first_matching_label(
        {
            "unknown_code": col("known").isNull(),
            "bad_date": iso_date("case_date").isNull(),
        }
    )
    return (
        cases.join(known_codes, "code", "left")
        .select(*cases.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def get_invalid_key_cases(cases: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`parse_case_dates`, with the rejection ``reason``."""
    reason = first_matching_label(
        {"null_code": col("code").isNull(), "bad_date": iso_date("case_date").isNull()}
    )
    return cases.withColumn("reason", reason).dropna(subset="reason")


def require_valid_cases(cases: DataFrame, code_lookup: DataFrame) -> None:
    """Raise :class:`DataQualityError` with the offending code or date if any row would be rejected."""
    for row in get_rejected_cases(cases, code_lookup).take(1):
        if row.reason == "unknown_code":
            raise DataQualityError(f"Unknown province code {row.code!r}")
        raise DataQualityError(f"Bad case date {row.case_date!r} for code {row.code!r}")


def _sum_by(df: DataFrame, keys: list[str], count_cols: Sequence[str]) -> DataFrame:
    if not count_cols:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in count_cols)
    )
