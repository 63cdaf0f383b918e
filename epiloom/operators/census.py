"""Populations from the census by province, sex and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from epiloom.functions.columns import first_matching_label
from epiloom.functions.numbers import grouped_integer, leading_id

CENSUS_YEAR = 2019
# Census labels for both sexes (also used for the national total), men and women.
TOTAL, MEN, WOMEN = "Total", "Hombres", "Mujeres"


def filter_province_totals(census: DataFrame, year: int = CENSUS_YEAR) -> DataFrame:
    """Filter the census to province-level totals for both sexes in ``year``."""
    return census.filter(
        (col("sexo") == TOTAL) & (col("periodo") == year) & (col("provincias") != TOTAL)
    )


def get_province_population(census: DataFrame, year: int = CENSUS_YEAR) -> DataFrame:
    """Return one ``population`` per ``province_id``, taking the maximum if there are duplicates."""
    totals = _parse_census_figures(filter_province_totals(census, year))
    return totals.groupBy("province_id").agg(F.max("figure").alias("population"))


def get_unparseable_totals(census: DataFrame, year: int = CENSUS_YEAR) -> DataFrame:
    """Return the province totals that :func:`get_province_population` cannot parse, with the ``reason``."""
    reason = first_matching_label(
        {
            "bad_province_id": leading_id("provincias").isNull(),
            "bad_total": grouped_integer("total").isNull(),
        }
    )
    return (
        filter_province_totals(census, year)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def census_trends(census: DataFrame) -> DataFrame:
    """Compute population by province and year, pivoted by sex and with year-over-year growth."""

    def population_for(sex: str) -> Column:
        return F.max(when(col("sexo") == sex, col("figure")))

    yearly = (
        _parse_census_figures(census.filter(col("sexo").isin(TOTAL, MEN, WOMEN)))
        .groupBy("province_id", col("periodo").alias("census_year"))
        .agg(
            population_for(TOTAL).alias("population"),
            population_for(MEN).alias("men"),
            population_for(WOMEN).alias("women"),
        )
    )
    year_window = Window.partitionBy("province_id").orderBy(
        col("census_year").cast("long")
    )
    return yearly.withColumns(
        {
            "women_share": try_divide("women", "population"),
            "growth_factor": try_divide(
                "population", F.max("population").over(year_window.rangeBetween(-1, -1))
            ),
            "adds_up": col("men") + col("women") == col("population"),
        }
    )


def _parse_census_figures(census: DataFrame) -> DataFrame:
    parsed = census.withColumns(
        {"province_id": leading_id("provincias"), "figure": grouped_integer("total")}
    )
    return parsed.dropna(subset=["province_id", "figure"])
