"""The province dimension: names, regions, feed codes and populations.

These tables scale with the size of the country, so no operator applies a broadcast hint. That is
left to callers who know the table sizes, and to Spark's own statistics.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when


def select_provinces(official_provinces: DataFrame) -> DataFrame:
    """Select ``province_id``, ``province``, ``region_id`` and ``region`` from the official province list."""
    return official_provinces.select(
        col("id_provincia").alias("province_id"),
        col("provincia").alias("province"),
        col("id_auto").alias("region_id"),
        col("autonomia").alias("region"),
    )


def build_code_lookup(province_codes: DataFrame, provinces: DataFrame) -> DataFrame:
    """Map each ``code`` of a known province to its ``province_id``. A province may have several codes."""
    return province_codes.join(provinces, "province").select("code", "province_id")


def with_aliases(province_codes: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Map each alias to the province of its canonical code, replacing any existing row for the alias."""
    code = col("code")
    code_exprs = [
        when(~code.isin(*aliases), code),
        *(when(code == canonical, alias) for alias, canonical in aliases.items()),
    ]
    return (
        province_codes.withColumn("code", explode(array_compact(array(*code_exprs))))
        if aliases
        else province_codes
    )


def join_population(provinces: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``population``, keeping only provinces where it is positive so that rates are defined."""
    return provinces.join(population.filter(col("population") > 0), "province_id")


def join_locations(provinces: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, keeping only provinces with valid coordinates."""
    valid_locations = locations.filter(
        col("lat").between(-90, 90) & col("lon").between(-180, 180)
    )
    return provinces.join(
        valid_locations.select("province_id", "lat", "lon"), "province_id"
    )
