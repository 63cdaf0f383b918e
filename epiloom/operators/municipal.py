"""Municipal snapshots of cumulative counts, and their rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lag,
    lit,
    regexp_extract,
    struct,
)

from epiloom.functions.columns import ColumnOrName, first_matching_label, named
from epiloom.functions.dates import parse_day_first_date, days_between
from epiloom.functions.frames import sort_merge_join, with_column_evaluated_once
from epiloom.functions.numbers import PER_100K, rate_per_100k, signed_ratio
from epiloom.functions.series import date_ordered_window
from epiloom.sources.tables import MUNICIPAL_COUNTS


@dataclass(frozen=True)
class Placeholder:
    """An area that has a boundary but no population or cases."""

    code: str
    name: str


# Uninhabited common land that would otherwise render as a gap in the map.
COMMON_LAND = Placeholder("39000", "Comunidad Campoo-Cabuerniga")
MAPPED_REGION = "Cantabria"


def select_municipalities(census: DataFrame) -> DataFrame:
    """Select ``codigo``, ``municipality`` and ``population`` from the municipal census."""
    return census.select(
        "codigo", col("municio").alias("municipality"), col("total").alias("population")
    )


def extract_province_id(code: ColumnOrName) -> Column:
    """Extract the province id (all but the last three digits) from a municipal code of 4 to 18 digits."""
    return regexp_extract(code, r"\A([0-9]{1,15})[0-9]{3}\z", 1).try_cast("long")


def with_census(snapshots: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the population and replace the feed's name with the census name, dropping unknown municipalities."""
    return snapshots.drop("municipio").join(municipalities, "codigo")


def municipal_rates(snapshots: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute cases per capita and per 100,000 for each row. Extra feed columns are placed last."""
    rates = with_census(snapshots, municipalities).withColumns(
        {
            "incidence_rel": signed_ratio("casos", "population"),
            "incidence_100k": signed_ratio(
                col("casos").cast("double") * PER_100K, "population"
            ),
        }
    )
    base_cols = [
        "fecha",
        "codigo",
        *MUNICIPAL_COUNTS,
        "municipality",
        "population",
        "incidence_rel",
        "incidence_100k",
    ]
    return rates.select(
        *base_cols, *(named(name) for name in rates.columns if name not in base_cols)
    )


def get_first_snapshot_date(rates: DataFrame) -> DataFrame:
    """Return a single row with the first ``fecha``, ordered by code and then date string; null for empty input."""
    first_row = F.min(struct("codigo", col("fecha").isNull(), "fecha"))
    return rates.agg(first_row["fecha"].alias("fecha"))


def map_title(snapshot_date: ColumnOrName, region: str = MAPPED_REGION) -> Column:
    """Build the map title for a snapshot, leaving the parentheses empty if the date is null."""
    return concat(
        lit(f"Covid Cases in {region} ("), coalesce(snapshot_date, lit("")), lit(")")
    )


def add_placeholder(rates: DataFrame, area: Placeholder = COMMON_LAND) -> DataFrame:
    """Append a zero-filled row for ``area``, because the map does not render areas with missing values."""
    overrides = {
        "fecha": col("fecha"),
        "codigo": lit(area.code),
        "municipality": lit(area.name),
    }
    placeholder_cols = [
        overrides.get(field.name, lit(0)).cast(field.dataType) for field in rates.schema
    ]
    return rates.union(get_first_snapshot_date(rates).select(*placeholder_cols))


def is_placeholder() -> Column:
    """Return whether a row came from :func:`add_placeholder`. Real rows with zero population have no finite rate."""
    return (col("population") == 0) & (col("incidence_rel") == 0)


def parse_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Parse ``fecha`` into ``date``, dropping rows with a null code, a null case count or an invalid date."""
    parsed_snapshots = with_column_evaluated_once(
        snapshots.dropna(subset=["codigo", "casos"]),
        "date",
        parse_day_first_date("fecha"),
    )
    return parsed_snapshots.select("codigo", "date", *MUNICIPAL_COUNTS).dropna(
        subset="date"
    )


def get_rejected_snapshots(
    snapshots: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return rows with an unknown code, an invalid date or a null case count, with the rejection ``reason``."""
    reason = first_matching_label(
        {
            "unknown_municipality": col("known").isNull(),
            "bad_date": parse_day_first_date("fecha").isNull(),
            "null_count": col("casos").isNull(),
        }
    )
    joined = snapshots.join(
        municipalities.select("codigo", lit(True).alias("known")), "codigo", "left"
    )
    return (
        joined.withColumn("reason", reason)
        .drop("known")
        .filter(col("reason").isNotNull())
    )


def snapshot_version() -> Column:
    """Return the sort key for a municipality's snapshots: date, then the counts as tie-breakers, nulls first."""
    return struct("date", "casos", "activos", "curados", "fallecidos")


def get_latest_snapshots(
    parsed_snapshots: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return the latest counts and rate for each municipality, regardless of the snapshot's age."""
    latest = (
        parsed_snapshots.groupBy("codigo")
        .agg(F.max(snapshot_version()).alias("row"))
        .select("codigo", "row.*")
    )
    rate = rate_per_100k("casos", "population").alias("incidence_100k")
    return sort_merge_join(latest, municipalities, ["codigo"]).select(
        "codigo", "municipality", "date", *MUNICIPAL_COUNTS, "population", rate
    )


def get_cumulative_cases(
    parsed_snapshots: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Deduplicate to the maximum ``casos`` per municipality and date, then inner join the census."""
    return (
        parsed_snapshots.groupBy("codigo", "date")
        .agg(F.max("casos").alias("casos"))
        .join(municipalities, "codigo")
    )


def compute_new_cases(cumulative: DataFrame) -> DataFrame:
    """Compute new cases between consecutive snapshots and their daily rate per 100,000."""
    window = date_ordered_window("codigo")
    deltas = cumulative.withColumns(
        {
            "days_since": days_between("date", lag("date").over(window)),
            "new_cases": col("casos") - lag("casos").over(window),
        }
    )
    daily_rate = rate_per_100k("new_cases", "population") / col("days_since")
    return deltas.select(
        "codigo",
        "date",
        "casos",
        "days_since",
        "new_cases",
        daily_rate.alias("daily_rate_100k"),
    )


def reconcile_with_panel(cumulative: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare summed municipal cases with the province's latest cumulative count on or before each snapshot.

    Both sides have one row per province and day, so this as-of join is implemented by unioning them
    and forward-filling the panel value within each province.
    """
    municipal_totals = (
        cumulative.groupBy(extract_province_id("codigo").alias("province_id"), "date")
        .agg(
            count("*").alias("n_municipalities"),
            F.sum("casos").alias("municipal_casos"),
        )
        .dropna(subset="province_id")
    )
    report = struct(col("date").alias("panel_date"), "cases_acc")
    reports = panel.select("province_id", "date", report.alias("report"))
    as_of_window = date_ordered_window("province_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        municipal_totals.unionByName(reports, allowMissingColumns=True)
        .withColumn("report", F.max("report").over(as_of_window))
        .dropna(subset="n_municipalities")
        .select(*municipal_totals.columns, "report.*")
        .withColumn("difference", col("municipal_casos") - col("cases_acc"))
    )
