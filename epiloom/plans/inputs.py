"""Input tables and derived DataFrames shared across jobs."""

from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from epiloom.geo.features import filter_valid_features, parse_features
from epiloom.operators import municipal
from epiloom.operators.areas import (
    build_code_lookup,
    join_locations,
    join_population,
    select_provinces,
    with_aliases,
)
from epiloom.operators.cases import aggregate_daily_pcr, parse_case_dates
from epiloom.operators.census import CENSUS_YEAR, get_province_population
from epiloom.operators.coverage import trip_support
from epiloom.operators.matrix import deduplicate_trips, pack_panel_weeks
from epiloom.operators.panel import build_province_panel
from epiloom.operators.trips import clean_trips, drop_null_key_trips, weekly_trips
from epiloom.sources.sizing import broadcast_if_small, repartition_if_small
from epiloom.sources.tables import read_table
from epiloom.workspace import materialize, materialize_all, new_scratch_path

Aliases = Mapping[str, str]


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path in the shared workspace."""
    return out_dir or new_scratch_path(spark, "output")


class Inputs:
    """Lazily built DataFrames derived from the input tables, which ``table`` loads by name.

    ``aliases`` maps alternative codes in the case feed to canonical codes in the code table.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        census_year: int = CENSUS_YEAR,
        aliases: Aliases | None = None,
    ):
        self.table = cache(table)
        self._census_year = census_year
        self._aliases = aliases or {}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        census_year: int = CENSUS_YEAR,
        aliases: Aliases | None = None,
    ) -> "Inputs":
        """Create an instance backed by the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir), census_year, aliases)

    @cached_property
    def provinces(self) -> DataFrame:
        """Province dimension table, including each province's region."""
        return select_provinces(self.table("provinces"))

    @cached_property
    def codes(self) -> DataFrame:
        """Lookup table mapping each known feed code to its province."""
        province_codes = self.table("province_codes")
        return broadcast_if_small(
            build_code_lookup(
                with_aliases(province_codes, self._aliases), self.provinces
            ),
            province_codes,
        )

    @cached_property
    def areas(self) -> DataFrame:
        """Provinces with a positive population."""
        population = get_province_population(
            self.table("province_census"), self._census_year
        )
        return broadcast_if_small(
            join_population(self.provinces, population), self.table("provinces")
        )

    @cached_property
    def located(self) -> DataFrame:
        """Provinces with known coordinates."""
        geocoded = join_locations(self.provinces, self.table("province_locations"))
        return broadcast_if_small(geocoded, self.table("provinces"))

    @cached_property
    def cases(self) -> DataFrame:
        """Case rows with a non-null code and a valid date."""
        return parse_case_dates(self.table("daily_cases"))

    @cached_property
    def revisions(self) -> DataFrame:
        """Case revisions with a non-null code and a valid date."""
        return parse_case_dates(self.table("case_revisions"))

    @cached_property
    def daily(self) -> DataFrame:
        """PCR cases aggregated by province and reported day."""
        return aggregate_daily_pcr(self.cases, self.codes)

    @cached_property
    def panel(self) -> DataFrame:
        """Daily incidence panel by province."""
        return build_province_panel(self.daily, self.areas)

    @cached_property
    def stored_panel(self) -> DataFrame:
        """Province panel, materialized to avoid recomputation in jobs that read it several times."""
        return materialize(self.panel)

    @cached_property
    def trips(self) -> DataFrame:
        """Cleaned trips from the primary mobility source."""
        return clean_trips(self.table("province_flux"))

    @cached_property
    def weekly_trips(self) -> DataFrame:
        """Cleaned trips from the primary mobility source, with one row per link and week."""
        return weekly_trips(self.table("province_flux"))

    @cached_property
    def matrix_inputs(self) -> list[DataFrame]:
        """Weekly trips and panel, materialized because building the mobility matrix reads each twice."""
        return materialize_all(
            deduplicate_trips(self.table("province_flux")), pack_panel_weeks(self.panel)
        )

    @cached_property
    def trip_support(self) -> DataFrame:
        """Availability, per panel row, of the trips required to build a mobility matrix row."""
        return trip_support(
            drop_null_key_trips(self.table("province_flux")), self.panel
        )

    @cached_property
    def municipalities(self) -> DataFrame:
        """All municipalities in the census."""
        return municipal.select_municipalities(self.table("municipal_census"))

    @cached_property
    def municipal_rates(self) -> DataFrame:
        """Snapshot rows for known municipalities, with their incidence rates."""
        return municipal.municipal_rates(
            self.table("municipal_cases"), self.municipalities
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """Municipal snapshot rows with a non-null date, count and code."""
        return municipal.parse_snapshot_dates(self.table("municipal_cases"))

    @cached_property
    def latest(self) -> DataFrame:
        """Latest counts and rate for each municipality."""
        return municipal.get_latest_snapshots(self.snapshots, self.municipalities)

    @cached_property
    def boundaries(self) -> DataFrame:
        """Municipal boundaries as GeoJSON strings, repartitioned if small so that parsing uses all cores."""
        return repartition_if_small(self.table("municipal_boundaries"))

    @cached_property
    def features(self) -> DataFrame:
        """Parsed boundary features with a code and a valid geometry."""
        return filter_valid_features(parse_features(self.boundaries))
