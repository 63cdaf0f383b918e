"""The input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

# Total new cases, followed by cases per test type: PCR, antibody, antigen, ELISA and unknown.
CASE_COUNTS = ("total", "pcr", "ac", "ag", "elisa", "unk")
# Currently active cases, followed by cumulative recoveries, diagnosed cases and deaths.
MUNICIPAL_COUNTS = ("activos", "curados", "casos", "fallecidos")

_CASES = "code string, case_date string, " + ", ".join(
    f"{name} bigint" for name in CASE_COUNTS
)
_TRIPS = (
    "trip_date date, province_origin string, province_id_origin bigint, "
    "province_destination string, province_id_destination bigint, flux double"
)

SCHEMAS = {
    "daily_cases": _CASES,
    "case_revisions": f"revision_id bigint, published_at timestamp_ntz, {_CASES}, withdrawn boolean",
    "province_codes": "code string, province string",
    "provinces": "id_provincia bigint, provincia string, id_auto bigint, autonomia string",
    "province_census": "provincias string, sexo string, periodo int, total string",
    "province_flux": _TRIPS,
    "survey_flux": _TRIPS,
    "province_locations": "province_id bigint, province string, lat double, lon double",
    "municipal_cases": "fecha string, codigo string, municipio string, "
    + ", ".join(f"{name} bigint" for name in MUNICIPAL_COUNTS),
    "municipal_census": "codigo string, municio string, metrica string, ano int, total bigint",
    "municipal_boundaries": "feature_id bigint, properties_json string, geometry_json string",
    "landed_lines": "file_name string, line_no bigint, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the Parquet file or directory ``name.parquet`` in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
