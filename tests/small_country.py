"""Small synthetic tables for tests with hand-computed results. Dates are given as day offsets from ``MONDAY``."""

from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.sources.tables import SCHEMAS

MONDAY = date(2020, 10, 5)


def make_province_tables(
    region_ids: dict[str, int], unpopulated: str = ""
) -> dict[str, list[tuple]]:
    """Build province tables with IDs from 1 and names as codes. A population of 100,000 makes incidence a case sum."""
    provinces = list(enumerate(region_ids, 1))
    return {
        "provinces": [
            (province_id, name, region_ids[name], "Region")
            for province_id, name in provinces
        ],
        "province_codes": [(name, name) for name in region_ids],
        "province_census": [
            (f"{province_id:02} {name}", "Total", 2019, "100.000")
            for province_id, name in provinces
            if name != unpopulated
        ],
    }


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables. By default, region 1 has A and B, and region 2 has C and D (which has no census row)."""
    rows_by_table = (
        make_province_tables({"A": 1, "B": 1, "C": 2, "D": 2}, unpopulated="D") | tables
    )
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def day_number(value):
    """Convert a date or datetime to its day offset from ``MONDAY``. Return other values unchanged."""
    return value.toordinal() - MONDAY.toordinal() if isinstance(value, date) else value


def cases(code: str, counts_by_day: dict[int, int | None]) -> list[tuple]:
    return [
        (code, str(day(offset)), count, count)
        for offset, count in counts_by_day.items()
    ]


def make_cases_for_incidences(
    code: str, incidence_by_day: dict[int, int]
) -> list[tuple]:
    """Build case rows yielding the given 14-day incidences for up to 14 days, after 13 much earlier zero-case rows."""
    deltas = [
        current - previous
        for previous, current in pairwise([0, *incidence_by_day.values()])
    ]
    return cases(
        code, dict.fromkeys(range(-100, -87), 0) | dict(zip(incidence_by_day, deltas))
    )


def trips(*flows: tuple[int, str, float | None]) -> list[tuple]:
    """Build trip feed rows from (day offset, link, flux) tuples, where link "AB" means origin A and destination B."""
    return [
        (day(offset), origin, None, destination, None, flux)
        for offset, (origin, destination), flux in flows
    ]


def make_revision(
    revision_id: int,
    published_day: int,
    code: str,
    report_day: int,
    pcr: int | None,
    withdrawn=False,
) -> tuple:
    published_at = datetime.fromisoformat(f"{day(published_day)}T18:00")
    return (
        revision_id,
        published_at,
        code,
        str(day(report_day)),
        0,
        pcr,
        0,
        0,
        0,
        0,
        withdrawn,
    )


def make_snapshot(code: str, report_day: int, count: int | None) -> tuple:
    return f"{day(report_day):%d/%m/%Y}", code, "Town", 0, 0, count, 0
