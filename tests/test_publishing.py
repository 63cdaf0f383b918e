"""Tests for publishing area extracts and municipal deliveries with extra feed columns. All data is synthetic."""

import csv

import pytest

from epiloom import cli
from epiloom.plans import publishing, steps
from epiloom.sources.extracts import read_extract
from tests.executed_plans import count_files_read
from tests.small_country import cases, trips, write_tables

HEADER = "Fecha;Codigo;Municipio;Activos;Curados;Casos;Fallecidos"


@pytest.fixture(scope="module")
def three_provinces(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("three_provinces"),
        daily_cases=[
            *cases("A", {0: 1, 1: 2}),
            *cases("B", {0: 4}),
            *cases("C", {0: 8}),
        ],
        province_flux=trips(
            (0, "AA", 1), (0, "BB", 1), (0, "BA", 1), (0, "CA", 1), (0, "CB", 1)
        ),
    )


def test_extract_reads_are_pruned_and_republishing_removes_stale_areas(
    spark, three_provinces, tmp_path, capsys
):
    def count_rows(level: str, area_id: int) -> list[int]:
        return [df.count() for df in read_extract(spark, out_dir, level, area_id)]

    out_dir = f"{tmp_path}/out"
    catalogue = publishing.publish_area_extracts(spark, three_provinces, out_dir).drop(
        "first_date", "last_date"
    )
    assert sorted(catalogue.collect()) == [
        ("province", 1, "A", 2, 3, 2, 2),
        ("province", 2, "B", 1, 4, 1, 1),
        ("province", 3, "C", 1, 8, 0, 0),
        ("region", 1, "Region", 3, 7, 3, 2),
        ("region", 2, "Region", 1, 8, 0, 0),
    ]
    assert [
        count_rows("region", 1),
        count_rows("province", 2),
        count_rows("province", 99),
    ] == [[3, 3], [1, 1], [0, 0]]
    assert count_files_read(read_extract(spark, out_dir, "province", 3).panel) == 1
    assert cli.main(["extract", out_dir, "province", "2", "--table", "matrix"]) == 0
    assert "flux_intra" in capsys.readouterr().out

    publishing.publish_area_extracts(
        spark, write_tables(tmp_path, daily_cases=cases("C", {0: 8})), out_dir
    )
    assert [count_rows("region", 1), count_rows("region", 2)] == [[0, 0], [1, 0]]
    assert spark.read.parquet(f"{out_dir}/extracts/panel").count() == 1


def test_panel_is_filtered_by_area(spark, three_provinces):
    def get_provinces(**filters) -> list[str]:
        return sorted(
            row.province
            for row in steps.get_area_panel(spark, three_provinces, **filters).collect()
        )

    assert [
        get_provinces(area_id=1),
        get_provinces(level="province", area_id=2),
        get_provinces(),
    ] == [[*"AAB"], ["B"], ["C"]]
    with pytest.raises(ValueError, match="level"):
        get_provinces(level="town")


def test_code_aliases_are_configurable(spark, three_provinces):
    recoded = steps.cases_under_main_code(spark, three_provinces, {"A": "Z", "B": "A"})
    assert sorted(row.code for row in recoded.collect()) == [*"ACZZ"]


def test_publishes_extra_columns_with_arbitrary_names(spark, tmp_path):
    files = {
        "municipal/1.csv": [
            f"{HEADER};Zona;zona;Zona;a=b;Casos;Poblacion",
            '02/10/2020;01001;x;1;1;5;0; N ;;late;c=d;9;"1;2"',
        ],
        "municipal/2.csv": [
            f"{HEADER};;U.C.I.",
            "01/10/2020;01001;x;1;1;;0;007;",
            "01/10/2020;01001;x;1;1;many;0;;",
        ],
        "municipal/3.csv": [f"{HEADER};Only unmatched", "01/10/2020;99999;x;1;1;1;1;y"],
    }
    landed_lines = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    input_dir = write_tables(
        tmp_path,
        landed_lines=landed_lines,
        municipal_census=[("01001", "Town", "Total", 2019, 1000)],
    )
    rows = publishing.publish_municipal_delivery(
        spark, input_dir, f"{tmp_path}/out"
    ).collect()
    extra_columns = [
        "",
        "Casos",
        "Only unmatched",
        "Poblacion",
        "U.C.I.",
        "Zona",
        "a=b",
        "zona",
    ]
    assert all([name for name, _ in row.extras] == extra_columns for row in rows)
    assert {
        (row.codigo, row.casos, row.population): [value for _, value in row.extras]
        for row in rows
    } == {
        ("01001", 5, 1000): [None, "9", None, "1;2", None, " N ", "c=d", None],
        ("01001", None, 1000): ["007", *[None] * 7],
        ("39000", 0, 0): ["0"] * 8,
    }
    assert {row.title for row in rows} == {"Covid Cases in Cantabria (01/10/2020)"}
    for part_file in (tmp_path / "out/processed/municipal-incidence").glob("*.csv"):
        assert (
            next(csv.reader(part_file.read_text().splitlines()))[10:] == extra_columns
        )
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine/municipal_lines").first().status
        == "bad_number"
    )


def test_missing_delivery_publishes_only_placeholder(spark, tmp_path):
    df = publishing.publish_municipal_delivery(spark, write_tables(tmp_path))
    assert df.select("codigo", "extras", "title").collect() == [
        ("39000", [], "Covid Cases in Cantabria ()")
    ]
