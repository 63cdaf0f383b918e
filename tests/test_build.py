"""Test the full build and the CLI against a directory of raw source files."""

import csv
import gzip
import json

import pytest

from epiloom import cli
from epiloom.errors import DataQualityError
from epiloom.sources import geojson
from epiloom.sources.raw_files import FORMATS
from epiloom.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.odd_rows import make_polygon, make_square_ring

FEATURES = [
    {
        "type": "Feature",
        "properties": {"COD_INE": code},
        "geometry": json.loads(make_polygon(make_square_ring(i, 0))),
    }
    for i, code in enumerate(["39014", "39000"])
]
# All values in these files, including the corrupt lines, are synthetic test data.
FILES = {
    "daily_cases": (
        "iso,day,n,pcr,a,b,c,d\n"
        "NA,2020-03-02,3,1,1,1,0,0\n"
        "NC,2020-03-02,2,2,0,0,0,0\n"
        "C,2020-03-02,4,4,0,0,0,0\n"
        "ZZ,2020-03-02,9,9,0,0,0,0\n"
        "NA,2020-03-02,9,9,0,0,0,many\n"
        "NA,2020-03-02,9,9\n"
    ),
    "province_flux": (
        "fecha,flux,province origin,province destination,province id origin,province id destination\n"
        "2020-03-02,50,Navarra,Navarra,31,31\n"
        '2020-03-02,5,"Coruña, A",Navarra,15,31\n'
        ",1,Navarra,Navarra,31,31\n"
    ),
    "municipal_cases": (
        "Codigo;Fecha;Municipio;Casos;Activos;Curados;Fallecidos;U.C.I.\r\n39014;08/03/2020;TOWN;5;1;3;1;2\r\n"
    ),
    "provinces": "\ufeffid auto;autonomia;id provincia;provincia\n15;Navarra;31;Navarra\n12;Galicia;15;Coruña, A\n",
    "province_census": "Provincias;Sexo;Periodo;Total\n31 Navarra;Total;2019;200.000\n15 Coruña, A;Total;2019;1.000\n",
    "municipal_census": "Codigo;Municio;Metrica;Ano;Total\r\n39014;Town;Total;2019;1000\r\n",
    "municipal_boundaries": json.dumps(
        {"type": "FeatureCollection", "features": FEATURES}, indent=1
    ),
}


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "region_series" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "region_series",
                data_dir,
                str(tmp_path),
                "--set",
                "metric=incidence 7",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/results/region_series").first().metric
        == "incidence 7"
    )
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "region_series", data_dir, str(tmp_path), "--set", "colour=red"]
        )


@pytest.mark.parametrize("table", FORMATS)
def test_table_round_trips_through_csv(spark, data_dir, tmp_path, table):
    FORMATS[table].write(read_table(spark, data_dir, table), str(tmp_path))
    actual_df = FORMATS[table].read(spark, str(tmp_path), multi_line=True).rows
    assert_matches_sql(actual_df, f"SELECT * FROM {table}", data_dir)


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("id auto;autonomia;provincia\n")
    with pytest.raises(DataQualityError, match="lacks the columns id provincia"):
        FORMATS["provinces"].read(spark, str(tmp_path))


def test_both_geojson_formats_yield_same_features(spark, tmp_path):
    (tmp_path / "collection.json").write_text(FILES["municipal_boundaries"])
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, FEATURES)))
    readers = {
        "collection.json": geojson.read_feature_collections,
        "lines.json": geojson.read_feature_lines,
    }
    for name, reader in readers.items():
        rows = reader(spark, str(tmp_path / name)).orderBy("geometry_json").collect()
        parsed = [
            (json.loads(row.properties_json), json.loads(row.geometry_json))
            for row in rows
        ]
        assert parsed == [
            (feature["properties"], feature["geometry"]) for feature in FEATURES
        ]


def test_feature_ids_are_unique_across_directories_and_independent_of_splits(
    spark, tmp_path
):
    for subdir in ("one", "two"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "shapes.geojson").write_text(FILES["municipal_boundaries"])
        (tmp_path / subdir / "shapes.ndjson").write_text(
            "\n".join(map(json.dumps, FEATURES * 3))
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    def read_feature_ids(session, name: str) -> set[int]:
        return {
            row.feature_id
            for row in geojson.read_features(session, f"{tmp_path}/*/{name}").collect()
        }

    assert (
        len(read_feature_ids(spark, "shapes.geojson")) == 4
        and len(read_feature_ids(spark, "shapes.ndjson")) == 12
    )
    assert read_feature_ids(spark, "shapes.ndjson") == read_feature_ids(
        small_split_session, "shapes.ndjson"
    )
