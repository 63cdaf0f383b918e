"""Test broadcasts, shuffles, sorts and read volume for jobs on the largest tables. All data is synthetic."""

import json
import re

import pytest

from epiloom.errors import DataQualityError
from epiloom.incremental.matrix import COVERAGE, IncrementalMatrix
from epiloom.plans import steps
from epiloom.plans.catalog import JOBS
from epiloom.plans.inputs import Inputs
from epiloom.sources.extracts import read_extract
from epiloom.sources.geojson import read_feature_collections
from epiloom.sources.store import Store, Table
from epiloom.streaming.trips import DistinctTrips, ImportPressure
from tests.executed_plans import capture_final_plans, count_files_read
from tests.odd_rows import make_polygon, make_square_ring
from tests.small_country import (
    cases,
    day,
    make_province_tables,
    make_snapshot,
    trips,
    write_tables,
)

MUNICIPALITY_CODES = ["01001", "01002", "01003"]


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("country"),
        daily_cases=[row for code in "ABC" for row in cases(code, {0: 1, 1: 2, 7: 3})],
        province_flux=trips(
            *(
                (offset, link, 5)
                for offset in (0, 1, 7)
                for link in ("AA", "BB", "BA", "CA", "CB")
            )
        ),
        survey_flux=trips((0, "BA", 1), (0, "BC", 2)),
        municipal_census=[
            (code, "Town", "Total", 2019, 100) for code in MUNICIPALITY_CODES
        ],
        municipal_cases=[
            make_snapshot(code, 0, n) for n, code in enumerate(MUNICIPALITY_CODES)
        ],
        municipal_boundaries=[
            (n, f'{{"COD_INE": "{code}"}}', make_polygon(make_square_ring(n, 0)))
            for n, code in enumerate(MUNICIPALITY_CODES)
        ],
    )


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def find_write_plan(output_dir: str, plans: list[str]) -> str:
    (plan,) = (
        plan
        for plan in plans
        if re.search(rf"InsertIntoHadoopFsRelationCommand \S*/{output_dir},", plan)
    )
    return plan


def get_shuffle_types(plan: str) -> list[str]:
    """Return the partitioning type of each shuffle, in reverse execution order."""
    return re.findall(r"- Exchange (\w+)partitioning", plan)


def get_last_plan(spark, job, data_dir: str) -> str:
    return capture_final_plans(spark, lambda: job(spark, data_dir))[-1]


def test_hotspots_do_not_broadcast_borders(spark, country):
    assert "Broadcast" not in get_last_plan(spark, JOBS["municipal_hotspots"], country)


def test_neighbours_do_not_broadcast_borders(spark, country):
    assert "Broadcast" not in get_last_plan(
        spark, JOBS["municipal_neighbours"], country
    )


def test_smoothed_rates_do_not_broadcast_borders(spark, country):
    assert "Broadcast" not in get_last_plan(
        spark, JOBS["smoothed_municipal_rates"], country
    )


def test_smoothed_rates_do_not_broadcast_in_any_plan(spark, country):
    assert "Broadcast" not in "".join(
        capture_final_plans(
            spark, lambda: JOBS["smoothed_municipal_rates"](spark, country)
        )
    )


def test_refresh_replaces_dates_without_joining_matrix_rows(
    spark, country, frame, tmp_path
):
    inputs = Inputs.read(spark, country)
    common_args = str(tmp_path), inputs.codes, inputs.areas, inputs.table("daily_cases")
    IncrementalMatrix(*common_args, inputs.table("province_flux")).start()
    flows = trips((0, "AA", 5), (0, "BB", 5), (0, "BA", 5), (0, "CA", 6), (0, "AB", 7))
    matrix = IncrementalMatrix(*common_args, frame("province_flux", *flows))
    plans = capture_final_plans(
        spark, lambda: matrix.refresh() or matrix.matrix_with_states()
    )
    assert not re.search(r"Join \[date#\d+, province#\d+, origin#", "".join(plans))
    assert sorted(
        matrix.matrix_with_states()
        .select("date", "province", "origin", "row_state")
        .collect()
    ) == [
        (day(0), "A", "B", "same"),
        (day(0), "A", "C", "changed"),
        (day(0), "B", "A", "new"),
    ]
    assert dict(matrix.store.read(COVERAGE).select("province", "n_rows").collect()) == {
        "A": 1,
        "B": 1,
    }


def test_rejects_matrix_store_with_incompatible_layout(spark, country, tmp_path):
    inputs = Inputs.read(spark, country)
    feeds = inputs.table("daily_cases"), inputs.table("province_flux")
    Store(spark, str(tmp_path)).commit({Table("matrix", "id bigint"): spark.range(1)})
    with pytest.raises(DataQualityError, match="new folder"):
        IncrementalMatrix(str(tmp_path), inputs.codes, inputs.areas, *feeds)


def test_feature_collection_is_read_once(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    features = [
        {
            "properties": {"n": n},
            "geometry": json.loads(make_polygon(make_square_ring(n, 0))),
        }
        for n in range(500)
    ]
    text = json.dumps({"features": features}, indent=1)
    path = f"{tmp_path}/shapes"
    spark.sql("SELECT :text AS value", {"text": text}).write.text(path)
    bytes_before = get_bytes_read()
    rows = read_feature_collections(spark, path).collect()
    assert get_bytes_read() - bytes_before < 1.5 * len(text)
    assert [json.loads(row.geometry_json) for row in sorted(rows)] == [
        feature["geometry"] for feature in features
    ]


def test_incoming_trips_are_shuffled_once(spark, country, tmp_path):
    job = DistinctTrips(spark, str(tmp_path))
    trips_df = Inputs.read(spark, country).table("province_flux")
    plans = capture_final_plans(
        spark, lambda: job.apply(trips_df.union(trips_df), "first") or job.read()
    )
    assert get_shuffle_types(find_write_plan("rows/batch=0", plans)) == ["range"]
    assert job.read().count() == trips_df.count()


def test_trips_are_cleaned_and_range_partitioned_by_date_in_one_shuffle(spark, country):
    plans = capture_final_plans(spark, lambda: JOBS["clean_trips"](spark, country))
    assert get_shuffle_types(find_write_plan("trips", plans)) == ["range"]


def test_map_layers_are_neither_broadcast_nor_sorted_by_metric(spark, country):
    plans = capture_final_plans(
        spark, lambda: JOBS["build_dashboard_tables"](spark, country)
    )
    assert not re.search(
        r"Sort \[\S*metric#|Broadcast", find_write_plan("dashboard/map", plans)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_only_rows_missing_main_flux_are_shuffled_twice(unbroadcast, country):
    plans = capture_final_plans(
        unbroadcast, lambda: JOBS["merge_flux_sources"](unbroadcast, country)
    )
    plan = find_write_plan("merged_trips", plans)
    assert sorted(get_shuffle_types(plan)) == ["hash", "hash", "range"]
    assert re.search(r"hashpartitioning\(origin#.*\n.*Filter isnull\(main_flux#", plan)


def test_province_metrics_are_partitioned_by_metric_without_sorting(
    spark, country, tmp_path
):
    plans = capture_final_plans(
        spark, lambda: JOBS["province_metric_long"](spark, country, str(tmp_path))
    )
    assert not re.search(
        r"Sort \[\S*metric#", find_write_plan("province_metrics", plans)
    )
    assert len(list(tmp_path.glob("province_metrics/metric=*"))) == 5


def test_matrix_extract_is_written_without_extra_shuffle(spark, country, tmp_path):
    plans = capture_final_plans(
        spark, lambda: JOBS["publish_area_extracts"](spark, country, str(tmp_path))
    )
    assert get_shuffle_types(find_write_plan("extracts/matrix", plans)) == [
        "range",
        "hash",
        "hash",
    ]
    province_df = read_extract(spark, str(tmp_path), "province", 2).matrix
    assert province_df.count() == 3 and count_files_read(province_df) < len(
        list(tmp_path.glob("extracts/matrix/*/*.parquet"))
    )


def test_matrix_is_sorted_without_extra_shuffle(spark, country):
    assert get_shuffle_types(
        get_last_plan(spark, steps.sorted_matrix_rows, country)
    ) == ["range", "hash", "hash"]


def test_sorted_matrix_keeps_provinces_with_duplicate_names(spark, tmp_path):
    tables = make_province_tables({"A": 1, "B": 1, "C": 2})
    tables["provinces"][2] = (3, "A", 2, "Region")
    reports = [*cases("A", {0: 1}), *cases("B", {0: 2})]
    flows = trips((0, "AA", 1), (0, "BA", 2))
    input_dir = write_tables(
        tmp_path, **tables, daily_cases=reports, province_flux=flows
    )
    actual = sorted(steps.sorted_matrix_rows(spark, input_dir).collect())
    assert actual and actual == sorted(
        steps.build_matrix_rows(spark, input_dir).collect()
    )


def test_import_pressure_batch_shuffles_trips_by_link_once(spark, country, tmp_path):
    inputs = Inputs.read(spark, country)
    job = ImportPressure(str(tmp_path), inputs.codes, inputs.areas)
    batch_df = job.combine(inputs.table("province_flux"), inputs.table("daily_cases"))
    plans = capture_final_plans(
        spark, lambda: job.apply(batch_df, "first") or job.read()
    )
    assert len(get_shuffle_types(find_write_plan("trips/batch=0", plans))) == 1
    assert not re.search(
        r"partitioning\(origin#\d+, destination#",
        find_write_plan("pressure/batch=0", plans),
    )


@pytest.mark.parametrize("job", [steps.origin_maps])
def test_nested_origins_shuffle_weekly_aggregates_not_daily_rows(spark, country, job):
    assert get_shuffle_types(get_last_plan(spark, job, country)) == [
        "range",
        "hash",
        "hash",
    ]
