"""Tests for job side outputs: tables, exported files and quarantined rows."""

import csv
from collections import Counter
from pathlib import Path

import pytest

from epiloom.incremental import counts, files, snapshots
from epiloom.plans.catalog import JOBS
from epiloom.sources.store import Store
from epiloom.sources.tables import read_table


@pytest.fixture
def run_twice(spark, data_dir, tmp_path):
    """Run a job twice against the same output directory, so that every test also checks idempotency."""

    def run_job(job_name: str) -> list:
        JOBS[job_name](spark, data_dir, str(tmp_path))
        return JOBS[job_name](spark, data_dir, str(tmp_path)).collect()

    return run_job


@pytest.fixture
def written(spark, tmp_path):
    return lambda subdir: spark.read.parquet(f"{tmp_path}/{subdir}").collect()


def read_csv_rows(csv_dir: Path) -> list[dict]:
    lines_per_file = (
        part_file.read_text().splitlines(keepends=True)
        for part_file in csv_dir.glob("*.csv")
    )
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def test_every_trip_row_is_partitioned_by_date_or_quarantined(
    spark, data_dir, run_twice, written
):
    trips = run_twice("clean_trips")
    rejected = written("quarantine/province_flux")
    assert (
        sum(row.n_rows for row in trips) + len(rejected)
        == read_table(spark, data_dir, "province_flux").count()
    )
    assert {"null_date", "null_place", "null_flux", "negative_flux"} <= {
        row.reason for row in rejected
    }
    assert len(written(f"trips/date={trips[0].date}")) == sum(
        row.date == trips[0].date for row in trips
    )


def test_validation_report_matches_quarantined_row_counts(run_twice, written):
    report = run_twice("validate_inputs")
    failure_counts = Counter()
    for table in {row.table_name for row in report}:
        for row in written(f"quarantine/{table}_rules"):
            failure_counts[table, row.rule] += row.copies
    assert failure_counts == Counter(
        {
            (row.table_name, row.rule): row.n_failed
            for row in written("validation_report")
        }
    )


def test_features_are_stored_or_quarantined(run_twice, written):
    features = run_twice("boundary_features")
    stored = written("boundaries")
    rejected = written("quarantine/municipal_boundaries")
    assert all(row.geometry_json for row in stored)
    assert sorted(row.feature_id for row in stored) == sorted(
        row.feature_id for row in features if row.usable
    )
    invalid_ids = [
        row.feature_id for row in features if row.code is None or not row.usable
    ]
    assert sorted(row.feature_id for row in rejected) == sorted(invalid_ids)


def test_flow_map_locations_match_flow_endpoints(run_twice, tmp_path):
    flows = run_twice("flow_map_export")
    assert len(read_csv_rows(tmp_path / "flow_map/flows")) == len(flows)
    locations = read_csv_rows(tmp_path / "flow_map/locations")
    assert list(locations[0]) == ["id", "name", "lat", "lon"]
    endpoint_ids = {
        location_id
        for row in flows
        for location_id in (row.origin_id, row.destination_id)
    }
    assert sorted(int(row["id"]) for row in locations) == sorted(endpoint_ids)


def test_zoom_and_metric_partitions_are_readable_individually(run_twice, written):
    tile_counts = {
        (row.tile_x, row.tile_y): row.n_features
        for row in run_twice("map_tile_index")
        if row.zoom == 9
    }
    assert (
        Counter((row.tile_x, row.tile_y) for row in written("map_tiles/zoom=9"))
        == tile_counts
    )
    assert len(run_twice("province_metric_long")) == 5 * len(
        written("province_metrics/metric=incidence 7")
    )


def test_rejected_lines_keep_their_raw_text(spark, data_dir, run_twice, tmp_path):
    statuses = {
        (row.file_name, row.line_no): row.status
        for row in run_twice("ingest_municipal_files")
    }
    raw_lines = {
        (row.file_name, row.line_no): row.line_text
        for row in read_table(spark, data_dir, "landed_lines").collect()
    }
    rejected = (
        Store(spark, f"{tmp_path}/deliveries").read(files.REJECTED_LINES).collect()
    )
    assert sorted(rejected) == sorted(
        (*key, status, raw_lines[key])
        for key, status in statuses.items()
        if status != "ok"
    )


@pytest.mark.parametrize(
    ("job", "folder", "table", "reasons"),
    [
        (
            "upsert_case_revisions",
            "revised_counts",
            counts.REJECTED_ROWS,
            {"null_code", "bad_date"},
        ),
        (
            "municipal_latest",
            "municipal_latest",
            snapshots.REJECTED_ROWS,
            {"unknown_municipality", "bad_date"},
        ),
    ],
)
def test_repeated_merge_does_not_duplicate_quarantined_rows(
    spark, run_twice, tmp_path, job, folder, table, reasons
):
    run_twice(job)
    rejected = Store(spark, f"{tmp_path}/{folder}").read(table).collect()
    assert len(rejected) == len(set(rejected)) and reasons <= {
        row.reason for row in rejected
    }
