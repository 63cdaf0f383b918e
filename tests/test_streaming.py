"""Tests for streaming jobs, restarted between deliveries that contain late and duplicate rows."""

from datetime import date, datetime

import pytest

from epiloom import cli
from epiloom.incremental.files import FileLoader
from epiloom.incremental.panel import REJECTED_ROWS
from epiloom.plans import streams
from epiloom.sources import deliveries
from epiloom.streaming.runner import read_feed
from epiloom.streaming.trips import UNDATED_ROWS


def october_date(day: int) -> date:
    return date(2020, 10, day)


def make_case(code, day: int, pcr) -> tuple:
    return (code, f"2020-10-{day:02d}", pcr, pcr, 0, 0, 0, 0)


def make_trip(day: int | None, origin, destination, flux) -> tuple:
    return (day and october_date(day), origin, None, destination, None, flux)


@pytest.fixture(scope="module")
def static_dir(frame, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("static")
    tables = {
        "provinces": [(1, "A", 1, "R"), (2, "B", 1, "R"), (3, "C", 1, "R")],
        "province_codes": [("a", "A"), ("a2", "A"), ("b", "B")],
        "province_census": [
            ("01 A", "Total", 2019, "1.000"),
            ("02 B", "Total", 2019, "100"),
        ],
        "daily_cases": [
            make_case("a", 1, 5),
            make_case("a", 1, 5),
            make_case("a2", 2, 1),
            make_case("b", 12, 7),
        ],
    }
    for name, rows in tables.items():
        frame(name, *rows).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture
def deliver(spark, frame, static_dir, tmp_path):
    """Append rows to the named feeds and run a new job instance until all available input is processed.

    The last checkpoint commit is deleted after each run to simulate a crash, so the next run replays that micro-batch.
    """

    def run_job(build_job, **feeds):
        for table, rows in feeds.items():
            frame(table, *rows).write.mode("append").parquet(f"{tmp_path}/{table}")
        job, stream = build_job(
            spark,
            static_dir,
            f"{tmp_path}/store",
            lambda table: read_feed(spark, table, f"{tmp_path}/{table}"),
        )
        result = sorted(map(tuple, job.catch_up(stream).collect()), key=str)
        commits_dir = tmp_path / "store/_checkpoint/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        run_job.store = job.store
        return result

    return run_job


def test_late_arriving_date_recomputes_later_panel_rows(deliver):
    first_result = deliver(
        streams.live_panel,
        daily_cases=[make_case("a", day, 1) for day in range(3, 9)]
        + [make_case("b", 1, 2)],
    )
    assert [row[-2] for row in first_result] == [0] * 7
    second_result = deliver(
        streams.live_panel,
        daily_cases=[
            make_case("a2", 1, 4),
            make_case("a", 8, 1),
            make_case("zz", 8, 1),
        ],
    )
    assert [(row[4].day, row[6], row[-2]) for row in second_result] == [
        (1, 4, 0),
        (3, 5, 0),
        (4, 6, 0),
        (5, 7, 0),
        (6, 8, 0),
        (7, 9, 0),
        (8, 11, 1100),
        (1, 2, 0),
    ]
    assert [row.code for row in deliver.store.read(REJECTED_ROWS).collect()] == ["zz"]


def test_revisions_retract_superseded_counts(deliver):
    def make_revision(
        revision_id: int, code: str, day: int, pcr: int, withdrawn: bool = False
    ) -> tuple:
        return (
            revision_id,
            datetime(2020, 11, revision_id),
            *make_case(code, day, pcr),
            withdrawn,
        )

    newer_revisions = [
        make_revision(5, "a", 1, 3),
        make_revision(6, "b", 12, 0, withdrawn=True),
    ]
    assert deliver(streams.revised_totals, case_revisions=newer_revisions) == [
        (1, october_date(4), 4, 4, 1)
    ]
    late_revisions = [
        make_revision(1, "a", 1, 50),
        make_revision(2, "b", 12, 9),
        make_revision(3, "b", 20, 2),
        newer_revisions[0],
    ]
    assert deliver(streams.revised_totals, case_revisions=late_revisions) == [
        (1, october_date(4), 4, 4, 1),
        (2, october_date(25), 2, 2, 1),
    ]


def test_late_report_merges_two_episodes(deliver):
    reports = [
        make_case("a", 1, 1),
        make_case("a", 4, 1),
        make_case("a", 8, 2),
        make_case("a", 6, 0),
        make_case("b", 9, 1),
    ]
    assert len(deliver(streams.transmission_episodes, daily_cases=reports)) == 3
    late_reports = [
        make_case("a2", 5, 4),
        make_case("a", 1, 1),
        make_case("a", 12, 1),
        make_case("b", 7, 1),
    ]
    assert deliver(streams.transmission_episodes, daily_cases=late_reports) == [
        (1, october_date(1), october_date(8), 5, 9),
        (1, october_date(12), october_date(12), 1, 1),
        (2, october_date(7), october_date(9), 2, 2),
    ]


def test_province_is_flagged_stale_as_event_time_advances(deliver):
    never_reported_row = (3, 0, None, None, True)
    first_result = deliver(
        streams.silent_provinces,
        daily_cases=[make_case("a", 5, None), make_case("b", 3, 1)],
    )
    assert first_result == [
        (1, 1, october_date(5), 0, False),
        (2, 1, october_date(3), 2, False),
        never_reported_row,
    ]
    second_result = deliver(
        streams.silent_provinces,
        daily_cases=[
            make_case("a2", 6, 1),
            make_case("a", 1, 1),
            make_case("zz", 30, 1),
        ],
    )
    assert second_result == [
        (1, 3, october_date(6), 0, False),
        (2, 1, october_date(3), 3, True),
        never_reported_row,
    ]


def test_redelivered_trips_are_deduplicated(deliver):
    trips = [make_trip(1, "A", None, None), make_trip(1, "A", "B", 2.0)]
    assert (
        len(
            deliver(
                streams.distinct_trips,
                province_flux=[*trips, *trips, make_trip(None, "A", "B", 1.0)],
            )
        )
        == 2
    )
    changed_trip = make_trip(1, "A", "B", 3.0)
    assert set(
        deliver(streams.distinct_trips, province_flux=[*trips, changed_trip])
    ) == {*trips, changed_trip}
    assert deliver.store.read(UNDATED_ROWS).count() == 1


def test_sliding_windows_use_max_flux_for_duplicate_trips(deliver):
    deliver(
        streams.sliding_inflow,
        province_flux=[
            make_trip(4, "A", "B", 5.0),
            make_trip(5, "C", "B", 0.0),
            make_trip(4, "B", "B", 9.0),
        ],
    )
    windows = deliver(
        streams.sliding_inflow,
        province_flux=[make_trip(4, "A", "B", 3.0), make_trip(5, "C", "B", 8.0)],
    )
    assert sorted(windows) == [
        ("B", october_date(4), 5, 1, 5),
        ("B", october_date(11), 13, 2, 8),
        ("B", october_date(18), 8, 1, 8),
    ]


def test_import_pressure_joins_trips_and_cases_in_any_arrival_order(deliver):
    trips = [make_trip(1, "A", "C", 100.0), make_trip(1, "B", "C", 10.0)]
    first_result = deliver(
        streams.import_pressure,
        province_flux=trips,
        daily_cases=[make_case("a", 1, 10), make_case("a", 2, 20)],
    )
    assert first_result == [("C", october_date(1), 1, 100, 1)]
    trips = [make_trip(1, "A", "C", 50.0), make_trip(2, "A", "B", 50.0)]
    second_result = deliver(
        streams.import_pressure,
        province_flux=trips,
        daily_cases=[make_case("a2", 1, 10), make_case("b", 1, 50)],
    )
    assert second_result == [
        ("B", october_date(2), 1, 50, 1),
        ("C", october_date(1), 2, 110, 7),
    ]


def test_landing_files_are_ingested_incrementally(spark, tmp_path):
    # These files, including their malformed lines, are synthetic test data.
    files = {
        "cases/week 1+2%.csv": "h\r\nNA,2020-10-01,1,1,0,0,0,0\r\n\r\nNA,someday,1,1,0,0,0,0\r\n",
        "flux/a.csv": "\ufeffd,flux,province origin,province id origin,province destination,province id destination\n"
        '2020-10-01,2.5,"A, La",1,B,2',
        "notes/read.txt": "hello\n",
    }
    landing_dir = tmp_path / "landing"
    store_dir = str(tmp_path / "store")
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_bytes(text.encode())
        if not name.startswith("flux"):
            assert cli.main(["watch", str(landing_dir), store_dir]) == 0
    loader = FileLoader(spark, store_dir)
    assert sorted(loader.audit().collect()) == [
        ("cases/week 1+2%.csv", "cases", 4, 1, 1),
        ("flux/a.csv", "flux", 2, 1, 0),
        ("notes/read.txt", "unknown", 1, 0, 0),
    ]
    assert loader.rows(deliveries.FLUX).collect() == [
        ("flux/a.csv", 2, october_date(1), "A, La", 1, "B", 2, 2.5)
    ]
