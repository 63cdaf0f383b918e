"""Test that incremental results are unaffected by input batching, ordering, replays or interruptions."""

import shutil

import pytest
from pyspark.sql.functions import xxhash64

from epiloom.errors import ChangedFeedError
from epiloom.incremental import matrix
from epiloom.incremental.counts import RevisedCounts
from epiloom.incremental.files import REJECTED_LINES
from epiloom.incremental.panel import IncrementalPanel
from epiloom.incremental.snapshots import LatestSnapshots
from epiloom.plans import updates
from epiloom.plans.inputs import Inputs
from epiloom.plans.sql import load_statement
from epiloom.streaming.trips import DistinctTrips
from tests.comparing import assert_matches_sql
from tests.executed_plans import count_files_read


def make_overlapping_batches(df, *columns):
    """Return three batches: the two halves of a hash split, followed by a replay of the first."""
    in_first_half = xxhash64(*(columns or df.columns)) > 0
    return [
        df.filter(in_first_half),
        df.filter(~in_first_half),
        df.filter(in_first_half),
    ]


def test_revisions_merge_in_any_order(spark, data_dir, tmp_path):
    inputs = Inputs.read(spark, data_dir)
    counts = RevisedCounts(spark, str(tmp_path))
    counts.initialize(inputs.table("daily_cases"))
    for batch in make_overlapping_batches(inputs.table("case_revisions")):
        counts.merge(batch)
    assert_matches_sql(counts.read(), load_statement("upsert_case_revisions"), data_dir)


def test_snapshots_merge_in_any_order(spark, data_dir, tmp_path):
    inputs = Inputs.read(spark, data_dir)
    snapshots = LatestSnapshots(str(tmp_path), inputs.municipalities)
    for batch in make_overlapping_batches(inputs.table("municipal_cases")):
        snapshots.merge(batch)
    assert_matches_sql(snapshots.read(), load_statement("municipal_latest"), data_dir)


@pytest.fixture(scope="module")
def week_before(spark, data_dir, tmp_path_factory) -> str:
    """Copy the input tables without the last week of cases and with one revision absent from the current feed."""
    input_dir = tmp_path_factory.mktemp("week_before")
    inputs = Inputs.read(spark, data_dir)
    shutil.copytree(
        data_dir,
        input_dir,
        ignore=shutil.ignore_patterns("daily_cases*", "case_rev*"),
        dirs_exist_ok=True,
    )
    inputs.table("daily_cases").filter("case_date < '2021-01-20'").write.parquet(
        f"{input_dir}/daily_cases.parquet"
    )
    dropped_revision = spark.sql(
        "SELECT -1L, timestamp_ntz'2021-01-01', 'NA', '2020-08-01', 9L, 9L, 0L, 0L, 0L, 0L, false"
    )
    inputs.table("case_revisions").limit(0).union(dropped_revision).write.parquet(
        f"{input_dir}/case_revisions.parquet"
    )
    return str(input_dir)


def test_repeated_weekly_refresh_reflects_new_days_and_dropped_revision(
    spark, data_dir, week_before, tmp_path
):
    for input_dir in (week_before, data_dir, week_before):
        assert_matches_sql(
            updates.weekly_refresh(spark, input_dir, str(tmp_path)),
            load_statement("weekly_refresh"),
            input_dir,
        )


@pytest.mark.parametrize(
    "job", [updates.append_new_days, updates.upsert_case_revisions]
)
def test_incremental_job_rejects_changed_initial_feed(
    spark, data_dir, week_before, tmp_path, job
):
    job(spark, week_before, str(tmp_path))
    with pytest.raises(ChangedFeedError):
        job(spark, data_dir, str(tmp_path))


def test_small_batch_prunes_most_stored_files(spark, test_data, tmp_path):
    inputs = Inputs.read(spark, str(test_data / "sf0.01"))
    panel = IncrementalPanel(f"{tmp_path}/panel", inputs.codes, inputs.areas)
    trips = DistinctTrips(spark, f"{tmp_path}/trips")
    panel.add_cases(inputs.table("daily_cases"), "initial")
    trips.apply(inputs.table("province_flux"), "initial")
    assert (
        0
        < count_files_read(panel.read_near(inputs.daily.limit(1)))
        <= count_files_read(panel.read()) / 10
    )
    single_day_trips = inputs.table("province_flux").filter("trip_date = '2020-11-03'")
    assert (
        0
        < count_files_read(trips.read_near(single_day_trips))
        <= count_files_read(trips.read()) / 10
    )
