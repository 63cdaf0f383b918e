"""Tests for the incremental table store, sinks and the shared workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from epiloom import workspace
from epiloom.sources import sinks
from epiloom.sources.store import Store, Table

KEYED_TABLE = Table("keyed", "k int, v string", key=["k"], snapshot_every=3)
APPEND_TABLE = Table("log", "k int, v string")
CHANGE_SCHEMA = "k int, v string, deleted boolean"


def test_upserts_and_deletions_across_snapshots(spark, frame, tmp_path):
    batches = [
        [(1, "a"), (2, "b"), (9, None)],
        [(2, None), (3, "c")],
        [(2, "d"), (3, None)],
        [(1, None)],
        [(4, "e")],
    ]
    expected, history = {}, []
    for batch in batches:
        Store(spark, str(tmp_path)).commit(
            {KEYED_TABLE: frame(CHANGE_SCHEMA, *((k, v, v is None) for k, v in batch))}
        )
        expected = {k: v for k, v in (expected | dict(batch)).items() if v}
        history.append(expected)
    store = Store(spark, str(tmp_path))
    assert [
        dict(store.read(KEYED_TABLE, n + 1).collect()) for n in range(len(batches))
    ] == history
    assert {
        Path(path).parent.name for path in store.read(KEYED_TABLE).inputFiles()
    } == {"batch=3", "batch=4"}


def test_snapshot_rewrites_only_changed_partitions(spark, frame, tmp_path):
    table = Table(
        "parted",
        "part int, k int, v string",
        key=["part", "k"],
        partition_by=["part"],
        snapshot_every=2,
    )
    batches = [
        {(0, 1): "a", (1, 1): "b", (1, 2): "c", (2, 1): "d", (3, 1): "e"},
        {(1, 1): "f"},
        {(2, 1): None},
        {(3, 1): None},
        {(2, 5): "g"},
    ]
    expected, history = {}, []
    for batch in batches:
        changes_df = frame(
            f"part int, {CHANGE_SCHEMA}",
            *((*key, v, v is None) for key, v in batch.items()),
        )
        Store(spark, str(tmp_path)).commit({table: changes_df})
        expected = {key: v for key, v in (expected | batch).items() if v}
        history.append(sorted((*key, v) for key, v in expected.items()))
    store = Store(spark, str(tmp_path))
    assert [
        sorted(store.read(table, n + 1).collect()) for n in range(len(batches))
    ] == history
    written_partitions = [
        sorted(path.name for path in tmp_path.glob(f"parted/batch={n}/part=*"))
        for n in (2, 4)
    ]
    assert written_partitions == [["part=1", "part=2"], ["part=2", "part=3"]]


def test_failed_commit_leaves_all_tables_unchanged(spark, frame, tmp_path):
    store = Store(spark, str(tmp_path))
    df = frame(APPEND_TABLE.schema, (1, "a"))
    store.commit({KEYED_TABLE: df, APPEND_TABLE: df}, "first")
    failing_df = spark.range(1).select(
        lit(1).alias("k"), raise_error("executor lost").alias("v")
    )
    with pytest.raises(Exception, match="executor lost"):
        store.commit({APPEND_TABLE: df, KEYED_TABLE: failing_df}, "second")

    reopened_store = Store(spark, str(tmp_path))
    assert reopened_store.has_batch("first") and not reopened_store.has_batch("second")
    assert (
        reopened_store.read(APPEND_TABLE).collect()
        == reopened_store.read(KEYED_TABLE).collect()
        == [(1, "a")]
    )
    reopened_store.commit(
        {APPEND_TABLE: df, KEYED_TABLE: frame(APPEND_TABLE.schema, (1, "b"))}, "second"
    )
    assert (
        reopened_store.read(APPEND_TABLE).count(),
        reopened_store.read(KEYED_TABLE).collect(),
    ) == (2, [(1, "b")])


def test_date_partition_overwrite_preserves_other_partitions(spark, frame, tmp_path):
    monday = date(2020, 10, 5)
    tuesday = date(2020, 10, 6)
    path = str(tmp_path)
    sinks.write_by_date(
        frame("date date, n int", (monday, 1), (tuesday, 2), (tuesday, 3)), path
    )
    sinks.overwrite_date_partitions(frame("date date, n int", (tuesday, 4)), path)
    assert sorted(spark.read.parquet(path).collect()) == [(1, monday), (4, tuesday)]


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = workspace.LoopState()
    state.advance(spark.range(3))
    previous_checkpoint = Path(urlparse(state.rows.inputFiles()[0]).path)
    assert previous_checkpoint.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert state.advance(
        state.rows.select((col("id") * 2).alias("id")), total=F.sum("id")
    ) == {"total": 6}
    assert not previous_checkpoint.exists()


def test_scratch_scope_deletes_only_tables_materialized_in_scope(spark):
    outer_df = workspace.materialize(spark.range(2))
    with workspace.scratch_scope(spark):
        scoped_files = [
            df.inputFiles()[0] for df in workspace.materialize_all(outer_df, outer_df)
        ]
    assert not any(Path(urlparse(path).path).exists() for path in scoped_files)
    assert outer_df.count() == 2


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_grouped_table_replaces_all_rows_per_key_across_snapshots(
    spark, frame, tmp_path
):
    table = Table(
        "grouped", "k int, v string", key=["k"], snapshot_every=3, grouped=True
    )
    store = Store(spark, str(tmp_path))
    for batch in [
        {1: "ab", 2: "cd", 3: "e"},
        {1: "fg", 2: "h"},
        {2: "-"},
        {3: "-ij"},
        {2: "k"},
    ]:
        store.commit(
            {
                table: frame(
                    CHANGE_SCHEMA,
                    *((k, v, v == "-") for k, values in batch.items() for v in values),
                )
            }
        )
    history = [
        "".join(sorted(row.v for row in store.read(table, n).collect()))
        for n in range(1, 6)
    ]
    assert history == ["abcde", "efgh", "efg", "fgij", "fgijk"]
