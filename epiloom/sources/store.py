"""Parquet tables with atomic batch commits, for incremental and streaming jobs.

A batch writes a new directory for each table it changes, followed by one commit marker listing those
tables. Readers only see batches with a marker, so commits are atomic across tables, existing data stays
readable if a job is interrupted, and a restarted job rewrites the uncommitted batch. A store supports
only one writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from epiloom.sources import filesystem
from epiloom.workspace import run_concurrently

DELETED = "deleted"


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a table in a store.

    A table without a ``key`` is append-only; ``distinct`` deduplicates new rows against stored ones. With
    a key, rows are upserted, or deleted if their optional ``deleted`` column is true. Every
    ``snapshot_every`` commits to a keyed table, the modified partitions are compacted into a snapshot,
    which bounds the read cost. ``sort_by`` sorts rows within files to enable data skipping. Disabling
    ``rebalance`` skips the shuffle by partition columns, so each task writes one file for every
    partition it has rows for.

    A ``grouped`` table has a low-cardinality key, such as a date, with many rows per value. A batch
    replaces all rows for a key value with its own non-deleted rows, so reads do not shuffle the data rows.
    """

    name: str
    schema: str
    key: list[str] = field(default_factory=list)
    distinct: bool = False
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    snapshot_every: int = 16
    grouped: bool = False
    rebalance: bool = True

    def conform(self, df: DataFrame, *extra: Column) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, then append the ``extra`` columns."""
        return df.select(
            *(
                F.col(col.name).cast(col.dataType)
                for col in StructType.fromDDL(self.schema)
            ),
            *extra,
        )


class _Batch(NamedTuple):
    """A committed batch. Its marker file is named ``number.table+table.snapshot+snapshot.label``."""

    number: int
    tables: list[str]
    snapshots: list[str]
    label: str

    @classmethod
    def from_marker(cls, name: str) -> "_Batch":
        number, tables, snapshots, label = name.split(".", 3)
        return cls(int(number), tables.split("+"), snapshots.split("+"), label)

    def marker(self) -> str:
        return f"{self.number:09d}.{'+'.join(self.tables)}.{'+'.join(self.snapshots)}.{self.label}"


class Store:
    """A directory of tables that are committed atomically. Write cost scales with the size of the changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._batches = [
            _Batch.from_marker(name)
            for name in filesystem.list_names(spark, f"{path}/_commits")
        ]

    @property
    def is_empty(self) -> bool:
        """Whether the store has no committed batches."""
        return not self._batches

    def has_batch(self, label: str | None) -> bool:
        """Return whether a batch with this label has been committed."""
        return any(batch.label == label for batch in self._batches)

    def read(self, table: Table, n_batches: int | None = None) -> DataFrame:
        """Read the table as of the latest commit or the store's first ``n_batches``, isolated from later commits."""
        batches = self._live_batches(table, n_batches)
        if not batches:
            return self.spark.createDataFrame([], table.schema).limit(0)
        if not table.key:
            return table.conform(self._scan(table, batches))
        snapshot = self._snapshot(table, batches[0])
        if len(batches) == 1:
            return snapshot
        changes = self._scan(table, batches[1:])
        if len(batches) > 2 and table.grouped:
            latest_batches = changes.groupBy(*table.key).agg(
                F.max("batch").alias("batch")
            )
            changes = changes.join(
                broadcast(latest_batches), latest_batches.columns, "left_semi"
            )
        elif len(batches) > 2:
            recency_rank = row_number().over(
                Window.partitionBy(*table.key).orderBy(desc("batch"))
            )
            changes = changes.withColumn("age", recency_rank).filter(F.col("age") == 1)
        return _apply_changes(table, snapshot, changes)

    def stage(self, changes: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Write part of the next batch without committing, and read it back for computing the remaining changes."""
        batch_id = len(self._batches)
        run_concurrently(
            self.spark,
            *(
                partial(self._write, table, df, batch_id)
                for table, df in changes.items()
            ),
        )
        return [table.conform(self._scan(table, [batch_id])) for table in changes]

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        label: str | None = None,
        staged: Sequence[Table] = (),
    ) -> None:
        """Write ``changes``, which may be derived from this store, and commit them with the ``staged`` tables."""
        batch_id = len(self._batches)
        tables = [*staged, *changes]
        run_concurrently(
            self.spark,
            *(
                partial(self._write, table, df, batch_id)
                for table, df in changes.items()
            ),
        )
        snapshots = [table.name for table in tables if self._snapshot_is_due(table)]
        batch = _Batch(
            batch_id, [table.name for table in tables], snapshots, label or "unlabelled"
        )
        filesystem.create_marker(self.spark, f"{self.path}/_commits/{batch.marker()}")
        self._batches.append(batch)

    def _live_batches(self, table: Table, n_batches: int | None = None) -> list[int]:
        """Return the batch IDs needed to read a table: its latest snapshot, if any, and all subsequent changes."""
        batches = [
            batch for batch in self._batches[:n_batches] if table.name in batch.tables
        ]
        start_id = max(
            (batch.number for batch in batches if table.name in batch.snapshots),
            default=0,
        )
        return [batch.number for batch in batches if batch.number >= start_id]

    def _snapshot_is_due(self, table: Table) -> bool:
        return (
            bool(table.key)
            and not 0 < len(self._live_batches(table)) < table.snapshot_every
        )

    def _snapshot(self, table: Table, batch_id: int) -> DataFrame:
        """Read the snapshot at ``batch_id``, taking each partition from the latest snapshot that wrote it."""
        history = self._batches[: batch_id + 1] if table.partition_by else []
        folders = (
            self._folder(table, batch.number)
            for batch in history
            if table.name in batch.snapshots
        )
        latest_folders = {
            name: folder
            for folder in folders
            for name in filesystem.list_names(self.spark, folder)
        }
        partition_paths = [
            f"{folder}/{name}" for name, folder in latest_folders.items() if "=" in name
        ]
        df = self._open(table, partition_paths or [self._folder(table, batch_id)])
        return table.conform(df.filter(F.col(DELETED).isNull()))

    def _compacted(self, table: Table, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` and return all rows in the partitions modified since the last snapshot."""
        df = _apply_changes(table, self.read(table), changes)
        batches = self._live_batches(table)
        if not table.partition_by or not batches:
            return df
        column = table.partition_by[0]
        uncompacted = self._scan(table, batches).filter(F.col("batch") > batches[0])
        partitions = (
            changes.select(column)
            .union(uncompacted.select(column))
            .distinct()
            .collect()
        )
        # Add a tombstone per partition so that an emptied one is still written and supersedes its older versions.
        tombstones = self.spark.createDataFrame(
            partitions, df.select(column).schema
        ).withColumn(DELETED, lit(True))
        affected_df = df.filter(F.col(column).isin([row[column] for row in partitions]))
        return affected_df.unionByName(tombstones, allowMissingColumns=True)

    def _write(self, table: Table, df: DataFrame, batch_id: int) -> None:
        if table.key:
            df = table.conform(
                df,
                F.col(DELETED) if DELETED in df.columns else lit(False).alias(DELETED),
            )
        else:
            df = table.conform(df)
        if self._snapshot_is_due(table):
            df = self._compacted(table, df)
        if table.distinct:
            df = df.subtract(self.read(table))
        if table.partition_by and table.rebalance:
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        df.write.mode("overwrite").parquet(
            self._folder(table, batch_id), partitionBy=list(table.partition_by)
        )

    def _scan(self, table: Table, batches: Sequence[int]) -> DataFrame:
        return self._open(
            table, [self._folder(table, batch_id) for batch_id in batches]
        )

    def _open(self, table: Table, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.schema}, {DELETED} boolean, batch bigint"
        )
        return reader.option("basePath", f"{self.path}/{table.name}").parquet(*folders)

    def _folder(self, table: Table, batch_id: int) -> str:
        return f"{self.path}/{table.name}/batch={batch_id}"


def filter_newer_rows(
    incoming: DataFrame, stored: DataFrame, key: list[str], version: Column
) -> DataFrame:
    """Return the ``incoming`` rows whose key is new or whose ``version`` is greater than the stored one.

    Committing only these rows makes a merge idempotent and independent of batch order.
    """
    joined = incoming.join(
        stored.select(*key, version.alias("stored_version")), key, "left"
    )
    return joined.filter(coalesce(version > F.col("stored_version"), lit(True))).drop(
        "stored_version"
    )


def build_changeset(old_df: DataFrame, new_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the upserts and deletes that turn the stored ``old_df`` into ``new_df``."""
    values = struct(*(name for name in old_df.columns if name not in key))
    joined = old_df.select(*key, values.alias("old")).join(
        new_df.select(*key, values.alias("new")), key, "full"
    )
    changed = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(*key, "new.*", F.col("new").isNull().alias(DELETED))


def _apply_changes(table: Table, df: DataFrame, changes: DataFrame) -> DataFrame:
    changed_keys = (
        broadcast(changes.select(*table.key).distinct()) if table.grouped else changes
    )
    unchanged = df.join(changed_keys, table.key, "left_anti")
    upserts = changes.filter(~F.col(DELETED))
    return table.conform(unchanged).union(table.conform(upserts))
