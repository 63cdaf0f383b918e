"""Exactly-once ingestion of delivered files into typed tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from epiloom.functions.columns import first_matching_label
from epiloom.sources.deliveries import (
    DELIVERIES,
    FLUX,
    OK,
    REJECTED_SCHEMA,
    DeliveryFormat,
    get_valid_rows,
    rejected,
)
from epiloom.sources.store import Store, Table
from epiloom.workspace import materialize_all

LOADED_FILES = Table(
    "loaded_files",
    "file_name string, kind string, n_lines bigint, n_ok bigint, n_rejected bigint",
)
REJECTED_LINES = Table("rejected_lines", REJECTED_SCHEMA)
TABLES_BY_KIND = {
    kind: Table(kind.kind, kind.schema, partition_by=["date"] if kind is FLUX else [])
    for kind in DELIVERIES
}


def filter_unloaded_lines(landed_lines: DataFrame, store: Store) -> DataFrame:
    """Return the lines of files that have not yet been loaded into the store."""
    return landed_lines.join(store.read(LOADED_FILES), "file_name", "left_anti")


def build_file_audit(lines: DataFrame, *parsed_dfs: DataFrame) -> DataFrame:
    """Return each file's delivery kind and its total, accepted and rejected line counts."""
    status = col("status")
    raw_lines = lines.select("file_name", lit(None).cast("string").alias("status"))
    line_statuses = reduce(
        DataFrame.union,
        (df.select("file_name", "status") for df in parsed_dfs),
        raw_lines,
    )
    kind = first_matching_label(
        {fmt.kind: col("file_name").startswith(f"{fmt.kind}/") for fmt in DELIVERIES},
        "unknown",
    )
    return line_statuses.groupBy("file_name").agg(
        kind.alias("kind"),
        count_if(status.isNull()).alias("n_lines"),
        count_if(status == OK).alias("n_ok"),
        count_if(status != OK).alias("n_rejected"),
    )


class FileLoader:
    """Loads files into one typed table per delivery kind, recording rejected lines and a per-file audit."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def load(
        self,
        landed_lines: DataFrame,
        only: DeliveryFormat | None = None,
        label: str | None = None,
    ) -> None:
        """Load the new files in ``landed_lines``, which must hold complete files; ``only`` restricts to one kind."""
        new_lines = filter_unloaded_lines(
            only.lines(landed_lines) if only else landed_lines, self.store
        )
        kinds: Sequence[DeliveryFormat] = [only] if only else DELIVERIES
        parsed_dfs = materialize_all(*(kind.parse(new_lines) for kind in kinds))
        changes = {
            **{
                TABLES_BY_KIND[kind]: get_valid_rows(df)
                for kind, df in zip(kinds, parsed_dfs)
            },
            REJECTED_LINES: reduce(DataFrame.union, map(rejected, parsed_dfs)),
            LOADED_FILES: build_file_audit(new_lines, *parsed_dfs),
        }
        self.store.commit(changes, label)

    def audit(self) -> DataFrame:
        """Return the audit table, with one row per loaded file."""
        return self.store.read(LOADED_FILES)

    def rows(self, kind: DeliveryFormat) -> DataFrame:
        """Return the typed rows for one delivery kind."""
        return self.store.read(TABLES_BY_KIND[kind])

    def line_report(self, kind: DeliveryFormat) -> DataFrame:
        """Return every loaded data line of one kind with its ``status`` and, if accepted, its parsed values."""
        rejected_lines = kind.lines(self.store.read(REJECTED_LINES)).drop("line_text")
        return rejected_lines.unionByName(
            self.rows(kind).withColumn("status", lit(OK)), allowMissingColumns=True
        )
