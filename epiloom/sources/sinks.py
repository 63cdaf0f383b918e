"""Writers that overwrite existing output and log the number of rows written."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from epiloom.functions.columns import named
from epiloom.workspace import settings_scope

LOG = logging.getLogger(__name__)

# Escape quotes by doubling them, as other tools expect, and disable trimming so that text round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
ROWS_PER_FILE = 2_000_000
# Parquet's default row group size, which is buffered in memory for each open file.
_ROW_GROUP_BYTES = 128 << 20


def write_csv(
    rows: DataFrame,
    path: str,
    labels: Mapping[str, str] | None = None,
    separator: str = ",",
    rows_per_file: int = ROWS_PER_FILE,
    compression: str = "none",
) -> int:
    """Write CSV files with headers, renaming columns according to ``labels``, and return the row count."""
    options = {
        **CSV_OPTIONS,
        "sep": separator,
        "maxRecordsPerFile": rows_per_file,
        "compression": compression,
    }
    return _write(
        rows.withColumnsRenamed(dict(labels or {})),
        path,
        lambda writer: writer.options(**options).csv(path),
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _write(
        rows, path, lambda writer: writer.parquet(path, partitionBy=list(partition_by))
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(named, rows.columns))
    )


def concurrent_partition_writers(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``n_partitions`` partitions at once instead of sorting by partition.

    The default row group buffer is split across the open files, so task memory does not grow with the row count.
    """
    return settings_scope(
        spark,
        {
            "spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1),
            "parquet.block.size": str(_ROW_GROUP_BYTES // n_partitions),
        },
    )


def write_quarantine(rows: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write rejected rows to ``quarantine/name`` for later inspection."""
    return write_table(rows, f"{base_dir}/quarantine/{name}")


def write_report(report: DataFrame, path: str) -> None:
    """Write a single-row report and log its metrics."""
    LOG.info("%s: %s", path, write_table(report, path).first().asDict())


def write_by_date(rows: DataFrame, path: str, rebalance: bool = True) -> DataFrame:
    """Write a table partitioned by date, splitting partitions too large for one task into several files.

    ``rebalance`` can be disabled if the input is already range-partitioned by date.
    """
    return write_table(
        rows.hint("rebalance", "date") if rebalance else rows, path, ["date"]
    )


def overwrite_date_partitions(rows: DataFrame, path: str) -> int:
    """Overwrite only the date partitions present in ``rows``, in a table written by :func:`write_by_date`."""
    return _write(
        rows.hint("rebalance", "date"),
        path,
        lambda writer: writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, partitionBy="date"
        ),
    )


def _write(rows: DataFrame, path: str, save: Callable[[DataFrameWriter], None]) -> int:
    observation = Observation()
    save(rows.observe(observation, count("*").alias("n_rows")).write.mode("overwrite"))
    n_rows = observation.get["n_rows"]
    LOG.info("Wrote %d rows to %s", n_rows, path)
    return n_rows
