"""Broadcast and repartitioning decisions based on a table's file size."""

import re
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from epiloom.sources import filesystem

_UNITS = "bkmgtp"


def broadcast_if_small(lookup_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if ``source_df`` is within the session's broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it may broadcast a well-compressed
    fact table instead of a tiny dimension built from joins. ``lookup_df`` must have at most one row per
    row of ``source_df``, whose file size then gives a reliable upper bound. If that exceeds the
    threshold, or there are no files to measure, no hint is added and the lookup uses a shuffle join.
    """
    return broadcast(lookup_df) if can_broadcast(source_df) else lookup_df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` fit within the session's broadcast threshold."""
    return _is_within_size_limit(
        df, _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores to parallelize expensive parsing, if the input fits in one scan partition."""
    if _is_within_size_limit(
        df, _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes")
    ):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def _is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    files = df.inputFiles()
    cumulative_sizes = accumulate(
        filesystem.get_file_size(df.sparkSession, path) for path in files
    )
    return bool(files) and all(size <= max_bytes for size in cumulative_sizes)


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)\s*(\w?)", df.sparkSession.conf.get(conf_key)
    ).groups()
    return int(number) * 1024 ** _UNITS.index(unit.lower())
