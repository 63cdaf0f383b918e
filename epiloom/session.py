"""SparkSession builders with configuration tuned for these jobs.

The settings only affect performance; every job returns the same result in any session.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capital cities are hot keys; splitting their skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more stages than the default codegen cache holds,
    # and artifact isolation would make each micro-batch's session recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Settings for datasets that fit on a single machine.
LOCAL_SETTINGS = {
    # Counts and repeated names compress about 20x, so size on disk understates the processing cost.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Above this many groups per task, aggregates such as collect_list fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def get_cluster_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName("epiloom")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def get_local_session(
    cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, using all cores by default."""
    cores = cores or os.cpu_count()
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return get_cluster_session(
        {**LOCAL_SETTINGS, **parallelism_settings, **(overrides or {})}
    )
