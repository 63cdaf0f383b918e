"""Utilities for materializing intermediate results in shared storage and running jobs concurrently.

Intermediate results are Parquet tables under ``spark.checkpoint.dir``. They survive executor loss,
truncate the lineage of iterative jobs, and give the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from epiloom.sources import filesystem

_SCRATCH_TABLES: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, defaulting to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epiloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Results must be saved before then."""
    scratch_paths: list[str] = []
    token = _SCRATCH_TABLES.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_TABLES.reset(token)
        for path in scratch_paths:
            filesystem.remove(spark, path)


@contextmanager
def settings_scope(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session ``settings``. They affect all threads, so enter before :func:`run_concurrently`."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup for every write that completes in this context.

    Shuffle files can be as large as the input and would otherwise remain until garbage collection.
    """
    return settings_scope(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that several jobs can reuse the result."""
    return _write_scratch_table(rows)[0]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_df())


class LoopState:
    """The materialized state of an iterative job, replaced on every iteration.

    Only the current table is retained: the previous one is deleted as soon as its replacement
    has been written.
    """

    rows: DataFrame

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Materialize ``rows`` as the current state and return the aggregate ``metrics`` observed in the same pass."""
        spark = rows.sparkSession
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        self.rows, path = _write_scratch_table(rows)
        if self._path:
            filesystem.remove(spark, self._path)
        self._path = path
        return observation.get if metrics else {}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _write_scratch_table(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    _SCRATCH_TABLES.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), path
