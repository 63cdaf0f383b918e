"""Streaming ingestion of landed files into their target tables."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.incremental.files import FileLoader
from epiloom.sources.text_lines import LANDING_OPTIONS, as_landed_lines, located_lines
from epiloom.streaming.runner import StreamJob


class LandedFiles(StreamJob):
    """Ingests a stream of landed lines and exposes the load audit. Each batch must contain complete files."""

    def __init__(self, spark: SparkSession, path: str):
        self.loader = FileLoader(spark, path)
        self.store = self.loader.store

    def apply(self, batch: DataFrame, label: str) -> None:
        self.loader.load(batch, label=label)

    def read(self) -> DataFrame:
        return self.loader.audit()


class LandingFolder(LandedFiles):
    """Ingests CSV files moved into ``cases/``, ``flux/`` and ``municipal/`` under ``landing_dir``."""

    def __init__(self, spark: SparkSession, path: str, landing_dir: str):
        super().__init__(spark, path)
        self._folder = landing_dir

    def watch(self, files_per_batch: int = 1000) -> DataFrame:
        """Return this job's input stream, read from the landing directory."""
        reader = self.store.spark.readStream.options(
            **LANDING_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        return located_lines(reader.text(self._folder))

    def apply(self, batch: DataFrame, label: str) -> None:
        super().apply(as_landed_lines(batch, self._folder), label)
