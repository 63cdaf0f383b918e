"""Read feeds as streams and apply their micro-batches to a store exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from epiloom.sources.store import Store
from epiloom.sources.tables import SCHEMAS
from epiloom.workspace import scratch_scope


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the schema of the input ``table``."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that update a stored result from a stream. Subclasses define how to apply a batch."""

    store: Store

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch and commit its changes to the store under ``label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval`` (e.g. ``"5 minutes"``), or with ``availableNow`` if unset.

        The checkpoint is kept inside the store, because neither is usable without the other.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.store.path}/_checkpoint"
        )
        return writer.foreachBatch(self._apply_once).trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"stream-{batch_id}"
        if not self.store.has_batch(label):
            with scratch_scope(self.store.spark):
                self.apply(batch, label)


def build_date_filter(batch: DataFrame, date_col: str) -> Column:
    """Build a filter matching the dates in ``batch``, using literals to allow predicate pushdown."""
    return col(date_col).isin(batch.agg(collect_set(date_col)).first()[0])
