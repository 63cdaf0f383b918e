"""Checksums for detecting whether a feed has changed since it was loaded into a store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, shiftright, xxhash64

from epiloom.errors import ChangedFeedError
from epiloom.sources.store import Store


def rows_checksum(*columns: str) -> Column:
    """Return an aggregate checksum of the column values and row count, independent of row order."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return F.hex(
        xxhash64(count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 40)))
    ).alias("digest")


def get_initial_batch_label(store: Store, feed: DataFrame) -> str:
    """Return the checksum-based batch label for the initial load of ``feed``.

    Raise ``ChangedFeedError`` if the store was initialized from different data. Later batches are applied
    on top of the initial load, so accepting a changed feed could double-count them.
    """
    label = f"initial-{feed.agg(rows_checksum(*feed.columns)).first().digest}"
    if not store.is_empty and not store.has_batch(label):
        raise ChangedFeedError(
            f"The feed has changed since {store.path} was started from it; use a new folder"
        )
    return label
