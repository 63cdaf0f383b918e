"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from epiloom.functions.frames import unique_column_name
from epiloom.sources.sizing import can_broadcast
from epiloom.workspace import materialize, materialize_and_clean_up, shuffle_cleanup

_BANDS_PER_PARTITION = 4
# Log2 of the maximum number of 64-bit words in a Bloom filter.
_FILTER_WORD_BITS = 20


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and release its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def store_final_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_result`` like :func:`store`, then delete its intermediate tables."""
    with shuffle_cleanup(spark):
        return materialize_and_clean_up(spark, build_result)


def store_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow table with unique keys and add a join hint that avoids sorting the texts joined to it.

    Use a broadcast join if its files are within the session's threshold, and a shuffle hash join otherwise.
    """
    stored = store(df)
    return stored.hint("broadcast" if can_broadcast(stored) else "shuffle_hash")


def fetch_texts(texts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``texts`` to a narrow ``lookup`` table with a unique ``key``, shuffling few unmatched texts.

    The lookup table grows with the corpus, so it is never broadcast. Instead, a broadcast Bloom filter of its keys
    drops texts before the shuffle. The filter's size is capped; beyond that, only its false positive rate increases.
    """
    stored = store(lookup)
    word_col = unique_column_name("word", texts)
    bits_col = unique_column_name("bits", texts)
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS).alias(word_col)
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = broadcast(stored.groupBy(word_index).agg(bit_or(mask).alias(bits_col)))
    candidates = (
        texts.select("*", word_index)
        .join(bloom, word_col)
        .filter(col(bits_col).bitwiseAND(mask) == mask)
    )
    return candidates.drop(word_col, bits_col).join(stored.hint("shuffle_hash"), key)


def with_shuffled_offset(
    df: DataFrame,
    group_cols: list[str],
    sort_hash: Column,
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add each row's offset in its group: the exclusive running sum of ``size``, ordered by the 64-bit ``sort_hash``.

    To avoid processing a whole group in one task, the hash range is split into bands. Only band totals are
    accumulated per group, and each band computes its own running sum. The offsets do not depend on the
    number of bands. ``df`` is read twice, and its ``group_cols`` must not contain nulls.
    """
    n_bands = _BANDS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    band_col = unique_column_name("band", df)
    base_col = unique_column_name("base", df)
    banded = df.withColumn(band_col, shiftright(sort_hash, 64 - n_bands.bit_length()))
    band_totals = banded.groupBy(*group_cols, band_col).agg(F.sum(size).alias(base_col))
    band_offsets = band_totals.withColumn(
        base_col, _exclusive_running_sum(col(base_col), group_cols, col(band_col))
    )
    offset = col(base_col) + _exclusive_running_sum(
        size, [*group_cols, band_col], sort_hash
    )
    return (
        banded.join(band_offsets, [*group_cols, band_col])
        .withColumn(output_col, offset)
        .drop(band_col, base_col)
    )


def _exclusive_running_sum(
    value: Column, group_cols: list[str], order_by: Column
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value
