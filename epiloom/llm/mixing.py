"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Uses only DataFrame functions. The only table sorted in a single task has one row per source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epiloom.functions.frames import skew_join
from epiloom.llm.frames import store, with_shuffled_offset
from epiloom.llm.tables import coalesce_to_empty
from epiloom.sources.sizing import broadcast_if_small

Weights = Mapping[str | None, float] | Sequence[float]


class Mix(NamedTuple):
    """A mixture of sources. All three tables identify a source by ``source_key``.

    ``documents`` has each ``doc_id`` with its ``size``. ``sources`` has each ``source`` with its
    ``source_size``, ``weight`` and ``target``. ``schedule`` is the training order: each row places ``length``
    tokens of a document, read from ``start`` during ``epoch``, at ``offset`` within the block at ``slot``.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame


def word_count(name: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce_to_empty(name), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> Mix:
    """Build a training schedule of ``budget`` times the corpus size.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` in tokens. ``weights`` is either a mapping from source
    to weight (unlisted sources get 0) or a sequence cycled over the sources in code point order, nulls last.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight.

    Each source's documents are reshuffled every epoch and split into blocks of ``block_size`` tokens, with
    the last block truncated at the rounded target. Slot i is assigned to the source whose cumulative target
    interval contains the i-th van der Corput point, and a source's n-th slot gets its n-th block. Any range
    of the schedule therefore approximates the weights, and the totals are within one token of each target.

    Null is treated as a regular source. A null size counts as 0, and such documents are never sampled.
    Rows with the same id, source and size are duplicates and are sampled equally. The result is
    deterministic for a given ``seed``. Empty input returns an empty mix.
    """
    doc_sizes = docs.select(
        "doc_id",
        struct("source").alias("source_key"),
        greatest("size", lit(0)).cast("bigint").alias("size"),
    )
    documents = store(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
    )
    source_sizes = documents.groupBy("source_key").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    weighted = source_sizes.withColumn("source", col("source_key.source")).withColumn(
        "weight", _source_weight(weights)
    )
    sources = store(
        _with_block_counts(
            _with_token_targets(weighted, budget, max_epochs), block_size
        )
    )
    slots = _rank_slots(sources)
    blocks = _split_into_blocks(documents, sources, block_size, seed)
    schedule = blocks.join(slots, ["source_key", "block"])
    columns = (
        "slot",
        "source_key",
        "doc_id",
        "size",
        "epoch",
        "start",
        "length",
        "offset",
    )
    return Mix(documents, sources, schedule.select(*columns))


def count_sampled_tokens(mix: Mix) -> DataFrame:
    """Return each document's ``source``, ``size``, ``source_size``, ``target`` and sampled token count (``taken``).

    Duplicates get one row each, with their sampled tokens split as evenly as integer counts allow.
    """
    doc_key = struct("doc_id", "source_key", "size").alias("identity")
    totals = mix.schedule.groupBy(doc_key).agg(F.sum("length").alias("total"))
    doc_totals = (
        mix.documents.select("*", doc_key)
        .join(totals, "identity", "left")
        .fillna(0, "total")
    )
    exploded = _with_source_columns(
        doc_totals, mix.sources, "source", "source_size", "target"
    ).select("*", _explode_range("copies", "copy"))
    sampled_tokens = _div(col("total") + col("copy"), col("copies"))
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens.alias("taken"),
        "source",
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative ones")
    if isinstance(weights, Mapping):
        position = array_position(
            lit(list(weights)).cast("array<string>"), col("source")
        )
        mapped_weight = get(
            lit([float(value) for value in values]), (position - 1).cast("int")
        )
        return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit([float(value) for value in values]), source_index % len(values))


def _with_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: cap the sources that saturate first and split the remaining budget by weight."""
    token_cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    saturation_order = Window.orderBy(try_divide(token_cap, col("weight")), "source")
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = F.sum("source_size").over(full_window) * float(budget) - (
        F.sum(token_cap).over(running_window) - token_cap
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    levels = sources.withColumn("level", try_divide(remaining_budget, remaining_weight))
    target = least(
        token_cap.cast("double"), F.max("level").over(full_window) * col("weight")
    )
    return levels.withColumn("target", target).drop("level")


def _with_block_counts(sources: DataFrame, block_size: int) -> DataFrame:
    quotas = sources.withColumn("quota", F.round("target").cast("bigint"))
    block_counts = quotas.withColumn(
        "n_blocks", _div(col("quota") + block_size - 1, lit(block_size))
    )
    running_window = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)
    return block_counts.withColumn(
        "first_point", F.sum("n_blocks").over(running_window) - col("n_blocks")
    )


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with its rank among that source's slots as ``block``.

    The first 2^k van der Corput points, scaled by 2^k, are the integers in [0, 2^k). Each source is
    assigned one point per block, and slots whose point is unassigned stay unused.
    """
    active_sources = sources.filter(col("n_blocks") > 0)
    n_blocks, n_sources = active_sources.agg(
        coalesce(F.sum("n_blocks"), lit(0)), count("*")
    ).first()
    bits = max(n_blocks - 1, 1).bit_length()
    point = reduce(
        add,
        (
            shiftleft(getbit("id", lit(bit)).cast("bigint"), bits - 1 - bit)
            for bit in range(bits)
        ),
    )
    points = sources.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), point.alias("point")
    )

    # Range join points to source intervals, using bins as wide as the average interval.
    bin_width = lit(n_blocks // max(n_sources, 1) + 1)
    last_point = col("first_point") + col("n_blocks") - 1
    bin_id = explode(
        sequence(_div(col("first_point"), bin_width), _div(last_point, bin_width))
    )
    source_bins = active_sources.select(
        "source_key", "first_point", "n_blocks", bin_id.alias("cell")
    )
    candidates = points.withColumn("cell", _div(col("point"), bin_width)).join(
        broadcast_if_small(source_bins, sources), "cell"
    )
    slots = candidates.filter(
        col("point").between(col("first_point"), last_point)
    ).select("source_key", "slot")
    scaled_sort_key = shiftleft(col("slot") - (1 << bits - 1), 64 - bits)
    return with_shuffled_offset(slots, ["source_key"], scaled_sort_key, lit(1), "block")


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Split documents into the segments that make up each source's numbered blocks."""
    eligible_docs = _with_source_columns(
        documents.filter(col("size") > 0),
        sources.filter(col("quota") > 0),
        "source_size",
        "quota",
    )
    n_epochs = _div(col("quota") + col("source_size") - 1, col("source_size"))
    doc_epochs = eligible_docs.withColumn("n_epochs", n_epochs).select(
        "*", _explode_range("n_epochs", "epoch")
    )
    doc_epochs = doc_epochs.select("*", _explode_range("copies", "copy"))
    shuffle_key = xxhash64(lit(seed), "epoch", "doc_id", "size", "copy")
    shuffled = with_shuffled_offset(
        doc_epochs, ["source_key", "epoch"], shuffle_key, col("size"), "before"
    )

    doc_start = col("epoch") * col("source_size") + col("before")
    doc_end = least(doc_start + col("size"), col("quota"))
    block = explode(
        sequence(_div(doc_start, lit(block_size)), _div(doc_end - 1, lit(block_size)))
    )
    block_start = col("block") * block_size
    segment_start = greatest(doc_start, block_start)
    return (
        shuffled.filter(doc_start < doc_end)
        .select("*", block.alias("block"))
        .withColumns(
            {
                "start": segment_start - doc_start,
                "length": least(doc_end, block_start + block_size) - segment_start,
                "offset": segment_start - block_start,
            }
        )
    )


def _with_source_columns(df: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    return skew_join(
        df,
        broadcast_if_small(sources.select("source_key", *columns), sources),
        "source_key",
    )


def _explode_range(count_col: str, output_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1)).alias(output_col)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
