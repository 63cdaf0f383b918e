"""Generate candidate pairs for an edit similarity join using the pigeonhole principle, with no false negatives.

The longer text of a pair allows k edits and is split into blocks. A block is an anchor if it appears unchanged in the
other text and, for every j, the next j blocks have at most j edits. Any k + n blocks contain at least n anchors: the
running count of blocks minus edits rises by at most one per block, and its final rise past each value is at an anchor
(the suffix filter of Kärkkäinen and Na, 2007). If d more anchors follow, the bound tightens: the remaining text has at
least d fewer edits than blocks. This holds for any length and any kind of edit. The constants below only tune
performance; they do not affect recall.
"""

import json
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    encode,
    explode,
    explode_outer,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from epiloom.functions.columns import any_of
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.llm.frames import store

# The last anchors have short suffixes, so unrelated texts match there. They only tighten the filter for earlier blocks.
_RESERVED_BLOCKS = 2
_TARGET_MATCHES = 3
# Blocks compared after a match: enough to get past boilerplate. A shorter initial check rejects most matches early.
_LOOKAHEAD_BLOCKS = 7
_INITIAL_LOOKAHEAD_BLOCKS = 2
# Use more blocks than edits so that the most frequent blocks can be skipped.
_BLOCKS_PER_EDIT = 1.25
# Number of counters in the block frequency sketch, and its approximate sample size in characters.
_N_COUNTERS = 1 << 17
_SAMPLED_CHARS = 16_000_000
# A tile's texts are split by position into zones, and the blocks of each zone are held in a single task's memory.
_CHARS_PER_TILE = 64_000_000
_N_ZONES = 8
_MIN_CHARS_PER_TASK = 1_000_000
_LENGTH_STEP = 1.01
_TILE_SPREAD = 1.15
# Tiles are processed in batches, each of which releases its shuffle files before the next starts.
_MIN_BYTES_PER_BATCH = 96_000_000
_BATCH_FRACTION = 1 / 12
# Shuffle overhead per piece of text: its keys and its overlap with the next piece.
_BYTES_PER_PIECE = 96
# Deduplicate blocks in pieces with more blocks than this, since duplicates cause a quadratic join fan-out.
_FEW_BLOCKS = 128
# Also deduplicate pieces with many duplicate blocks. Pieces with very few blocks are exempt from this check.
_MANY_REPEATS = 3
_VERY_FEW_BLOCKS = 16
# Every probe substring carries a copy of its piece into the join, so long pieces are sliced first.
_STARTS_PER_SLICE = 96
_HALF_HASH_BITS = 16


class _Tile(NamedTuple):
    """One shard (``share``) of the texts in a length range, all split into blocks of ``size`` characters."""

    shortest: int
    longest: int
    size: int
    n_chars: int
    share: int = 0
    n_shares: int = 1

    @property
    def n_tasks(self) -> int:
        return min(ceil(self.n_chars / _MIN_CHARS_PER_TASK), _N_ZONES)

    @property
    def n_bytes(self) -> float:
        """Estimated size after splitting into pieces. For short texts, this is many times their length."""
        return self.n_chars * (1 + _N_ZONES * _BYTES_PER_PIECE / self.shortest)


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance for a similar pair whose longer text has the given ``length``."""
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def candidate_pairs(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return a superset of the similar (``source``, ``target``) pairs whose groups, ``one`` and ``other``, differ.

    ``texts`` is a materialized table of distinct ``text`` values, each with its ``node``, ``group`` and ``length``.
    Only pieces of text are shuffled; they are split into blocks in the task that joins them.
    """
    texts = texts.withColumn(
        "allowed", max_edit_distance(col("length"), min_similarity)
    )
    tiles = _plan_tiles(texts.filter("allowed > 0"))
    if not tiles:
        return texts.sparkSession.createDataFrame(
            [], "source bigint, target bigint, one bigint, other bigint"
        )
    sketch = _build_frequency_sketch(texts, tiles)
    candidates = [
        store(
            _select_candidate_pairs(
                _find_block_matches(texts, batch, sketch, min_similarity)
            )
        )
        for batch in _batch_tiles(tiles)
    ]
    return reduce(DataFrame.union, candidates)


def _plan_tiles(texts: DataFrame) -> list[_Tile]:
    """Partition the texts into disjoint tiles. Lengths are aggregated into fewer than 2,200 geometric buckets."""
    n_blocks = greatest(col("allowed") + 2, col("allowed") * _BLOCKS_PER_EDIT)
    size = greatest(floor(col("length") / n_blocks), lit(1))
    buckets = texts.groupBy(floor(log(_LENGTH_STEP, "length")).alias("step")).agg(
        F.min("length"), F.max("length"), F.min(size), F.sum("length")
    )
    ranges: list[_Tile] = []
    for bucket in sorted(_Tile(*row) for row in buckets.drop("step").collect()):
        last = ranges[-1] if ranges else None
        if (
            last
            and bucket.longest <= last.shortest * _TILE_SPREAD
            and last.n_chars + bucket.n_chars <= _CHARS_PER_TILE
        ):
            ranges[-1] = _Tile(
                last.shortest,
                bucket.longest,
                min(last.size, bucket.size),
                last.n_chars + bucket.n_chars,
            )
        else:
            ranges.append(bucket)
    shard_counts = ((tile, ceil(tile.n_chars / _CHARS_PER_TILE)) for tile in ranges)
    return [
        _Tile(*tile[:3], ceil(tile.n_chars / n), shard, n)
        for tile, n in shard_counts
        for shard in range(n)
    ]


def _batch_tiles(tiles: list[_Tile]) -> Iterator[list[_Tile]]:
    """Yield batches of consecutive tiles. Only a single-tile batch can exceed the byte limit."""
    limit = max(
        _MIN_BYTES_PER_BATCH, _BATCH_FRACTION * sum(tile.n_bytes for tile in tiles)
    )
    batch, n_bytes = [], 0
    for tile in tiles:
        if batch and n_bytes + tile.n_bytes > limit:
            yield batch
            batch, n_bytes = [], 0
        batch.append(tile)
        n_bytes += tile.n_bytes
    yield batch


def _join_tiles(texts: DataFrame, tiles: list[_Tile], on: Column) -> DataFrame:
    task_offsets = accumulate((tile.n_tasks for tile in tiles), initial=0)
    rows = [
        {**tile._asdict(), "n_tasks": tile.n_tasks, "first_task": offset}
        for tile, offset in zip(tiles, task_offsets)
    ]
    fields = ", ".join(f"{name} int" for name in rows[0])
    # Unlike a list of rows or an Arrow table, JSON can be read without Python workers or extra dependencies.
    tile_array = from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return texts.join(
        broadcast(texts.sparkSession.range(0, 1, 1, 1).select(inline(tile_array))), on
    )


def _belongs_to_tile() -> Column:
    in_length_range = col("length").between(col("shortest"), col("longest"))
    return in_length_range & (pmod("node", "n_shares") == col("share"))


def _encode_fixed_width(text: str) -> Column:
    """Encode as fixed-width UTF-32 so that substrings can be located without scanning the preceding text."""
    return encode(text, "UTF-32")


def _fixed_width_substring(wide: Column, start: Column, n_chars: Column) -> Column:
    """Slice UTF-32 text (4 bytes per character). In array lambdas, shifts are much faster than checked arithmetic."""
    return substring(wide, shiftleft(start, 2).bitwiseOR(1), shiftleft(n_chars, 2))


def _map_offsets(
    text: str, starts: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the UTF-32 text at each start offset. The outer array avoids copying the text."""
    return transform(
        array(_encode_fixed_width(text)),
        lambda wide: transform(starts, lambda start: func(wide, start)),
    )[0]


def _block_starts() -> Column:
    return sequence(lit(0), col("length") - col("size"), col("size"))


def _is_last_block(start: Column) -> Column:
    return start + 2 * col("size") > col("length")


def _counter_index(wide: Column, start: Column) -> Column:
    return pmod(
        F.hash(_fixed_width_substring(wide, start, col("size"))), lit(_N_COUNTERS)
    )


def _build_frequency_sketch(texts: DataFrame, tiles: list[_Tile]) -> DataFrame:
    """Return a single row with an array of log-scaled sampled block counts, one per counter and capped at 126.

    An array literal would be written out in full in every plan description that Spark generates and retains.
    """
    sample_modulus = ceil(sum(tile.n_chars for tile in tiles) / _SAMPLED_CHARS)
    sample = _join_tiles(
        texts.filter(pmod(xxhash64("node"), lit(sample_modulus)) == 0),
        tiles,
        _belongs_to_tile(),
    )
    sampled_counters = sample.select(
        explode(_map_offsets("text", _block_starts(), _counter_index)).alias("counter")
    )
    all_counters = texts.sparkSession.range(0, _N_COUNTERS, 1, 1).select(
        col("id").cast("int")
    )
    log_count = (
        least(floor(4 * log2(count("*"))), lit(126)).cast("tinyint").alias("level")
    )
    log_counts = sampled_counters.union(all_counters).groupBy("counter").agg(log_count)
    return store(
        log_counts.agg(
            sort_array(collect_list(struct("counter", "level")))["level"].alias(
                "counters"
            )
        )
    )


def _surplus_block_count() -> Column:
    return floor(col("length") / col("size")).cast("int") - col("allowed")


def _reserved_block_count() -> Column:
    """Return the number of a text's anchor blocks that are excluded from the search."""
    return greatest(least(_surplus_block_count() - 1, lit(_RESERVED_BLOCKS)), lit(0))


def _required_matches() -> Column:
    return least(_surplus_block_count() - _reserved_block_count(), lit(_TARGET_MATCHES))


def _skippable_block_starts() -> Column:
    """Return the offsets of blocks that can be skipped: those after ``final_start``, then the most frequent."""

    def skip_priority(wide: Column, start: Column) -> Column:
        log_count = get("counters", _counter_index(wide, start))
        return (
            shiftleft(
                when(start > col("final_start"), 127)
                .otherwise(log_count)
                .cast("bigint"),
                32,
            )
            + start
        )

    ranked = sort_array(_map_offsets("text", _block_starts(), skip_priority), asc=False)
    return transform(
        F.slice(ranked, 1, _surplus_block_count() - _required_matches()),
        lambda rank: _low_bits(rank, 32).cast("int"),
    )


def _low_bits(value: Column, n_bits: int = _HALF_HASH_BITS) -> Column:
    return value.bitwiseAND((1 << n_bits) - 1)


def _split_by_zone(texts: DataFrame, stride: Column, tolerance: Column) -> DataFrame:
    """Split texts into one ``piece`` per ``zone``, for start offsets ``first`` to ``last`` within ``tolerance`` of it.

    Zones and tolerance use positions in half characters from the text's midpoint, which any edit shifts by at most one.
    """
    width = F.ceil(2 * col("longest") / _N_ZONES)
    size = col("size")
    zone_start = col("zone") * width - col("longest") + col("length")
    bounded = texts.withColumn(
        "zone", explode(sequence(lit(0), lit(_N_ZONES - 1)))
    ).withColumns(
        {
            "first": (
                greatest(F.ceil((zone_start - tolerance) / (2 * stride)), lit(0))
                * stride
            ).cast("int"),
            "last": least(
                floor((zone_start + width - 1 + tolerance) / 2), col("length") - size
            ).cast("int"),
            "task": col("first_task") + col("zone") % col("n_tasks"),
        }
    )
    piece = substring(
        "text",
        col("first") + 1,
        col("last") - col("first") + (1 + _LOOKAHEAD_BLOCKS) * size,
    )
    return bounded.filter(col("first") <= col("last")).withColumn("piece", piece)


def _half_block_hash(wide: Column, start: Column, second: bool) -> Column:
    """Return a short hash of the first or second half of the block at ``start``."""
    size = col("size")
    middle = shiftright("size", 1)
    return _low_bits(
        F.hash(
            _fixed_width_substring(wide, start + middle, size - middle)
            if second
            else _fixed_width_substring(wide, start, middle)
        )
    )


def _is_repetitive() -> Column:
    blocks = _map_offsets(
        "piece",
        col("starts"),
        lambda wide, start: _counter_index(wide, start - col("first")),
    )
    n_blocks = F.size("starts")
    return (n_blocks > _VERY_FEW_BLOCKS) & (
        n_blocks - F.size(array_distinct(blocks)) >= _MANY_REPEATS
    )


def _extract_blocks(pieces: DataFrame) -> DataFrame:
    """Return the blocks at ``starts``, each with a join ``key`` hashed from its content and zone.

    The signature ``sign`` combines the key with hashes of the next block's halves (0 for the last block). ``sequel``
    is the lookahead text, and ``budget`` is the maximum number of edits in the suffix after an anchor. Long or
    repetitive pieces are deduplicated by signature, and their blocks have null ``sequel``, ``budget`` and ``place``.
    """

    def block_signature(wide: Column, start: Column) -> Column:
        offset = start - col("first")
        size = col("size")
        first_hash, second_hash = (
            _half_block_hash(wide, offset + size, is_second).cast("bigint")
            for is_second in (False, True)
        )
        half_hashes = when(_is_last_block(start), 0).otherwise(
            shiftleft(second_hash, _HALF_HASH_BITS) + first_hash
        )
        return (
            shiftleft(
                F.hash(_fixed_width_substring(wide, offset, size), "zone").cast(
                    "bigint"
                ),
                2 * _HALF_HASH_BITS,
            )
            + half_hashes
        )

    is_short, item = col("is_short"), col("item")
    signatures = array_distinct(_map_offsets("piece", col("starts"), block_signature))
    with_items = pieces.withColumn(
        "is_short", (F.size("starts") <= _FEW_BLOCKS) & ~_is_repetitive()
    ).withColumns(
        {
            "wide": when(is_short, _encode_fixed_width("piece")),
            "narrow": when(is_short, col("piece")),
            "items": when(is_short, col("starts").cast("array<bigint>")).otherwise(
                signatures
            ),
        }
    )
    start = when(is_short, item.cast("int"))
    size = col("size")
    blocks = with_items.withColumn("item", explode_outer("items")).select(
        "task",
        "node",
        "group",
        "length",
        "allowed",
        when(is_short, block_signature(col("wide"), item.cast("int")))
        .otherwise(item)
        .alias("sign"),
        when(is_short, 2 * item - col("length")).alias("place"),
        substring(
            "narrow", start - col("first") + size + 1, _LOOKAHEAD_BLOCKS * size
        ).alias("sequel"),
        ((col("final_start") - start) / size).cast("int").alias("budget"),
    )
    # Sort so that blocks with the same key are contiguous in the join's memory.
    key = shiftright("sign", 2 * _HALF_HASH_BITS).cast("int")
    return with_column_evaluated_once(blocks.sortWithinPartitions("sign"), "key", key)


def _extract_probe_substrings(pieces: DataFrame) -> DataFrame:
    """Return every block-sized substring with its join ``key``, position (``place``) and lookahead (``ahead``)."""
    slice_offset = explode(
        sequence(lit(0), col("last") - col("first"), lit(_STARTS_PER_SLICE))
    )
    slices = pieces.withColumn("skipped", slice_offset).withColumns(
        {
            "first": col("first") + col("skipped"),
            "piece": substring(
                "piece",
                col("skipped") + 1,
                _STARTS_PER_SLICE + (1 + _LOOKAHEAD_BLOCKS) * col("size"),
            ),
        }
    )
    # Make the offsets depend on the encoded piece so that it is encoded once rather than once per offset.
    last = least(
        col("last") - col("first"), lit(_STARTS_PER_SLICE - 1), octet_length("wide")
    )
    starts = slices.withColumn("wide", _encode_fixed_width("piece")).withColumn(
        "at", explode(sequence(lit(0), last))
    )
    wide = col("wide")
    offset = col("at")
    size = col("size")
    return starts.withColumns(
        {
            "key": F.hash(_fixed_width_substring(wide, offset, size), "zone"),
            "place": 2 * (col("first") + offset) - col("length"),
            "ahead": _fixed_width_substring(wide, offset + size, size + 1),
        }
    )


def _lookahead_matches(length_diff: Column) -> Column:
    """Check that the suffixes after probe substring ``b`` and block ``a`` are within an anchor's edit budget."""
    size, budget = col("size"), col("budget")

    def within_edit_limit(n_blocks: int) -> Column:
        n_chars = least(F.length("sequel"), n_blocks * size)
        # Each edit can also shift the end of the lookahead, so it counts twice when comparing equal-length substrings.
        limit = 2 * least((n_chars / size).cast("int"), budget)
        probe_lookahead = substring("piece", col("at") + size + 1, n_chars)
        return (
            call_function(
                "levenshtein", substring("sequel", 1, n_chars), probe_lookahead, limit
            )
            >= 0
        )

    # The two suffixes cannot differ in length by more than the number of edits.
    suffix_lengths_compatible = (
        F.abs(length_diff - col("a.place") + col("b.place")) <= 2 * budget
    )
    return (
        suffix_lengths_compatible
        & within_edit_limit(_INITIAL_LOOKAHEAD_BLOCKS)
        & within_edit_limit(_LOOKAHEAD_BLOCKS)
    )


def _find_block_matches(
    texts: DataFrame, tiles: list[_Tile], sketch: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a row for each ``target`` position (``place``) where a ``source`` block in ``tiles`` may be an anchor."""
    n_tasks = sum(tile.n_tasks for tile in tiles)
    length = col("length")
    in_length_range = length.between(
        col("shortest") - max_edit_distance(col("longest"), min_similarity),
        col("longest"),
    )
    common_columns = [
        "task",
        "zone",
        "node",
        "group",
        "length",
        "size",
        "first",
        "piece",
    ]
    final_start = (
        col("allowed") + _surplus_block_count() - _reserved_block_count() - 1
    ) * col("size")
    build_side = _join_tiles(texts, tiles, _belongs_to_tile()).withColumn(
        "final_start", final_start
    )
    build_side = build_side.withColumn("counters", sketch.scalar()).withColumn(
        "spare", _skippable_block_starts()
    )
    starts = array_except(sequence("first", "last", "size"), "spare").alias("starts")
    build_side = _split_by_zone(build_side, col("size"), col("allowed")).select(
        *common_columns, "allowed", "final_start", starts
    )
    probe_side = _split_by_zone(
        _join_tiles(texts, tiles, in_length_range), lit(1), lit(0)
    ).select(*common_columns, "last")
    blocks = _extract_blocks(build_side.repartitionById(n_tasks, "task")).hint(
        "shuffle_hash"
    )
    probes = _extract_probe_substrings(probe_side.repartitionById(n_tasks, "task"))

    first_hash = _low_bits(col("sign"))
    second_hash = _low_bits(shiftright("sign", _HALF_HASH_BITS))
    # A single edit either leaves the first half intact or shifts the second half by at most one character.
    next_block_matches = any_of(
        [
            first_hash == 0,
            first_hash == _half_block_hash(col("ahead"), lit(0), second=False),
            *(
                second_hash == _half_block_hash(col("ahead"), lit(shift), second=True)
                for shift in (0, -1, 1)
            ),
        ]
    )
    length_diff = col("a.length") - col("b.length")
    max_edits = col("a.allowed")
    matches = (
        probes.alias("b")
        .join(blocks.alias("a"), ["task", "key"])
        .filter(
            ((length_diff > 0) | ((length_diff == 0) & (col("a.node") < col("b.node"))))
            & (
                greatest(length_diff, F.abs(col("a.place") - col("b.place")))
                <= max_edits
            )
            & (col("a.group") != col("b.group"))
            & next_block_matches
            & (col("sequel").isNull() | _lookahead_matches(length_diff))
        )
    )
    pair_aliases = {
        "source": "a.node",
        "target": "b.node",
        "one": "a.group",
        "other": "b.group",
    }
    pair_columns = (col(column).alias(name) for name, column in pair_aliases.items())
    return matches.select(*pair_columns, "a.length", max_edits, "size", "b.place")


def _select_candidate_pairs(matches: DataFrame) -> DataFrame:
    pair_columns = ["source", "target", "one", "other"]
    match_counts = matches.groupBy(
        *pair_columns, "size", _required_matches().alias("needed")
    ).agg(count("*").alias("found"), (F.max("place") - F.min("place")).alias("span"))
    # Require a minimum span, since unchanged blocks cannot overlap.
    has_enough_matches = (col("found") >= col("needed")) & (
        col("span") >= 2 * col("size") * (col("needed") - 1)
    )
    return match_counts.filter(has_enough_matches).select(*pair_columns)
