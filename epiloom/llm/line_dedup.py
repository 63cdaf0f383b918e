"""Remove exact and near-duplicate lines across a corpus, using only built-in DataFrame functions."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    get,
    getbit,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from epiloom.functions.columns import any_of
from epiloom.functions.frames import (
    skew_join,
    unique_column_name,
    with_column_evaluated_once,
)
from epiloom.graph.components import connected_components
from epiloom.llm.edit_candidates import max_edit_distance, candidate_pairs
from epiloom.llm.frames import fetch_texts, store, store_final_result
from epiloom.llm.linking import (
    cluster_similar_nodes,
    with_endpoint_values,
    drop_singleton_buckets,
)

_BITS = 64
_HALVES = ("low", "high")
# A bit plane is the same bit of all eight bytes of one fingerprint half. Plane p belongs to block p % _N_BLOCKS.
_PLANES_PER_HALF = 8
_PLANES = range(len(_HALVES) * _PLANES_PER_HALF)
_N_BLOCKS = 5
_BLOCK_PAIRS = list(combinations(range(_N_BLOCKS), 2))
# Below these vote counts, block pairs often collide for unrelated lines.
_MIN_WORD_VOTES = 3
_MIN_TRIGRAM_VOTES = 8
# Maps each lane width to a mask with the lowest bit of every lane set.
_ONES = {
    width: sum(1 << bit for bit in range(0, _BITS, width)) for width in (8, 16, 32)
}
_SIGN_BIT = -(1 << _BITS - 1)
_LINES_PER_TILE = 4096
_SHORT_LINE_BYTES = 126
_SHORT_WORD_BYTES = 3
_FEW_EDITS = 16
_CHUNK_SIZES = (256, 2048, 16_384)
# The character-count bound is only worth computing above this length. It counts characters sampled from mid-line.
_LONG_LINE_CHARS = 512
_MIDDLE_CHARS = 128
# Characters removed during normalization.
_PUNCTUATION = ".,;:!?\"'()\r"


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.9, max_distance: int = 20
) -> DataFrame:
    """Deduplicate the lines of ``text``, keeping the first occurrence in each group of similar lines.

    Text is split on line feeds. For comparison, lines are lowercased, spaces collapsed, punctuation removed
    and digits replaced with 0. Two lines are linked if and only if their edit similarity,
    1 - distance / longer length, is at least ``min_similarity``, which must be positive.

    A first pass groups the closest duplicates, in linear time regardless of their number, using a 128-bit SimHash
    of each line's distinct words (character trigrams for short lines). It compares lines that match in two of
    the five fingerprint blocks and differ in at most ``max_distance`` bits. A second pass uses blocks of the
    text itself to find all links between those groups, so the fingerprints and ``max_distance`` affect run time
    but not the result.

    Each connected component keeps the occurrence with the lowest ``doc_id`` and line number. Exact duplicates
    are identified by a 64-bit hash. ``removed_lines`` lists the zero-based numbers of the removed lines.

    Lines without words are always kept, so null and empty texts are unchanged. A document may end up empty.
    Null IDs sort first. Rows with the same ID and text are treated as one document and get the same result.
    Other columns pass through, except that an existing ``removed_lines`` column is replaced.
    """
    if min_similarity <= 0:
        raise ValueError(f"min_similarity must be positive, not {min_similarity}")
    return _remove_lines(
        docs,
        store_final_result(
            docs.sparkSession,
            partial(_find_lines_to_remove, docs, min_similarity, max_distance),
        ),
    )


def _find_lines_to_remove(
    docs: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    """Return the line numbers to remove from each document.

    Each phase's intermediate tables are about as large as the input, so they are released before the next phase.
    """
    occurrences = store(_fingerprint_lines(docs))
    lines = store(_aggregate_distinct_lines(occurrences))

    def cluster_by_simhash() -> DataFrame:
        members = store(_assign_buckets(lines))
        texts = store(
            _fetch_normalized_texts(
                docs, store(_find_duplicate_candidates(occurrences, lines, members))
            )
        )
        return cluster_similar_nodes(
            members, _LineComparer(texts, min_similarity, max_distance), _LINES_PER_TILE
        )

    simhash_groups = store_final_result(docs.sparkSession, cluster_by_simhash)
    groups = store_final_result(
        docs.sparkSession,
        partial(
            _merge_missed_links, docs, simhash_groups, min_similarity, max_distance
        ),
    )
    return _find_duplicate_line_numbers(
        store(_find_duplicate_candidates(occurrences, lines, groups)), groups
    )


@dataclass(frozen=True)
class _LineComparer:
    """Compares lines by edit similarity. ``lines`` holds ``node``, ``fingerprint`` and normalized ``text``."""

    lines: DataFrame
    min_similarity: float
    max_distance: int

    def link_pairs(self, pairs: DataFrame) -> DataFrame:
        with_fingerprints = with_endpoint_values(pairs, self.lines, "fingerprint")
        candidates = with_fingerprints.filter(
            _hamming_distance("source_fingerprint", "target_fingerprint")
            <= self.max_distance
        )
        return self._similar(candidates).select("source", "target")

    def link_tiles(self, outsiders: DataFrame, members: DataFrame) -> DataFrame:
        candidates = (
            outsiders.alias("a")
            .join(members.alias("b").hint("merge"), "tile")
            .filter(
                (
                    _hamming_distance("a.fingerprint", "b.fingerprint")
                    <= self.max_distance
                )
                & (col("a.group") != col("b.group"))
                & (~col("b.is_outsider") | (col("a.node") < col("b.node")))
            )
        )
        pairs = candidates.select("a.node", "b.node", "a.group", "b.group").toDF(
            "source", "target", "one", "other"
        )
        return self.link_groups(pairs.distinct())

    def link_groups(self, pairs: DataFrame) -> DataFrame:
        """Return a link between groups ``one`` and ``other`` for each similar pair, ignoring fingerprints."""
        return self._similar(pairs).select(
            col("one").alias("source"), col("other").alias("target")
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to those that meet the edit similarity threshold.

        Linear-time upper bounds accept most pairs, a lower bound rejects others, and Levenshtein distance decides
        the rest. Common leading and trailing words do not affect the distance, so they are trimmed first.
        """
        # Pairs are small but expensive to compare. Repartition so Spark does not process them all in one task.
        repartitioned = pairs.repartition(
            pairs.sparkSession.sparkContext.defaultParallelism, "source", "target"
        )
        texts = with_endpoint_values(repartitioned, self.lines, "text")
        max_length = greatest(length("source_text"), length("target_text"))
        df = texts.withColumn(
            "allowed", max_edit_distance(max_length, self.min_similarity)
        )
        words = split("source_text", " "), split("target_text", " ")
        df = with_column_evaluated_once(
            df,
            "words",
            when(_word_distance_upper_bound(*words) > col("allowed"), array(*words)),
        )
        for input_col, output_col in (("words", "backwards"), ("backwards", "core")):
            word_matches = zip_with(
                col(input_col)[0],
                col(input_col)[1],
                lambda left, right: left.eqNullSafe(right),
            )
            # Keep the last matching word so that neither side loses the space after it.
            df = with_column_evaluated_once(
                df,
                f"{input_col}_from",
                greatest(array_position(word_matches, False) - 1, lit(1)),
            )
            df = with_column_evaluated_once(
                df,
                output_col,
                array(
                    *_reversed_tails(input_col, col(f"{input_col}_from").cast("int"))
                ),
            )
        df = with_column_evaluated_once(
            df,
            "ends",
            transform("core", lambda trimmed_words: array_join(trimmed_words, " ")),
        )
        left = col("ends")[0]
        right = col("ends")[1]
        max_edits = col("allowed")
        exceeds_max_edits = (length(left) > _LONG_LINE_CHARS) & any_of(
            _char_count_lower_bound(*pair) > max_edits
            for pair in ((left, right), (right, left))
        )
        fast_paths = [
            (max_edits > 2 * _FEW_EDITS) & (levenshtein(left, right, _FEW_EDITS) >= 0),
            *(
                (length(left) > 4 * n)
                & (_chunk_distance_upper_bound(left, right, n) <= max_edits)
                for n in _CHUNK_SIZES
            ),
        ]
        is_similar = any_of(
            [*fast_paths, call_function("levenshtein", left, right, max_edits) >= 0]
        )
        return df.filter(col("words").isNull() | (~exceeds_max_edits & is_similar))


def _char_count_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on edit distance: each character ``left`` has in excess of ``right`` costs one edit."""

    def excess_count(char: Column) -> Column:
        left_bytes, right_bytes = (
            octet_length(text) - octet_length(replace(text, char))
            for text in (left, right)
        )
        return greatest(
            try_divide(left_bytes - right_bytes, octet_length(char)), lit(0.0)
        )

    sample = substring(left, shiftright(length(left), 1), _MIDDLE_CHARS)
    chars = array_distinct(regexp_extract_all(sample, lit("(?s)."), 0))
    return aggregate(chars, lit(0.0), lambda acc, char: acc + excess_count(char))


def _word_distance_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on edit distance: the cost of replacing each differing word and its space."""

    def word_cost(left_word: Column, right_word: Column) -> Column:
        return when(left_word == right_word, 0).otherwise(
            greatest(length(left_word), length(right_word)) + 1
        )

    return aggregate(
        zip_with(left, right, word_cost), lit(0), lambda acc, cost: acc + cost
    )


def _chunk_distance_upper_bound(left: Column, right: Column, chunk_size: int) -> Column:
    """Return a linear-time upper bound on edit distance, summed over chunks of ``chunk_size`` characters."""

    def chunk_cost(left_chunk: Column, right_chunk: Column) -> Column:
        distance = levenshtein(
            coalesce(left_chunk, lit("")),
            coalesce(right_chunk, lit("")),
            chunk_size // 4,
        )
        # levenshtein returns -1 above the threshold, which pmod maps to the full chunk size.
        return pmod(distance, lit(chunk_size + 1))

    chunks = (
        regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}"), 0)
        for text in (left, right)
    )
    return aggregate(
        zip_with(*chunks, chunk_cost), lit(0), lambda acc, cost: acc + cost
    )


def _reversed_tails(pair_col: str, start: Column) -> Iterator[Column]:
    for side in (0, 1):
        words = col(pair_col)[side]
        yield reverse(F.slice(words, start, size(words)))


def _doc_key() -> Column:
    return xxhash64("doc_id", "text")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, replace tabs with spaces and digits with 0, and remove punctuation."""
    return translate(lower(text), f"\t123456789{_PUNCTUATION}", " 000000000")


def _collapse_spaces(line: Column) -> Column:
    return trim(
        when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(line)
    )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return reduce(
        add,
        (
            bit_count(col(left_col)[half].bitwiseXOR(col(right_col)[half]))
            for half in _HALVES
        ),
    )


def _bitwise_or_all(values: Iterable[Column]) -> Column:
    return reduce(lambda acc, value: acc.bitwiseOR(value), values)


def _by_lane_width(value_fn: Callable[[int], int]) -> Column:
    """Select ``value_fn(width)`` for the narrowest lane width that can hold the signed sum of ``n`` votes."""
    return (
        when(col("n") < 2**7 - 1, value_fn(8))
        .when(col("n") < 2**15 - 1, value_fn(16))
        .otherwise(value_fn(32))
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Compute the hash (``node``) and both SimHash halves of each line that has words, one row per ``part``.

    The +1/-1 votes for a bit plane are accumulated in a single sum, packed into eight byte-wide lanes. A line with
    too many features for one byte uses lanes two or four times as wide, and two or four parts.
    ``telling`` is a bitmask with one bit per block pair, set if that pair has enough votes.
    """

    def sum_votes(plane: int) -> Column:
        positive_votes = shiftright("vote", plane // _N_BLOCKS).bitwiseAND(col("ones"))
        block_mask = -(col("block") == plane % _N_BLOCKS).cast("bigint")
        return F.sum(
            (shiftleft(positive_votes, 1) - col("ones")).bitwiseAND(block_mask)
        ).alias(f"balance_{plane}")

    def majority_bits(plane: int) -> Column:
        # The bias sets a lane's top bit if and only if its vote sum is positive. Flipping the sign bit avoids overflow.
        bias = _by_lane_width(
            lambda width: (2 ** (width - 1) - 1) * _ONES[width] + _SIGN_BIT
        )
        biased = (col(f"balance_{plane}") + bias).bitwiseXOR(_SIGN_BIT)
        top_bits = call_function(
            "shiftright", biased, _by_lane_width(lambda width: width - 1)
        )
        return shiftleft(
            top_bits.bitwiseAND(_by_lane_width(_ONES.get)), plane % _PLANES_PER_HALF
        )

    def fingerprint_half(number: int) -> Column:
        bits = _bitwise_or_all(
            majority_bits(plane)
            for plane in _PLANES
            if plane // _PLANES_PER_HALF == number
        )
        return call_function("shiftleft", bits, col("part")).alias(_HALVES[number])

    key_cols = ["doc_id", "doc", "line_no", "node", "part"]
    passthrough_cols = (
        first(name).alias(name) for name in [*key_cols, "n", "is_short"]
    )
    vote_counts = (
        count_if(col("block") == block).alias(f"turnout_{block}")
        for block in range(_N_BLOCKS)
    )
    aggregated = (
        _simhash_votes(docs)
        .groupBy("serial")
        .agg(*passthrough_cols, *vote_counts, *map(sum_votes, _PLANES))
    )
    min_votes = when(col("is_short"), _MIN_TRIGRAM_VOTES).otherwise(_MIN_WORD_VOTES)
    usable_pair_mask = _bitwise_or_all(
        when(
            col(f"turnout_{left}") + col(f"turnout_{right}") >= min_votes,
            1 << pair_index,
        ).otherwise(0)
        for pair_index, (left, right) in enumerate(_BLOCK_PAIRS)
    )
    return aggregated.select(
        *key_cols,
        fingerprint_half(0),
        fingerprint_half(1),
        usable_pair_mask.alias("telling"),
    )


def _simhash_votes(docs: DataFrame) -> DataFrame:
    """Return one row per line, part and feature, with the feature's ``block`` and its hash as ``vote``."""
    lines = (
        docs.select("doc_id", _doc_key().alias("doc"), "text")
        .sortWithinPartitions("doc")
        .select(
            "doc_id",
            "doc",
            posexplode(split(_normalize_text(col("text")), "\n")).alias(
                "line_no", "line"
            ),
        )
    )
    nonblank_lines = lines.filter(trim("line") != "").withColumn(
        "line", _collapse_spaces(col("line"))
    )
    is_short = octet_length("line") <= _SHORT_LINE_BYTES
    trigrams = regexp_extract_all("line", lit("(?s)(?=(..?.?))."), 1)
    # Deduplicate features: a repeated one would dominate its block and cause collisions between unrelated lines.
    features = array_distinct(when(is_short, trigrams).otherwise(split("line", " ")))
    tokenized = nonblank_lines.withColumns(
        {"node": xxhash64("line"), "is_short": is_short, "units": features}
    )
    part = explode(
        sequence(lit(0), _by_lane_width(lambda width: width - 1), lit(8))
    ).alias("part")
    parts = tokenized.withColumn("n", size("units")).select("*", part)
    # A surrogate key is cheaper than the line's composite key and keeps the votes of duplicate rows separate.
    # The sort above makes the IDs deterministic across task retries.
    with_ids = parts.withColumns(
        {"serial": monotonically_increasing_id(), "ones": _by_lane_width(_ONES.get)}
    )
    exploded = with_ids.select("*", posexplode("units").alias("position", "unit"))

    # Short words are common enough to make all fingerprints similar, so hash each together with the next word.
    is_short_word = ~col("is_short") & (octet_length("unit") <= _SHORT_WORD_BYTES)
    next_word = when(is_short_word, get("units", col("position") + 1))
    # Assign blocks by a feature's first word or character only, so edits later in the feature do not change its block.
    block_key = when(col("is_short"), substring("unit", 1, 1)).otherwise(col("unit"))
    return exploded.withColumns(
        {
            "block": pmod(xxhash64(block_key), lit(_N_BLOCKS)),
            "vote": call_function(
                "shiftright", xxhash64("unit", next_word), col("part")
            ),
        }
    )


def _aggregate_distinct_lines(occurrences: DataFrame) -> DataFrame:
    fingerprint = struct(*(bit_or(half).alias(half) for half in _HALVES)).alias(
        "fingerprint"
    )
    return occurrences.groupBy("node").agg(
        fingerprint,
        F.max("telling").alias("telling"),
        count_if(col("part") == 0).alias("count"),
    )


def _fingerprint_block(number: int) -> Column:
    """Extract one block of the ``fingerprint``. Its bit planes have different offsets in the two halves."""
    positions = (
        divmod(plane, _PLANES_PER_HALF) for plane in _PLANES[number::_N_BLOCKS]
    )
    masks = (
        (_HALVES[half], shiftleft(lit(_ONES[8]), shift)) for half, shift in positions
    )
    return _bitwise_or_all(
        col("fingerprint")[half].bitwiseAND(mask) for half, mask in masks
    )


def _assign_buckets(lines: DataFrame) -> DataFrame:
    """Assign near-duplicate candidates to a ``bucket`` for each block pair they share with another line.

    A block pair has at least 48 bits, so a line needs at most ten keys regardless of corpus size.
    """

    def bucket_key(pair_index: int) -> Column:
        pair_hash = xxhash64(
            lit(pair_index), *map(_fingerprint_block, _BLOCK_PAIRS[pair_index])
        )
        return when(getbit("telling", lit(pair_index)) == 1, pair_hash)

    fallback_key = when(
        bit_count("telling") < len(_BLOCK_PAIRS), xxhash64("fingerprint")
    )
    keys = array(*map(bucket_key, range(len(_BLOCK_PAIRS))), fallback_key)
    buckets = (
        drop_singleton_buckets(
            lines.select(explode(keys).alias("bucket"), "node").dropna()
        )
        .drop("peers")
        .distinct()
    )
    return buckets.join(lines.select("node", "fingerprint"), "node").withColumn(
        "weight", lit(1)
    )


def _fetch_normalized_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each bucketed line's ``fingerprint`` and normalized ``text``, read from one document containing it."""
    locations = (
        candidates.filter("in_bucket")
        .groupBy("node", "fingerprint")
        .agg(F.min(struct("doc", "line_no")).alias("at"))
    )
    lines_by_doc = locations.groupBy("at.doc").agg(
        collect_list(struct("node", "fingerprint", "at.line_no")).alias("wanted")
    )
    source_docs = fetch_texts(
        docs.select(_doc_key().alias("doc"), "text"), lines_by_doc, "doc"
    )
    exploded = source_docs.select("wanted", split("text", "\n").alias("lines")).select(
        "lines", inline("wanted")
    )
    normalized = exploded.select(
        "node", "fingerprint", _normalize_text(get("lines", "line_no")).alias("text")
    )
    return normalized.withColumn("text", _collapse_spaces(col("text"))).distinct()


def _fetch_grouped_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each distinct line's ``node``, normalized ``text``, ``length`` and ``group`` (``node`` if ungrouped)."""
    lines = docs.select(
        explode(split(_normalize_text(col("text")), "\n")).alias("line")
    ).filter(trim("line") != "")
    texts = lines.select(_collapse_spaces(col("line")).alias("text")).withColumn(
        "node", xxhash64("text")
    )
    # Deduplicate and attach groups in a single aggregation so the texts are shuffled only once.
    merged = (
        texts.unionByName(groups, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("text").alias("text"), coalesce(F.min("group"), "node").alias("group")
        )
    )
    return merged.withColumn("length", length("text"))


def _merge_missed_links(
    docs: DataFrame, groups: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    """Merge and extend the materialized ``groups`` using all links that the SimHash pass missed."""
    texts = store(_fetch_grouped_texts(docs, groups))
    pairs = store_final_result(
        docs.sparkSession, partial(candidate_pairs, texts, min_similarity)
    )
    candidate_texts = store(
        fetch_texts(texts.select("node", "text"), _distinct_endpoints(pairs), "node")
    )
    links = store(
        _LineComparer(candidate_texts, min_similarity, max_distance)
        .link_groups(pairs)
        .distinct()
    )
    members = groups.join(_distinct_endpoints(links), "node", "full")
    nodes = members.select(
        col("node").alias("member"), coalesce("group", "node").alias("node")
    )
    return connected_components(nodes, links).select(
        col("member").alias("node"), col("component").alias("group")
    )


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("source", "target")).alias("node")).distinct()


def _find_duplicate_candidates(
    occurrences: DataFrame, lines: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the occurrences of lines that repeat or are ``in_bucket``. All other lines are always kept."""
    in_bucket = members.select("node", lit(True).alias("in_bucket")).distinct()
    candidates = lines.join(in_bucket, "node", "left").filter(
        (col("count") > 1) | col("in_bucket")
    )
    locations = occurrences.filter(col("part") == 0).select(
        "node", "doc_id", "doc", "line_no"
    )
    return skew_join(locations, candidates.drop("count"), "node")


def _find_duplicate_line_numbers(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the sorted line numbers to remove for each affected ``doc``."""
    location = struct("doc_id", "doc", "line_no").alias("place")
    grouped = skew_join(candidates, groups, "node", "left").select(
        coalesce("group", "node").alias("group"), location
    )
    first_occurrences = grouped.groupBy("group").agg(F.min("place").alias("first"))
    duplicates = skew_join(grouped, first_occurrences, "group").filter(
        col("place") != col("first")
    )
    return duplicates.groupBy("place.doc").agg(
        sort_array(collect_set("place.line_no")).alias("removed_lines")
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    key_col = unique_column_name("doc", docs)
    lines_col = unique_column_name("lines", docs)
    keyed = docs.drop("removed_lines").withColumn(key_col, _doc_key())
    # Any corpus has many affected documents, so never broadcast. A shuffle hash join avoids sorting the texts.
    joined = keyed.join(
        duplicates.withColumnRenamed("doc", key_col).hint("shuffle_hash"),
        key_col,
        "left",
    )
    is_changed = col("removed_lines").isNotNull()
    with_lines = with_column_evaluated_once(
        joined, lines_col, when(is_changed, split("text", "\n"))
    )
    retained_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    return with_lines.withColumns(
        {
            "text": when(is_changed, text).otherwise(col("text")),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        }
    ).drop(key_col, lines_col)
