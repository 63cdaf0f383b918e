"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from functools import cache, reduce
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from epiloom.llm import edit_candidates, line_dedup
from epiloom.llm.line_dedup import dedup_lines
from epiloom.sources.filesystem import list_names
from epiloom.workspace import scratch_scope, get_shared_folder
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    replace_words,
    find_connected_components,
    random_text,
    with_conflicting_columns,
)


def normalised(line: str) -> str:
    return " ".join(
        re.sub("[.,;:!?\"'()]", "", re.sub("[0-9]", "0", line.lower())).split()
    )


def get_block_index(bit: int) -> int:
    return (bit // 64 * 8 + bit % 8) % 5


BLOCK_MASKS = [
    sum(1 << bit for bit in range(128) if get_block_index(bit) == block)
    for block in range(5)
]


@cache
def votes_of(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and SimHash block index of each feature in the line."""
    words = list(dict.fromkeys(line.split(" ")))
    trigrams = (
        {(line[start : start + 3],) for start in range(len(line))}
        if len(line.encode()) <= 126
        else set()
    )
    features = trigrams or [
        words[start : start + 1 + (len(word.encode()) <= 3)]
        for start, word in enumerate(words)
    ]
    hashes = np.uint64(
        [
            reduce(lambda seed, token: xxh64_intdigest(token, seed), feature, 42)
            for feature in features
        ]
    )
    prefixes = [feature[0][0] if trigrams else feature[0] for feature in features]
    return (
        hashes,
        np.uint64([xxh64_intdigest(prefix, 42) for prefix in prefixes]).view(np.int64)
        % 5,
    )


@cache
def simhash(line: str) -> int:
    hashes, blocks = votes_of(line)

    def is_set(bit: int) -> bool:
        byte = bit % 64 // 8
        plane = bit // 64 * 8 + bit % 8
        votes = hashes[blocks == get_block_index(bit)] >> 8 * byte + plane // 5 & 1
        return 2 * int(votes.sum()) > len(votes)

    return sum(1 << bit for bit in range(128) if is_set(bit))


@cache
def block_keys(line: str) -> set[tuple]:
    n_features = np.bincount(votes_of(line)[1], minlength=5)
    min_features = 8 if len(line.encode()) <= 126 else 3
    return {
        (
            (a, b, simhash(line) & (BLOCK_MASKS[a] | BLOCK_MASKS[b]))
            if n_features[a] + n_features[b] >= min_features
            else (simhash(line),)
        )
        for a, b in combinations(range(5), 2)
    }


def are_candidates(left: str, right: str) -> bool:
    return (
        bool(block_keys(left) & block_keys(right))
        and (simhash(left) ^ simhash(right)).bit_count() <= 20
    )


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def are_similar(left: str, right: str) -> bool:
    max_edits = max(len(left), len(right)) // 10
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def brute_force_dedup(rows: list[tuple[int, str]]) -> tuple[dict[int, str], int]:
    """Return the deduplicated text by document ID and the number of similar pairs of distinct lines."""
    lines = sorted(
        {line for _, text in rows for line in map(normalised, text.split("\n")) if line}
    )
    edges = [(a, b) for a, b in combinations(lines, 2) if are_similar(a, b)]
    components = find_connected_components(lines, edges)
    seen = set()
    deduped_texts = {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not normalised(line) or components[normalised(line)] not in seen:
                retained_lines.append(line)
                seen.add(components.get(normalised(line)))
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts, len(edges)


def apply_random_edit(
    tokens: list[str], new_token: str, rng: random.Random
) -> list[str]:
    """Return a copy of ``tokens`` with one token replaced or deleted, or with ``new_token`` inserted."""
    index = rng.randrange(len(tokens))
    return (
        tokens[:index]
        + rng.choice([[new_token], [], [new_token, tokens[index]]])
        + tokens[index + 1 :]
    )


def get_removed_lines(
    docs_of, pairs: list[tuple[str, str]], **options
) -> list[list[int]]:
    """Build one document per pair of lines and return each document's ``removed_lines`` after deduplication."""
    docs = docs_of(*enumerate(map("\n".join, pairs)))
    return [row.removed_lines for row in sorted(dedup_lines(docs, **options).collect())]


def assert_removals_match_similarity(docs_of, pairs: list[tuple[str, str]]) -> None:
    assert any(are_similar(*pair) and not are_candidates(*pair) for pair in pairs)
    assert get_removed_lines(docs_of, pairs) == [
        [1] if are_similar(*pair) else [] for pair in pairs
    ]


def test_single_word_edit_preserves_at_least_two_simhash_blocks():
    rng = random.Random(0)
    for seed in range(100):
        words = list(dict.fromkeys(random_text(seed, rng.randint(40, 80)).split()))
        edited = apply_random_edit(words, rng.choice(["a", "other"]), rng)
        differing_bits = simhash(" ".join(words)) ^ simhash(" ".join(edited))
        assert sum(not differing_bits & mask for mask in BLOCK_MASKS) >= 2


@pytest.fixture(scope="module")
def shares_removed(docs_of) -> dict[tuple[str, int], float]:
    """Return removal rates for the original lines and for single-edit variants by edit type and line length."""
    rng, rows = random.Random(1), []
    for edit_type, n_words in [
        ("letter", 10),
        ("letter", 40),
        ("word", 40),
        ("word", 100),
        ("word", 300),
    ]:
        for _ in range(200):
            line = random_text(len(rows), n_words)
            sep, tokens, new_token = (
                ("", list(line), "q")
                if edit_type == "letter"
                else (" ", line.split(), "other")
            )
            rows += [
                (("original", 0), line),
                (
                    (edit_type, n_words),
                    sep.join(apply_random_edit(tokens, new_token, rng)),
                ),
            ]
    deduped_texts = dict(
        dedup_lines(docs_of(*enumerate(line for _, line in rows)))
        .select("doc_id", "text")
        .collect()
    )
    cases = [case for case, _ in rows]
    return {
        case: np.mean(
            [
                not deduped_texts[n]
                for n, row_case in enumerate(cases)
                if row_case == case
            ]
        )
        for case in set(cases)
    }


def test_removes_single_edit_duplicates(shares_removed):
    assert shares_removed["letter", 10] >= 0.85
    assert (
        min(rate for (_, n_words), rate in shares_removed.items() if n_words >= 40)
        >= 0.95
    )


def test_keeps_all_unrelated_lines(shares_removed):
    assert shares_removed["original", 0] == 0


def test_lines_sharing_only_a_repeated_phrase_do_not_share_buckets(docs_of):
    docs = docs_of(
        *((n, random_text(n, 30) + " cheap flights today" * 20) for n in range(300))
    )
    assert line_dedup._assign_buckets(
        line_dedup._aggregate_distinct_lines(line_dedup._fingerprint_lines(docs))
    ).isEmpty()


def test_fingerprints_match_reference_simhash_at_every_lane_width(docs_of):
    vocabulary = ["".join(chars) for chars in product("abcdefghijklmnopq", repeat=4)]
    sizes = (1, 2, 125, 126, 127, 300, 32_766, 32_767, 70_000)
    lines = [
        *(random_text(n, n) for n in sizes),
        *(" ".join(vocabulary[:n]) for n in sizes),
        "same " * 125 + "same",
    ]
    lines.append("a\N{GRINNING FACE}b ñandú")
    actual = line_dedup._aggregate_distinct_lines(
        line_dedup._fingerprint_lines(docs_of(*enumerate(lines), (0, lines[0])))
    )
    fingerprints = actual.select("fingerprint.*").collect()
    assert sorted(
        high % 2**64 << 64 | low % 2**64 for low, high in fingerprints
    ) == sorted(map(simhash, lines))


def test_matches_brute_force_dedup(docs_of):
    rng = random.Random(5)
    base_lines = [
        random_text(seed, size)
        for seed, size in enumerate([6, 17, 30, 90, 150, 150, 200])
    ]

    def make_variant() -> str:
        base = rng.choice(base_lines)
        words = base.split()
        return rng.choice(
            [
                base,
                f"  {base.upper()}!\r",
                "",
                "...",
                random_text(rng.randrange(10**6), 8),
                " ".join(rng.sample(words, len(words))),
                " ".join(words[1:]),
                f"{base} more",
                base[:-1],
                base[1:],
                *(
                    replace_words(base, rng.randrange(len(words)), word=word)
                    for word in ("one", "two", "three")
                ),
            ]
        )

    rows = [
        (doc_id, "\n".join(make_variant() for _ in range(rng.randint(1, 6))))
        for doc_id in rng.sample(range(999), 90)
    ]
    expected, n_edges = brute_force_dedup(rows)
    assert n_edges > 50
    assert (
        dict(
            dedup_lines(docs_of(*rows).repartition(3))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_removes_duplicates_down_to_similarity_threshold(docs_of, monkeypatch):
    # Use small tiles so that lines of the same length span multiple tiles.
    monkeypatch.setattr(edit_candidates, "_CHARS_PER_TILE", 3000)
    # The lines and their edits are synthetic.
    rng, pairs = random.Random(2), []
    for n_words, edit_rate in product(
        (40, 60, 100, 150), (0.04, 0.06, 0.08, 0.09, 0.1, 0.15)
    ):
        line = random_text(len(pairs), n_words)
        pairs.append(
            (
                line,
                replace_words(
                    line, *rng.sample(range(n_words), round(edit_rate * n_words))
                ),
            )
        )
    for length, edit_template, prefix in product(
        (10, 20, 39, 130, 500), ("", "ñ", "{}\N{GRINNING FACE}"), ("", "##")
    ):
        line = random_text(len(pairs), length).replace(" ", "-")[:length]
        edited = "".join(
            edit_template.format(char) if index % 10 == 9 else char
            for index, char in enumerate(line)
        )
        pairs.append((line, prefix + edited))
    for start, end in [(30, 300), (0, 270), (15, 285), (31, 300)]:
        line = random_text(len(pairs), 100).replace(" ", "-")[:300]
        pairs.append((line, line[start:end]))
    pairs.append(("echo-" * 60, "ecko-echo-" * 30))
    assert_removals_match_similarity(docs_of, pairs)


def test_deduplicates_short_lines_with_one_replaced_word(docs_of):
    lines = [random_text(seed, 30)[: 80 + seed].strip() for seed in range(40)]
    assert_removals_match_similarity(
        docs_of, [(line, replace_words(line, n % 10)) for n, line in enumerate(lines)]
    )


def test_compares_lines_across_fingerprint_types(docs_of):
    lines = [random_text(seed, 40)[:125] + "z" for seed in range(15)]
    assert {len(line.encode()) for line in lines} == {126}
    assert_removals_match_similarity(
        docs_of, [(line, line + "q" * n) for n, line in enumerate(lines, 1)]
    )


def test_comparisons_are_partitioned_across_all_cores(spark, frame):
    lines = frame(
        "node bigint, text string",
        *((node, f"{random_text(0, 20)} {node}") for node in range(101)),
    )
    pairs = spark.range(100, numPartitions=1).selectExpr(
        "id source", "id + 1 target", "id one", "id + 1 other"
    )
    edges = line_dedup._LineComparer(lines.hint("broadcast"), 0.9, 20).link_groups(
        pairs
    )
    partition_ids = edges.selectExpr("spark_partition_id()").collect()
    assert (
        len(partition_ids) == 100
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )


def test_handles_edge_case_rows(docs_of):
    long_text = random_text(1, 30_000)
    docs = docs_of(
        (1, None),
        (2, ""),
        (3, "Hello 2019\n\nHELLO, 2020.\n\nend"),
        (4, "end"),
        (5, "twice"),
        (5, "twice"),
        (None, "first"),
        (6, "first\nown"),
        (7, long_text),
        (8, replace_words(long_text, 10, 29_000) + "\nrest"),
        (9, "x\n" * 20_000),
    )
    actual = dedup_lines(with_conflicting_columns(docs)).collect()
    assert all(
        row[name] == "mine" for row in actual for name in CONFLICTING_COLUMN_NAMES
    )
    assert sorted(
        ((row.doc_id, row.text, row.removed_lines) for row in actual),
        key=lambda row: row[0] or 0,
    ) == [
        (None, "first", []),
        (1, None, []),
        (2, "", []),
        (3, "Hello 2019\n\n\nend", [2]),
        (4, "", [0]),
        (5, "twice", []),
        (5, "twice", []),
        (6, "own", [0]),
        (7, long_text, []),
        (8, "rest", [0]),
        (9, "x\n", list(range(1, 20_000))),
    ]


def test_only_removal_decisions_remain_on_disk(spark, docs_of):
    initial_entries = set(list_names(spark, get_shared_folder(spark)))
    with scratch_scope(spark):
        result = dedup_lines(
            docs_of((1, random_text(0, 30)), (2, random_text(0, 30) + "s"))
        )
        assert (
            len(set(list_names(spark, get_shared_folder(spark))) - initial_entries) == 1
        )
        assert sorted(result.select("doc_id", "removed_lines").collect()) == [
            (1, []),
            (2, [0]),
        ]
    assert set(list_names(spark, get_shared_folder(spark))) == initial_entries


def test_empty_input_returns_no_rows(docs_of):
    assert dedup_lines(docs_of()).count() == 0


def test_char_count_bound_separates_repetitive_lines_and_never_exceeds_edit_distance(
    frame,
):
    # The lines and their edits are synthetic.
    rng = random.Random(4)
    pairs = [("cheap flights " * 50, "cheap hotels " * 50)]
    for _ in range(100):
        chars = rng.choices("ab ñ\N{GRINNING FACE}", k=rng.randint(1, 60))
        pairs.append(
            (
                "".join(chars),
                "".join(apply_random_edit(chars, "\N{GRINNING FACE}", rng)),
            )
        )
    df = frame("one string, other string", *pairs)
    actual = df.select(
        "*", line_dedup._char_count_lower_bound(df.one, df.other)
    ).collect()
    bounds = {(left, right): bound for left, right, bound in actual}
    assert bounds[pairs[0]] > len(pairs[0][0]) / 10
    assert all(bound <= edit_distance(*pair) for pair, bound in bounds.items())
