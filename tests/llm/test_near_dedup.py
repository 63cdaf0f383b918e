"""Tests for ProbMinHash against its definition, and for near-duplicate clusters against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm.arrays import GOLDEN_GAMMA, mix_hash64
from epiloom.llm.near_dedup import (
    _SimilarityBounds,
    drop_near_duplicates,
    find_near_duplicates,
)
from epiloom.llm.probminhash import (
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from tests.llm.samples import (
    replace_words,
    find_connected_components,
    random_text,
    with_conflicting_columns,
)

SMALL_TEXTS = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def reference_similarity(left: str, right: str, shingle_size: int = 5) -> float:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        )

    x, y = count_shingles(left), count_shingles(right)
    weight_pair_counts = Counter((x[key], y[key]) for key in x | y)
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


@settings(deadline=None)
@given(st.lists(SMALL_TEXTS, min_size=2, max_size=6), st.integers(1, 5))
def test_similarity_matches_definition_and_respects_upper_bound(texts, n_words):
    shingles = compute_shingles(pa.array(texts), n_words)
    expected = [reference_similarity(texts[0], text, n_words) for text in texts]
    assert [
        probability_jaccard(shingles[0], other) for other in shingles
    ] == pytest.approx(expected)
    assert all(
        _SimilarityBounds(shingles).upper_bounds(0)[1:] >= np.array(expected[1:]) - 1e-9
    )


@pytest.mark.parametrize("n_words", [1, 7, 40, 600])
def test_early_stopping_does_not_change_signature(n_words):
    text = random_text(1, n_words) + " again" * 9
    _, shingles = batch = compute_shingles(pa.array([random_text(2, 30), text]), 1)
    random_bits = mix_hash64(
        shingles.hashes[:, None] + np.arange(1, 3001, dtype=np.uint64) * GOLDEN_GAMMA
    )
    arrival_times = (
        np.cumsum(-np.log(((random_bits >> 24) + 0.5) * 2.0**-40), axis=1)
        / shingles.weights[:, None]
    )
    registers = (random_bits & 0xFFFFFF) * 64 >> 24
    min_indices = [
        np.where(registers == register, arrival_times, math.inf).min(axis=1).argmin()
        for register in range(64)
    ]
    assert (
        compute_signatures(batch, 64)[1].tolist()
        == shingles.hashes[min_indices].tolist()
    )


def test_register_match_rate_approximates_weighted_similarity():
    texts = [random_text(1, 40) + " spam" * 60, random_text(1, 40) + " spam"]
    left, right = compute_signatures(compute_shingles(pa.array(texts), 1), 8192)
    assert reference_similarity(*texts, 1) < 0.5
    assert np.mean(left == right) == pytest.approx(
        reference_similarity(*texts, 1), abs=0.025
    )


@pytest.mark.parametrize("tile_bytes", [2 << 20, 6000])
def test_clusters_match_brute_force(docs_of, tile_bytes):
    rng = random.Random(7)
    texts = [random_text(seed, 200) for seed in range(4)]
    for n in range(70):
        texts.append(
            replace_words(
                rng.choice(texts),
                *rng.sample(range(200), rng.randint(0, 7)),
                word=f"edit{n}",
            )
        )
    texts += [f"{random_text(99, 150)} {random_text(100 + n, 30)}" for n in range(15)]
    text_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))
    edges = [
        (a, b)
        for a, b in combinations(text_by_id, 2)
        if reference_similarity(text_by_id[a], text_by_id[b]) >= 0.8
    ]
    expected = find_connected_components(text_by_id, edges)
    assert 20 < len(set(expected.values())) < 70
    actual = find_near_duplicates(
        docs_of(*text_by_id.items()), tile_bytes=tile_bytes
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in expected.items()
    )


def test_handles_edge_case_rows(docs_of):
    long_text = random_text(1, 150_000)
    docs = with_conflicting_columns(
        docs_of(
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "two words"),
            (5, "Two\tWORDS"),
            (6, "two others"),
            (6, "two others"),
            (None, "two words"),
            (7, long_text),
            (8, replace_words(long_text, 149_990)),
            (9, long_text[:2000] + random_text(2, 100_000)),
        )
    )
    assert Counter(map(tuple, find_near_duplicates(docs).collect())) == Counter(
        [
            (1, 1, True),
            (2, 1, False),
            (3, 1, False),
            (4, 4, True),
            (5, 4, False),
            (6, 6, True),
            (6, 6, True),
            (None, None, True),
            (7, 7, True),
            (8, 7, False),
            (9, 9, True),
        ]
    )


def test_keeps_one_document_from_large_near_duplicate_cluster(docs_of):
    duplicates = [
        (n, replace_words(random_text(1, 120), 119, word=f"w{n}")) for n in range(1500)
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(docs_of(*duplicates, (2000, random_text(2, 120))))
    )
    assert sorted((row.doc_id, row.kept) for row in deduped_df.collect()) == [
        (0, "mine"),
        (2000, "mine"),
    ]


def test_empty_input_returns_no_rows(docs_of):
    assert find_near_duplicates(docs_of()).count() == 0
