"""Tests for projection forest nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from epiloom.llm import queries
from epiloom.llm.neighbours import (
    build_index,
    estimate_leaves_for_recall,
    nearest_neighbours,
    search,
)
from epiloom.llm.projection_forest import build_forest
from epiloom.llm.tables import read_table
from tests.llm.samples import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: dict, query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    distances = np.linalg.norm(
        np.array([vectors[vec_id] for vec_id in ids]) - vectors[query_id], axis=1
    )
    return sorted(zip(distances.tolist(), ids))[:k]


def validate_and_compute_recall(neighbours_df, vectors_df) -> float:
    """Validate ranks and scores, then return the recall against brute-force search."""
    vectors = dict(vectors_df.select("vec_id", "embedding").collect())
    by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(by_query[row.query_id])
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), abs=1e-12
        )
    assert all(
        len(matches) == 10 and matches == sorted(matches)
        for matches in by_query.values()
    )
    expected = {
        (query_id, vec_id)
        for query_id in by_query
        for _, vec_id in brute_force_neighbours(vectors, query_id)
    }
    return np.mean(
        [
            (query_id, vec_id) in expected
            for query_id, matches in by_query.items()
            for _, vec_id in matches
        ]
    )


def test_probe_order_starts_with_query_leaves_and_covers_all_leaves():
    points = np.random.default_rng(0).normal(size=(500, 8))
    forest = build_forest(points, n_trees=3, depth=4, seed=0)
    probe_order = list(forest.leaves_by_promise(points[0]))
    assert sorted(probe_order) == list(range(48)) and set(probe_order[:3]) == set(
        forest.leaves(points[:1])[0]
    )
    assert np.ptp(np.bincount(forest.leaves(points).ravel())) <= 4


def test_job_meets_recall_target(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    vectors_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    assert (
        neighbours_df.select("query_id").distinct().count()
        == vectors_df.filter("vec_id % 100 = 0").count()
    )
    assert validate_and_compute_recall(neighbours_df, vectors_df) >= 0.9


def test_clustered_vectors_need_few_leaves_and_recall_generalises_beyond_sampled_queries(
    frame,
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    vectors_df = frame(SCHEMA, *enumerate(points.tolist()))
    index = build_index(vectors_df, cell_rows=1000, max_sample=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    n_leaves = estimate_leaves_for_recall(index, queries_df, 10, 0.97, max_queries=40)
    assert (
        index.rows.count() == 6000
        and n_leaves < 0.02 * 8 * index.forest.leaves_per_tree
    )
    assert (
        validate_and_compute_recall(search(index, queries_df, 10, n_leaves), vectors_df)
        >= 0.9
    )


def test_tiled_search_has_full_recall_with_many_duplicate_vectors(frame):
    points = np.random.default_rng(3).integers(1, 5, size=(600, 4)).astype(float)
    points[::3] = points[0]
    vectors_df = frame(SCHEMA, *enumerate(points.tolist()))
    neighbours_df = search(
        build_index(vectors_df, n_trees=2),
        vectors_df.filter("vec_id % 4 = 0"),
        10,
        1000,
        tile_rows=100,
    )
    assert validate_and_compute_recall(neighbours_df, vectors_df) == 1


def test_narrow_search_with_small_leaves_still_returns_k_neighbours(frame):
    vectors_df = frame(
        SCHEMA, *enumerate(np.random.default_rng(4).normal(size=(300, 4)).tolist())
    )
    neighbours_df = search(
        build_index(vectors_df, leaf_rows=2),
        vectors_df.filter("vec_id < 30"),
        10,
        n_leaves=1,
    )
    assert (
        neighbours_df.count() == 300
        and validate_and_compute_recall(neighbours_df, vectors_df) > 0.5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = with_conflicting_columns(
        frame(SCHEMA, *valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 0.0]))
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(frame):
    vectors_df = frame(SCHEMA, (1, [1.0, 2.0]), (2, [2.0, 2.0]))
    empty_df = frame(SCHEMA)
    assert (
        nearest_neighbours(empty_df, vectors_df).count()
        == nearest_neighbours(vectors_df, empty_df).count()
        == 0
    )
