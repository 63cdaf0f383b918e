"""Approximate nearest neighbour search by Euclidean distance, using a random projection forest."""

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from epiloom.llm.frames import store
from epiloom.llm.projection_forest import ProjectionForest, build_forest

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLES_PER_LEAF = 8
_QUERIES_PER_BATCH = 256
_PAIRS_PER_BATCH = 16_384


class ForestIndex(NamedTuple):
    """A projection ``forest`` and its stored ``rows``, each with a ``vec_id``, ``vector`` and assigned ``leaves``.

    Rows and queries are cogrouped by cell, a subtree of ``leaves_per_cell`` leaves.
    """

    forest: ProjectionForest
    rows: DataFrame
    leaves_per_cell: int


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``
    (the exact distance). A query never matches its own id. The number of leaves to search is tuned to reach
    ``recall`` against brute force on a sample of the queries. Ties go to the smaller id. If there are fewer
    than ``k`` candidates, all are returned.

    Rows are ignored if their id is null, or their vector is null, zero, non-finite, contains a null or does
    not have the most common dimension. Duplicate rows count once. Empty input returns no rows.
    """
    index = build_index(vectors)
    return search(
        index, queries, k, estimate_leaves_for_recall(index, queries, k, recall)
    )


def build_index(
    vectors: DataFrame,
    n_trees: int = 8,
    leaf_rows: int = 64,
    cell_rows: int = 4096,
    max_sample: int = 32_768,
    seed: int = 0,
) -> ForestIndex:
    """Build the forest from at most ``max_sample`` vectors and assign every row to one leaf per tree.

    Leaves hold about ``leaf_rows`` rows, or more if the sample is too small to fit enough splitting hyperplanes.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimension, n_rows = length_counts.orderBy(desc("count"), "length").first() or (1, 1)
    rows = valid_vectors.filter(size("vector") == dimension)
    sample = _to_matrix(_sample_vectors(rows, max_sample)["vector"], dimension)
    depth = math.ceil(
        math.log2(max(1, min(n_rows / leaf_rows, len(sample) / _SAMPLES_PER_LEAF)))
    )
    forest = build_forest(sample, n_trees, depth, seed)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, 1024):
            leaves = forest.leaves(_to_matrix(batch["vector"], dimension))
            offsets = np.arange(0, leaves.size + 1, n_trees, np.int32)
            yield batch.append_column(
                "leaves", pa.ListArray.from_arrays(offsets, leaves.ravel())
            )

    indexed_rows = rows.mapInArrow(
        assign_leaves, rows.withColumn("leaves", lit(None).cast("array<bigint>")).schema
    )
    cell_depth = min(depth, math.ceil(math.log2(max(1, n_rows / cell_rows))))
    return ForestIndex(forest, store(indexed_rows), 2 ** (depth - cell_depth))


def estimate_leaves_for_recall(
    index: ForestIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = 256,
) -> int:
    """Estimate how many leaves to search to reach ``recall``.

    Ground truth comes from a single brute-force scan for up to ``max_queries`` sampled queries.
    """
    dimension = index.forest.normal.shape[2]
    query_sample = _sample_vectors(_filter_valid_queries(queries, index), max_queries)
    query_ids = query_sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(query_sample["vector"], dimension)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, 8192):
            row_ids, row_vectors, _ = _prune_duplicate_vectors(
                batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], dimension), k
            )
            all_pairs = [(np.arange(len(query_ids)), np.arange(len(row_ids)))]
            yield from _rerank(
                query_ids, query_vectors, row_ids, row_vectors, all_pairs, k
            ).to_batches()

    ground_truth = _select_top_k(
        index.rows.drop("leaves").mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    )
    neighbour_leaves = (
        index.rows.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaves"))
    )
    probe_counts = []
    for query_id, neighbours in groupby(
        sorted(neighbour_leaves.collect()), key=lambda row: row[0]
    ):
        missing = [set(leaves) for _, _, leaves in neighbours]
        for n_visited, leaf in enumerate(
            index.forest.leaves_by_promise(query_vectors[query_ids == query_id][0]), 1
        ):
            probe_counts += [n_visited for leaves in missing if leaf in leaves]
            if not (missing := [leaves for leaves in missing if leaf not in leaves]):
                break
    return int(np.quantile(probe_counts or [1], recall, method="higher"))


def search(
    index: ForestIndex, queries: DataFrame, k: int, n_leaves: int, tile_rows: int = 8192
) -> DataFrame:
    """Probe each query's ``n_leaves`` highest-priority leaves and return the top ``k`` rows by exact distance.

    More leaves are probed if those might contain fewer than ``k`` other rows. A cell with more than
    ``tile_rows`` rows or queries is split into a grid of tiles, so skew from a heavily duplicated vector
    neither overloads a task nor drops candidates.
    """
    forest = index.forest
    leaves_per_cell = index.leaves_per_cell
    dimension = index.forest.normal.shape[2]

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _QUERIES_PER_BATCH):
            probes = [
                (query_idx, cell, list(leaves))
                for query_idx, query_vector in enumerate(
                    _to_matrix(batch["vector"], dimension)
                )
                for cell, leaves in groupby(
                    sorted(forest.best_leaves(query_vector, n_leaves, k + 1)),
                    lambda leaf: leaf // leaves_per_cell,
                )
            ]
            query_idx, cell, leaves = map(pa.array, zip(*probes))
            yield batch.take(query_idx).append_column("leaves", leaves).append_column(
                "cell", cell
            )

    def match_tile(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        return _match_in_tile(query_table, row_table, dimension, k)

    valid_queries = _filter_valid_queries(queries, index).withColumn(
        "vector", col("vector").cast(index.rows.schema["vector"].dataType)
    )
    queries_by_cell = store(
        valid_queries.mapInArrow(
            plan_probes, index.rows.withColumn("cell", lit(None).cast("bigint")).schema
        )
    )
    rows_by_leaf = index.rows.select(
        "vec_id", "vector", explode("leaves").alias("leaf")
    )
    rows_by_cell = rows_by_leaf.withColumn("cell", floor(col("leaf") / leaves_per_cell))
    n_parts = ceil(count("*") / tile_rows)
    # Safe to broadcast: there are no more cells than leaves, and the sample size bounds the leaf count.
    grids = broadcast(
        queries_by_cell.groupBy("cell")
        .agg(n_parts.alias("n_query_parts"))
        .join(rows_by_cell.groupBy("cell").agg(n_parts.alias("n_row_parts")), "cell")
    )
    tiles = _group_by_tile(queries_by_cell, grids, "query_part", "row_part").cogroup(
        _group_by_tile(rows_by_cell, grids, "row_part", "query_part")
    )
    return _select_top_k(tiles.applyInArrow(match_tile, _MATCH_SCHEMA), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~exists(vector, isnull)
    return (
        vectors.filter(is_valid)
        .select(col("vec_id").cast("bigint"), vector.alias("vector"))
        .dropna()
    )


def _filter_valid_queries(queries: DataFrame, index: ForestIndex) -> DataFrame:
    return _filter_valid_vectors(queries).filter(
        size("vector") == index.forest.normal.shape[2]
    )


def _sample_vectors(df: DataFrame, limit: int) -> pa.Table:
    """Sample up to ``limit`` vectors deterministically by taking the ids with the smallest hashes."""
    ids = df.select("vec_id").orderBy(xxhash64("vec_id")).limit(limit)
    sampled = df.join(broadcast(ids), "vec_id", "semi")
    return (
        sampled.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .toArrow()
        .sort_by("vec_id")
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), float).reshape(-1, dimension)


def _group_by_tile(
    df: DataFrame, grids: DataFrame, salt_col: str, replica_col: str
) -> GroupedData:
    salt = pmod(xxhash64("vec_id"), col(f"n_{salt_col}s")).alias(salt_col)
    replica = explode(sequence(lit(0), col(f"n_{replica_col}s") - 1)).alias(replica_col)
    return (
        df.join(grids, "cell")
        .select(*df.columns, salt, replica)
        .groupBy("cell", "query_part", "row_part")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _match_in_tile(
    query_table: pa.Table, row_table: pa.Table, dimension: int, k: int
) -> pa.Table:
    row_ids, row_vectors, retained_idx = _prune_duplicate_vectors(
        row_table["vec_id"].to_numpy(), _to_matrix(row_table["vector"], dimension), k
    )
    leaf_lists = query_table["leaves"].combine_chunks()
    query_idx = leaf_lists.value_parent_indices().to_numpy()
    query_leaves = leaf_lists.flatten().to_numpy()
    row_leaves = row_table["leaf"].to_numpy()[retained_idx]
    candidate_blocks = [
        (query_idx[query_leaves == leaf], np.flatnonzero(row_leaves == leaf))
        for leaf in np.intersect1d(query_leaves, row_leaves)
    ]
    return _rerank(
        query_table["vec_id"].to_numpy(),
        _to_matrix(query_table["vector"], dimension),
        row_ids,
        row_vectors,
        candidate_blocks,
        k,
    )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the k + 1 smallest ids per distinct vector, since no others can appear in a result.

    Returns the retained ids, their vectors and their indices in the input.
    """
    _, vector_group = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    _, order = np.unique(
        np.column_stack([vector_group, ids]), axis=0, return_index=True
    )
    retained_idx = order[
        np.arange(len(order))
        - np.searchsorted(vector_group[order], vector_group[order])
        <= k
    ]
    return ids[retained_idx], vectors[retained_idx], retained_idx


def _rerank(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    row_ids: np.ndarray,
    row_vectors: np.ndarray,
    candidate_blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest rows within ``candidate_blocks``, a list of (query indices, row indices).

    Candidates are first pruned using matrix products, with a tolerance for rounding error. Exact
    distances are then computed directly for the remaining pairs.
    """
    query_sq_norms, row_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (query_vectors, row_vectors)
    )
    tolerance = 1e-12 * (query_sq_norms + row_sq_norms.max(initial=0))
    best_sq_dists = np.full((len(query_vectors), k), np.inf)
    shortlist = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for block_queries, block_rows in candidate_blocks:
        for start in range(0, len(block_queries), _QUERIES_PER_BATCH):
            batch = block_queries[start : start + _QUERIES_PER_BATCH]
            sq_dists = (
                query_sq_norms[batch, None]
                + row_sq_norms[block_rows]
                - 2 * query_vectors[batch] @ row_vectors[block_rows].T
            )
            is_not_self = query_ids[batch, None] != row_ids[block_rows]
            best_sq_dists[batch] = np.partition(
                np.hstack(
                    [best_sq_dists[batch], np.where(is_not_self, sq_dists, np.inf)]
                ),
                k - 1,
            )[:, :k]
            query_idx, row_idx = np.nonzero(
                is_not_self
                & (
                    sq_dists
                    <= (best_sq_dists[batch, k - 1] + tolerance[batch])[:, None]
                )
            )
            shortlist.append(
                (batch[query_idx], block_rows[row_idx], sq_dists[query_idx, row_idx])
            )
    query_idx, row_idx, pair_sq_dists = map(np.concatenate, zip(*shortlist))
    is_close = pair_sq_dists <= best_sq_dists[query_idx, k - 1] + tolerance[query_idx]
    query_idx = query_idx[is_close]
    row_idx = row_idx[is_close]
    score = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        pairs = slice(start, start + _PAIRS_PER_BATCH)
        score[pairs] = np.linalg.norm(
            query_vectors[query_idx[pairs]] - row_vectors[row_idx[pairs]], axis=1
        )
    order = np.lexsort((row_ids[row_idx], score, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": score[top_k],
        }
    )
