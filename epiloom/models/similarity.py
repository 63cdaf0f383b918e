"""K-nearest-neighbour search over curves without an all-pairs comparison.

An oversized cell is split by sampling some of its curves as pivots and assigning each curve to the child cell
of the nearest pivot, for as many levels as the data requires. The first pass searches a curve's own cell and
its ancestors' pivots to get an upper bound on the distance to its nearest neighbours. The second pass probes
the cells whose boundary lies within a fraction of that radius (based on Lu et al., 2012).

To handle skew, a cell that cannot be split or receives many queries is partitioned into candidate shards and
query slices. Each shard-slice pair is a tile, the unit of work for a task.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from epiloom.functions.frames import skew_join
from epiloom.graph.components import with_group_size
from epiloom.workspace import materialize

_FAN_OUT = 256
_CHUNK_ROWS = 256
_TILE_KEY = ["cell", "shard", "slice"]


def find_nearest_curves(
    curves: DataFrame,
    k: int = 5,
    reach: float = 0.5,
    cell_rows: int = 500,
    tile_rows: int = 10_000,
) -> DataFrame:
    """Find the ``k`` other provinces with the nearest curves to each province, ranked by exact Euclidean distance.

    ``reach`` affects recall but never the number of matches: 1 gives exact results, and the default gives
    about 98% recall at a fraction of the cost. Cells with more than ``cell_rows`` curves are split.
    Each tile is limited to roughly ``tile_rows`` queries and as many candidates, however similar the curves are.
    """
    indexed_curves, pivots_by_level = _build_cell_tree(curves, k, cell_rows, tile_rows)
    candidates = indexed_curves.withColumn("n_shards", ceil(col("size") / tile_rows))
    candidates = candidates.withColumns(
        {"shard": _hash_bucket("n_shards"), "slice": lit(0)}
    )
    initial_matches = _search_tiles(candidates, candidates, k)
    if pivots_by_level:
        small_cell_queries = indexed_curves.filter(col("size") <= k).withColumn(
            "cell", explode("path")
        )
        pivots = reduce(DataFrame.union, pivots_by_level).withColumns(
            {"shard": lit(0), "n_shards": lit(1)}
        )
        initial_matches = initial_matches.union(
            _search_cells(small_cell_queries, pivots, k, tile_rows)
        )
    initial_matches = materialize(_rank_matches(initial_matches, k))

    radii = initial_matches.filter(col("match_no") == k).select(
        "province_id", col("distance").alias("radius")
    )
    queries = (
        curves.join(radii, "province_id", "left")
        .fillna(math.inf, "radius")
        .filter(col("radius") > 0)
    )
    probes = [queries.withColumn("cell", _root_cell_id())]
    for pivots in pivots_by_level:
        probes.append(
            materialize(_assign_to_child_cells(probes[-1], pivots, reach, tile_rows))
        )
    probe_matches = _search_cells(
        reduce(DataFrame.unionByName, probes), candidates, k, tile_rows
    )
    return _rank_matches(initial_matches.drop("match_no").union(probe_matches), k)


def _build_cell_tree(
    curves: DataFrame, k: int, cell_rows: int, tile_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the curves with their leaf ``cell``, its ``size`` and ancestor ``path``, plus the pivots for each level."""
    ancestor_cols = {
        "path": array().cast("array<bigint>"),
        "parent_size": lit(None).cast("bigint"),
    }
    pending = curves.withColumns(
        {"cell": _root_cell_id(), "radius": lit(0.0), **ancestor_cols}
    )
    # A cell as large as its parent contains indistinguishable curves and cannot be split further.
    should_split = (col("size") > cell_rows) & ~col("size").eqNullSafe(
        col("parent_size")
    )
    leaves, pivots_by_level = [], []
    while True:
        with_sizes = materialize(with_group_size(pending, "cell", "size"))
        leaves.append(with_sizes.filter(~should_split))
        oversized = with_sizes.filter(should_split)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaves), pivots_by_level
        pivots_by_level.append(materialize(_choose_pivots(oversized, k, cell_rows)))
        to_reassign = oversized.withColumns(
            {"path": array_append("path", col("cell")), "parent_size": col("size")}
        )
        pending = materialize(
            _assign_to_child_cells(
                to_reassign.drop("size"), pivots_by_level[-1], 0, tile_rows
            )
        )


def _choose_pivots(oversized: DataFrame, k: int, cell_rows: int) -> DataFrame:
    """Sample enough distinct curves per cell to bound the search radius and get child cells of about ``cell_rows`` / 4."""
    distinct_curves = oversized.groupBy("cell", "size", "curve").agg(
        F.min("province_id").alias("province_id")
    )
    ranked = distinct_curves.withColumn(
        "draw", row_number().over(Window.partitionBy("cell").orderBy(xxhash64("curve")))
    )
    n_pivots = greatest(4 * col("size") / cell_rows, lit(k + 1))
    return ranked.filter((col("draw") <= _FAN_OUT) & (col("draw") <= n_pivots)).select(
        "cell", "province_id", "curve"
    )


def _assign_to_child_cells(
    df: DataFrame, pivots: DataFrame, reach: float, tile_rows: int
) -> DataFrame:
    """Assign each row of a split cell to its nearest pivot's child cell, and replicate it to others within ``reach``."""
    slice_counts = _count_slices(df, tile_rows)
    salted_rows = skew_join(df, slice_counts, "cell").withColumn(
        "slice", _hash_bucket("n_slices")
    )
    replicated_pivots = pivots.join(slice_counts, "cell").withColumn(
        "slice", _explode_buckets("n_slices")
    )

    def assign_pivots(row_batch: pa.Table, pivot_batch: pa.Table) -> pa.Table:
        row_indices = pivot_indices = np.empty(0, np.int64)
        if row_batch.num_rows and pivot_batch.num_rows:
            pivot_batch = pivot_batch.sort_by("province_id")
            row_indices, pivot_indices = _select_probe_cells(
                _to_curve_matrix(row_batch),
                row_batch["radius"].to_numpy(),
                _to_curve_matrix(pivot_batch),
                reach,
            )
        return row_batch.take(row_indices).append_column(
            "pivot_id", pivot_batch["province_id"].take(pivot_indices)
        )

    schema = salted_rows.withColumn("pivot_id", lit(None).cast("bigint")).schema
    left, right = (
        side.toDF(*side.columns).groupBy("cell", "slice")
        for side in (salted_rows, replicated_pivots)
    )
    assignments = left.cogroup(right).applyInArrow(assign_pivots, schema)
    return assignments.withColumn("cell", xxhash64("cell", "pivot_id")).select(
        *df.columns
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Compare each cell's queries with all of its candidate shards."""
    slice_counts = _count_slices(queries, tile_rows)
    shard_counts = candidates.select("cell", "n_shards").distinct()
    salted_queries = skew_join(
        queries, slice_counts.join(shard_counts, "cell"), "cell"
    ).withColumn("slice", _hash_bucket("n_slices"))
    replicated_candidates = skew_join(candidates, slice_counts, "cell").withColumn(
        "slice", _explode_buckets("n_slices")
    )
    return _search_tiles(
        salted_queries.withColumn("shard", _explode_buckets("n_shards")),
        replicated_candidates,
        k,
    )


def _search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches in every tile it is assigned to."""

    def search_tile(query_batch: pa.Table, candidate_batch: pa.Table) -> pa.Table:
        return _find_top_k_matches(query_batch, candidate_batch, k)

    columns = [
        *(col(name).cast("bigint") for name in _TILE_KEY),
        "province_id",
        "curve",
    ]
    left, right = (
        side.select(*columns)
        .toDF(*_TILE_KEY, "province_id", "curve")
        .groupBy(*_TILE_KEY)
        for side in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, "province_id bigint, match_id bigint, distance double"
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each province's top ``k`` matches. Searches may find the same match, so dense-rank and then deduplicate."""
    match_no = dense_rank().over(
        Window.partitionBy("province_id").orderBy("distance", "match_id")
    )
    ranked = matches.select(
        "province_id", match_no.alias("match_no"), "match_id", "distance"
    )
    return ranked.filter(col("match_no") <= k).distinct()


def _root_cell_id() -> Column:
    return lit(0).cast("bigint")


def _count_slices(df: DataFrame, tile_rows: int) -> DataFrame:
    return df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("n_slices"))


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("province_id"), col(n_buckets_col))


def _explode_buckets(n_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(n_buckets_col) - 1))


def _select_probe_cells(
    curves: np.ndarray, radii: np.ndarray, pivots: np.ndarray, reach: float
) -> np.ndarray:
    """Pair each curve with its nearest pivot and any pivot whose cell boundary is within ``reach`` times the radius.

    A curve with too few matches to have a finite radius probes every cell.
    """
    pivot_distances = np.sqrt(_squared_distances(pivots, pivots)).clip(min=1e-12)
    probe_radii = np.multiply(reach, radii, out=radii.copy(), where=np.isfinite(radii))
    pairs = []
    for chunk in _chunk_slices(curves):
        sq_distances = _squared_distances(curves[chunk], pivots)
        nearest = sq_distances.argmin(axis=1)
        probe_mask = (sq_distances - sq_distances.min(axis=1, keepdims=True)) / (
            2 * pivot_distances[nearest]
        ) < probe_radii[chunk, None]
        probe_mask[np.arange(len(probe_mask)), nearest] = True
        pairs.append(np.argwhere(probe_mask) + (chunk.start, 0))
    return np.concatenate(pairs).T


def _find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    chunk_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and candidates.num_rows:
        query_ids = queries["province_id"].to_numpy()
        query_curves = _to_curve_matrix(queries)
        candidate_ids = candidates["province_id"].to_numpy()
        candidate_curves = _to_curve_matrix(candidates)
        n_matches = min(k, len(candidate_curves))
        for chunk in _chunk_slices(query_curves):
            sq_distances = np.where(
                query_ids[chunk, None] == candidate_ids,
                np.inf,
                _squared_distances(query_curves[chunk], candidate_curves),
            )
            top_indices = np.argpartition(sq_distances, n_matches - 1, axis=1)[
                :, :n_matches
            ]
            distances = np.linalg.norm(
                query_curves[chunk, None] - candidate_curves[top_indices], axis=2
            )
            chunk_results.append(
                (
                    query_ids[chunk].repeat(n_matches),
                    candidate_ids[top_indices].ravel(),
                    distances.ravel(),
                )
            )
    province_id, match_id, distance = map(np.concatenate, zip(*chunk_results))
    matches = pa.table(
        {"province_id": province_id, "match_id": match_id, "distance": distance}
    )
    return matches.filter(province_id != match_id)


def _to_curve_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["curve"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def _chunk_slices(rows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, len(rows), _CHUNK_ROWS)
    ]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    ).clip(min=0)
