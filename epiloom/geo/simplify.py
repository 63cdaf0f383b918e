"""Topology-preserving boundary simplification: neighbouring features keep identical shared borders.

Spark finds the anchors: the vertices where borders meet or diverge. Between two anchors, a border is
the same arc in every ring that contains it. Each arc is simplified in a canonical direction, so
features can be simplified independently and still match their neighbours.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from epiloom.functions.frames import with_column_evaluated_once
from epiloom.geo.features import to_geojson
from epiloom.geo.runs import as_geometries, run_indices, run_starts
from epiloom.workspace import materialize

TOLERANCE_DEGREES = 0.003
_RING_KEY_COLUMNS = ["feature_id", "ring_no"]
_POSITION_COLUMNS = ["lon", "lat"]


def simplify_features(
    features: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each feature that has polygons, dropping vertices within ``tolerance`` of the simplified boundary."""
    shapes = materialize(
        features.dropna(subset="polygons").select(
            "feature_id", "geometry_type", "polygons"
        )
    )
    vertices = _extract_vertices(shapes)
    junctions = materialize(_find_junctions(vertices))
    anchors = junctions.union(_select_extra_anchors(vertices, junctions))
    feature_anchors = (
        vertices.join(anchors, _POSITION_COLUMNS, "left_semi")
        .groupBy("feature_id")
        .agg(flatten(collect_list(array(*_POSITION_COLUMNS))).alias("anchors"))
    )

    def simplify_batch(geometries: pa.Array, anchor_coords: pa.Array) -> pa.Array:
        return _simplify_geometries(geometries, anchor_coords, tolerance)

    simplified = arrow_udf(simplify_batch, shapes.schema["polygons"].dataType)(
        "polygons", "anchors"
    )
    return (
        shapes.join(feature_anchors, "feature_id")
        .withColumn("thinned", simplified)
        .select(
            "feature_id",
            _count_positions("polygons").alias("n_before"),
            _count_positions("thinned").alias("n_after"),
            to_geojson(col("geometry_type"), col("thinned")).alias("geometry_json"),
        )
    )


def douglas_peucker(
    points: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the ``points`` to keep so that the rest lie within ``tolerance`` of the simplified line.

    Points are complex numbers. Each arc runs from index ``first`` to ``last``, in either direction.
    All arcs are split together, one recursion level per iteration.
    """
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_inner := np.abs(last - first) > 1).any():
        first, last = first[has_inner], last[has_inner]
        n_inner = np.abs(last - first) - 1
        arc_ids, offsets = run_indices(n_inner)
        inner = first[arc_ids] + np.sign(last - first)[arc_ids] * (offsets + 1)
        sq_dists = _squared_segment_distances(
            points[inner] - points[first][arc_ids],
            (points[last] - points[first])[arc_ids],
        )
        max_sq_dists = np.maximum.reduceat(sq_dists, run_starts(n_inner))
        farthest = np.flatnonzero(
            (sq_dists == max_sq_dists[arc_ids]) & (sq_dists > tolerance**2)
        )
        split_arcs, first_farthest = np.unique(arc_ids[farthest], return_index=True)
        split_idx = inner[farthest[first_farthest]]
        keep_mask[split_idx] = True
        first = np.concatenate([first[split_arcs], split_idx])
        last = np.concatenate([split_idx, last[split_arcs]])
    return keep_mask


def _count_positions(polygons_col: str) -> Column:
    return size(flatten(flatten(polygons_col))).cast("long")


def _extract_vertices(shapes: DataFrame) -> DataFrame:
    """Return each ring vertex with a hash of its two neighbours (``beside``), skipping consecutive duplicates."""
    rings = shapes.select(
        "feature_id", posexplode(flatten("polygons")).alias("ring_no", "ring")
    )
    deduplicated = F.filter(
        "ring", lambda position, index: position != get("ring", index - 1)
    )
    rings = with_column_evaluated_once(rings, "moves", deduplicated)
    rings = rings.withColumn(
        "loop", when(size("moves") > 0, col("moves")).otherwise(F.slice("ring", 1, 1))
    )
    n = size("loop")
    doubled = concat("loop", "loop")
    triples = arrays_zip(
        F.slice(doubled, n, n).alias("before"),
        col("loop").alias("at"),
        F.slice(doubled, 2, n).alias("after"),
    )
    return rings.select(*_RING_KEY_COLUMNS, inline(triples)).select(
        *_RING_KEY_COLUMNS,
        col("at")[0].alias("lon"),
        col("at")[1].alias("lat"),
        xxhash64(least("before", "after"), greatest("before", "after")).alias("beside"),
        (col("before") == col("after")).alias("turns_back"),
    )


def _find_junctions(vertices: DataFrame) -> DataFrame:
    """Return the positions that occur with different pairs of neighbours, or where a ring reverses direction."""
    is_junction = (F.min("beside") != F.max("beside")) | bool_or("turns_back")
    return (
        vertices.groupBy(*_POSITION_COLUMNS)
        .agg(is_junction.alias("is_junction"))
        .filter("is_junction")
        .select(*_POSITION_COLUMNS)
    )


def _select_extra_anchors(vertices: DataFrame, junctions: DataFrame) -> DataFrame:
    """Select three widely spaced vertices of each ring with fewer than three junctions, so it does not collapse."""
    flagged = vertices.join(
        junctions.withColumn("is_junction", lit(True)), _POSITION_COLUMNS, "left"
    )
    rings = flagged.groupBy(*_RING_KEY_COLUMNS).agg(
        collect_set(struct("is_junction", *_POSITION_COLUMNS)).alias("corners")
    )
    rings = rings.filter(
        size(F.filter("corners", lambda vertex: vertex["is_junction"])) < 3
    )

    def find_farthest_vertex(*anchor_cols: str) -> Column:
        def sort_key(vertex: Column) -> Column:
            distances = [
                hypot(
                    vertex["lon"] - col(name)["lon"], vertex["lat"] - col(name)["lat"]
                )
                for name in anchor_cols
            ]
            is_new = array_min(array(*distances)) > 0
            return struct(
                is_new, vertex["is_junction"], sum(distances), vertex.alias("corner")
            )

        return array_max(transform("corners", sort_key))["corner"]

    rings = with_column_evaluated_once(rings, "first", array_max("corners"))
    rings = with_column_evaluated_once(rings, "second", find_farthest_vertex("first"))
    return rings.select(
        inline(array("first", "second", find_farthest_vertex("first", "second")))
    ).select(*_POSITION_COLUMNS)


def _simplify_geometries(
    geometries: pa.Array, anchors: pa.Array, tolerance: float
) -> pa.Array:
    """Rotate each ring to its first anchor and simplify each arc from its lexicographically smaller endpoint."""
    polygons = geometries.flatten()
    rings = polygons.flatten()
    points = rings.flatten().flatten().to_numpy().view(complex)
    is_anchor = np.isin(points, anchors.flatten().to_numpy().view(complex))
    ring_ids, point_idx, is_endpoint = _rotate_to_first_anchors(
        points, rings.value_lengths().to_numpy(), is_anchor
    )
    line = points[point_idx]
    endpoints = np.flatnonzero(is_endpoint)
    start, end = (
        idx[ring_ids[endpoints[:-1]] == ring_ids[endpoints[1:]]]
        for idx in (endpoints[:-1], endpoints[1:])
    )
    is_forward = (line[start] < line[end]) | (line[start] == line[end]) & (
        line[start + 1] <= line[end - 1]
    )
    keep_mask = douglas_peucker(
        line,
        np.where(is_forward, start, end),
        np.where(is_forward, end, start),
        tolerance,
    )
    lengths = (
        np.bincount(ring_ids[keep_mask]),
        *(level.value_lengths().to_numpy() for level in (polygons, geometries)),
    )
    return as_geometries(line[keep_mask], *lengths)


def _rotate_to_first_anchors(
    points: np.ndarray, lengths: np.ndarray, is_anchor: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rotate each ring to start at its first anchor, dropping consecutive duplicate points.

    Return the ring index, point index and arc endpoint flag of each output position. A ring with fewer
    than three anchors has almost no area and is left unchanged, with every point flagged as an endpoint.
    """
    ring_ids, offsets = run_indices(lengths)
    vertex_idx = np.flatnonzero(
        (offsets < lengths[ring_ids] - 1) & (points != np.roll(points, -1))
    )
    anchor_idx = np.flatnonzero(is_anchor[vertex_idx])
    n_vertices, n_anchors = (
        np.bincount(ring_ids[idx], minlength=len(lengths))
        for idx in (vertex_idx, vertex_idx[anchor_idx])
    )
    can_simplify = n_anchors >= 3
    ring_ids, offsets = run_indices(np.where(can_simplify, n_vertices + 1, lengths))
    point_idx = run_starts(lengths)[ring_ids] + offsets
    is_rotated = can_simplify[ring_ids]
    rotated_rings = ring_ids[is_rotated]
    first_vertex = run_starts(n_vertices)[rotated_rings]
    first_anchor = anchor_idx[run_starts(n_anchors)[rotated_rings]]
    point_idx[is_rotated] = vertex_idx[
        first_vertex
        + (first_anchor - first_vertex + offsets[is_rotated])
        % n_vertices[rotated_rings]
    ]
    return ring_ids, point_idx, is_anchor[point_idx] | ~is_rotated


def _squared_segment_distances(points: np.ndarray, chords: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the segment from 0 to its chord.

    Uses real rather than complex arithmetic so that rounding is consistent across platforms.
    """
    squared_length = chords.real**2 + chords.imag**2
    dot_product = points.real * chords.real + points.imag * chords.imag
    fraction = np.divide(
        dot_product, squared_length, out=np.zeros(len(points)), where=squared_length > 0
    ).clip(0, 1)
    return (points.real - fraction * chords.real) ** 2 + (
        points.imag - fraction * chords.imag
    ) ** 2
