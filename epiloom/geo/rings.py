"""Assemble the segments of an outline into polygons. Points are represented as complex numbers."""

import math

import numpy as np


def assemble_polygons(segments: np.ndarray) -> list[list[np.ndarray]]:
    """Build polygons using each segment (a row of two points) once, assigning holes to their enclosing shell."""
    rings = _trace_rings(segments) if len(segments) else []
    if len(rings) < 2:
        return [[ring] for ring in rings]
    enclosing = _find_enclosing_rings(rings)
    polygons = {
        index: [ring]
        for index, ring in enumerate(rings)
        if len(enclosing[index]) % 2 == 0
    }
    for index, ring in enumerate(rings):
        if len(enclosing[index]) % 2:
            shells = [outer for outer in enclosing[index] if outer in polygons]
            innermost = max(
                shells, key=lambda outer: len(enclosing[outer]), default=index
            )
            polygons.setdefault(innermost, []).append(ring)
    return list(polygons.values())


class _RayCastingIndex:
    """Spatial index that finds the segments west of a point by scanning only its latitude band."""

    def __init__(self, segments: np.ndarray):
        self._segments = segments
        lats = np.sort(segments.imag)
        self._borders = np.unique(
            np.sort(lats, axis=None)[:: math.isqrt(len(segments)) + 1]
        )
        self._spans = np.searchsorted(self._borders, lats)
        self._bands: dict[int, np.ndarray] = {}

    def crossed(self, point: complex) -> np.ndarray:
        """Return the indices of the segments crossed by a ray cast west from just north of ``point``."""
        band = np.searchsorted(self._borders, point.imag)
        if band not in self._bands:
            self._bands[band] = np.flatnonzero(
                (self._spans[:, 0] <= band) & (band <= self._spans[:, 1])
            )
        candidates = self._bands[band]
        a, b = (self._segments[candidates] - point).T
        return candidates[
            ((a.imag > 0) != (b.imag > 0))
            & ((a.real * b.imag - b.real * a.imag) * (b - a).imag < 0)
        ]


def _find_enclosing_rings(rings: list[np.ndarray]) -> list[list[int]]:
    """Find the rings enclosing each ring by ray casting (even-odd rule) from the midpoint of its first segment."""
    ray_index = _RayCastingIndex(
        np.vstack([np.column_stack([ring[:-1], ring[1:]]) for ring in rings])
    )
    ring_ids = np.repeat(np.arange(len(rings)), [len(ring) - 1 for ring in rings])
    enclosing = []
    for index, ring in enumerate(rings):
        crossed_rings, n_crossings = np.unique(
            ring_ids[ray_index.crossed(ring[:2].mean())], return_counts=True
        )
        enclosing.append(
            crossed_rings[(n_crossings % 2 == 1) & (crossed_rings != index)].tolist()
        )
    return enclosing


def _trace_rings(segments: np.ndarray) -> list[np.ndarray]:
    """Trace all rings at once by pointer jumping. Segment i has endpoints 2i and 2i + 1, one per direction."""
    endpoints = segments.ravel()
    endpoint_ids = np.arange(segments.size)
    # For each endpoint, find the minimum endpoint ID in its closed walk and the number of steps to reach it.
    min_id = endpoint_ids
    steps = np.zeros_like(endpoint_ids)
    successor = _pair_segment_ends(segments)[endpoint_ids ^ 1]
    for iteration in range(len(segments).bit_length()):
        has_new_min = min_id[successor] < min_id
        min_id = np.minimum(min_id, min_id[successor])
        steps = np.where(has_new_min, steps[successor] + (1 << iteration), steps)
        successor = successor[successor]
    forward_ids = endpoint_ids[min_id % 2 == 0]
    forward_ids = forward_ids[np.lexsort((-steps[forward_ids], min_id[forward_ids]))]
    walks = np.split(
        endpoints[forward_ids], np.flatnonzero(np.diff(min_id[forward_ids])) + 1
    )
    return [
        np.append(loop, loop[0])
        for walk in walks
        for loop in _split_into_simple_loops(walk)
    ]


def _pair_segment_ends(segments: np.ndarray) -> np.ndarray:
    """Pair each endpoint with the one continuing its walk. Where shapes touch, stay on one so rings don't cross."""
    endpoints = segments.ravel()
    directions = (segments - segments[:, ::-1]).ravel()
    order = np.lexsort(
        (np.angle(directions) % math.tau, endpoints.imag, endpoints.real)
    )
    vertex_starts = np.flatnonzero(np.diff(endpoints[order], prepend=np.nan))
    degrees = np.diff(vertex_starts, append=len(endpoints))
    if degrees.max() > 2:
        ray_index = _RayCastingIndex(segments)
        # Going anticlockwise from the west, the sectors between segments alternate between interior and exterior.
        for start, degree in zip(vertex_starts[degrees > 2], degrees[degrees > 2]):
            if len(ray_index.crossed(endpoints[order[start]])) % 2:
                order[start : start + degree] = np.roll(
                    order[start : start + degree], -1
                )
    paired_ids = np.empty_like(order)
    paired_ids[order] = order.reshape(-1, 2)[:, ::-1].ravel()
    return paired_ids


def _split_into_simple_loops(walk: np.ndarray) -> list[np.ndarray]:
    """Split a closed walk into simple loops at repeated vertices, iterating over only those vertices."""
    _, vertex_ids, n_visits = np.unique(walk, return_inverse=True, return_counts=True)
    is_remaining = np.ones(len(walk), bool)
    last_seen = {}
    loops = []
    for index in np.flatnonzero(n_visits[vertex_ids] > 1):
        prev_index = last_seen.get(vertex_ids[index])
        if prev_index is not None and is_remaining[prev_index]:
            loops.append(walk[prev_index:index][is_remaining[prev_index:index]])
            is_remaining[prev_index:index] = False
        last_seen[vertex_ids[index]] = index
    return [*loops, walk[is_remaining]]
