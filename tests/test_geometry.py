"""Tests for dissolved and simplified boundaries, checked by brute force against the source geometries."""

import json
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from epiloom.geo.features import with_polygons
from epiloom.geo.rings import assemble_polygons
from epiloom.geo.simplify import TOLERANCE_DEGREES, simplify_features
from epiloom.plans import boundaries
from tests.odd_rows import make_polygon, make_square_ring


def count_segments(rings) -> Counter:
    return Counter(
        tuple(sorted((tuple(a), tuple(b)))) for ring in rings for a, b in pairwise(ring)
    )


def contains_point(ring, x: float, y: float) -> bool:
    crossings = sum(
        (a[1] > y) != (b[1] > y)
        and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
        for a, b in pairwise(ring)
    )
    return crossings % 2 == 1


def distance(point, start, end) -> float:
    point = np.subtract(point, start)
    chord = np.subtract(end, start)
    fraction = np.clip(point @ chord / (chord @ chord), 0, 1) if chord.any() else 0
    return math.hypot(*(point - fraction * chord))


def count_douglas_peucker_vertices(line) -> int:
    offsets = [distance(point, line[0], line[-1]) for point in line[1:-1]]
    if max(offsets, default=0) <= TOLERANCE_DEGREES:
        return 2
    split = 1 + int(np.argmax(offsets))
    return (
        count_douglas_peucker_vertices(line[: split + 1])
        + count_douglas_peucker_vertices(line[split:])
        - 1
    )


def is_valid_simplification(original, simplified) -> bool:
    """Check that ``simplified`` is a cyclic subsequence of ``original`` that drops only vertices within tolerance."""
    vertices = original[:-1]
    for start in (
        index for index, vertex in enumerate(vertices) if vertex == simplified[0]
    ):
        reached = {0}
        for vertex in vertices[start + 1 :] + vertices[: start + 1]:
            segments = [
                (
                    index,
                    simplified[index],
                    simplified[min(index + 1, len(simplified) - 1)],
                )
                for index in reached
            ]
            reached = {
                index
                for index, a, b in segments
                if distance(vertex, a, b) <= TOLERANCE_DEGREES + 1e-12
            }
            reached |= {
                index + 1
                for index, _, b in segments
                if vertex == b and index + 1 < len(simplified)
            }
        if len(simplified) - 1 in reached:
            return True
    return False


def assert_simplified_consistently(originals: dict, result) -> None:
    assert {row.feature_id for row in result} == originals.keys()
    retained_flags = defaultdict(set)
    for row in result:
        geometry = json.loads(row.geometry_json)
        polygons = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
        assert list(map(len, polygons)) == list(map(len, originals[row.feature_id]))
        before = sum(originals[row.feature_id], [])
        after = sum(polygons, [])
        assert (row.n_before, row.n_after) == (
            sum(map(len, before)),
            sum(map(len, after)),
        )
        for original, simplified in zip(before, after):
            assert (
                len(simplified) >= 4
                and simplified[0] == simplified[-1]
                and is_valid_simplification(original, simplified)
            )
            for vertex in original:
                retained_flags[tuple(vertex)].add(vertex in simplified)
    assert all(len(flags) == 1 for flags in retained_flags.values())


@pytest.mark.parametrize("seed", range(40))
def test_dissolved_polygons_cover_exactly_the_input_cells(seed):
    """Random grids exercise holes, polygons nested in holes, and cells that touch at a corner."""
    rng = random.Random(seed)
    cells = {
        (x, y) for x in range(9) for y in range(9) if rng.random() < 0.35 + seed / 100
    }
    outline = Counter(
        {
            edge: 1
            for edge, n in count_segments(
                make_square_ring(*cell) for cell in cells
            ).items()
            if n % 2
        }
    )
    assembled = assemble_polygons(
        np.array(list(outline), dtype=float).view(complex).reshape(-1, 2)
    )
    polygons = [
        [list(zip(ring.real, ring.imag)) for ring in polygon] for polygon in assembled
    ]
    rings = sum(polygons, [])
    assert count_segments(rings) == outline
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in rings
    )
    for x, y in np.ndindex(9, 9):
        inside = [
            [contains_point(ring, x + 0.5, y + 0.5) for ring in polygon]
            for polygon in polygons
        ]
        assert all(shell or not any(holes) for shell, *holes in inside)
        assert sum(shell and not any(holes) for shell, *holes in inside) == (
            (x, y) in cells
        )


def test_province_outlines_match_segments_with_odd_counts(spark, data_dir, stated):
    expected = defaultdict(Counter)
    codes = defaultdict(set)
    for row in stated("outline_segments"):
        expected[row["province_id"]][tuple(row["low"]), tuple(row["high"])] += 1
    for code in (
        row["code"]
        for row in stated("usable_features")
        if (row["code"] or "").isdigit()
    ):
        codes[int(code[:-3])].add(code)
    result = boundaries.province_outlines(spark, data_dir).collect()
    assert {row.province_id: row.n_municipalities for row in result} == {
        key: len(group) for key, group in codes.items()
    }
    for row in result:
        geometry, outline = json.loads(row.geometry_json), expected[row.province_id]
        assert geometry["type"] == "MultiPolygon"
        assert count_segments(sum(geometry["coordinates"], [])) == outline
        assert (row.n_segments, row.perimeter_deg) == (
            len(outline),
            pytest.approx(sum(math.dist(*edge) for edge in outline)),
        )
        for shell, *holes in geometry["coordinates"]:
            assert all(
                contains_point(shell, *np.mean(hole[:2], axis=0)) for hole in holes
            )


def test_simplified_boundaries_are_accurate_consistent_and_compact(
    spark, data_dir, stated
):
    originals = {
        row["feature_id"]: row["polygons"] for row in stated("usable_features")
    }
    result = boundaries.simplify_boundaries(spark, data_dir).collect()
    assert_simplified_consistently(originals, result)
    rings = [ring for polygons in originals.values() for ring in sum(polygons, [])]
    assert sum(row.n_after for row in result) <= 1.5 * sum(
        max(4, count_douglas_peucker_vertices(ring)) for ring in rings
    )


def test_simplification_handles_ring_edge_cases(frame):
    def make_circle(radius: float, n: int, start: int = 0) -> list:
        points = [
            [radius * math.cos(math.tau * i / n), radius * math.sin(math.tau * i / n)]
            for i in range(n)
        ]
        return points[start:] + points[: start + 1]

    border = [[5 + 0.004 * math.sin(i / 3), i / 100] for i in range(101)]
    polygons = [
        [make_circle(1, 400), make_circle(0.001, 40)[::-1]],
        [make_circle(0.001, 40, start=17)],
        [[*border, [4, 1], [4, 0], border[0]]],
        [[*border[50::-1], [6, 0], [6, 0], [7, 0], [6, 0], [6, 1], *border[:49:-1]]],
        [[[9, 9]] * 5],
        [[[8, 8], [8, 8.5], [8, 8.5], [8, 8]]],
        [[[3, 3], [3, 3.001], [3.001, 3], [3, 3], [3, 2.999], [2.999, 3], [3, 3]]],
    ]
    features = with_polygons(
        frame(
            "municipal_boundaries",
            *((i, None, make_polygon(*rings)) for i, rings in enumerate(polygons))
        )
    )
    result = simplify_features(features).collect()
    assert_simplified_consistently(
        {i: [rings] for i, rings in enumerate(polygons)}, result
    )
    assert sum(row.n_after for row in result) < sum(row.n_before for row in result) / 4
