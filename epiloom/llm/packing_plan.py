"""Plan sequence layouts using the linear grouping scheme for bin packing.

Follows Fernandez de la Vega and Lueker (1981). The algorithm operates on a histogram of piece lengths,
so its input size and running time are bounded by the sequence capacity, regardless of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Candidate thresholds for treating a piece as small, as fractions of the capacity.
SMALL_PIECE_FRACTIONS = (1 / 6, 1 / 4, 1 / 3)
_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-4


class Layout(NamedTuple):
    """A layout shared by ``count`` sequences, each with ``runs`` of (length, copies) and ``free`` unused tokens."""

    free: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[Layout]:
    """Return layouts that contain exactly ``histogram[length]`` pieces of each length.

    Treating more pieces as large gives the optimiser more to gain but increases the rounding loss,
    so several small-piece thresholds are tried and the plan with the fewest sequences is returned.
    """
    plans = [
        _plan_for_threshold(histogram, capacity, n_groups, small_fraction)
        for small_fraction in SMALL_PIECE_FRACTIONS
    ]
    return min(plans, key=lambda layouts: sum(layout.count for layout in layouts))


def _plan_for_threshold(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Layout]:
    large_counts = {
        length: count
        for length, count in histogram.items()
        if capacity * small_fraction < length < capacity
    }
    groups = build_linear_groups(large_counts, n_groups)
    layouts = []
    if groups:
        sizes = np.array(list(groups))
        demand = np.array(
            [sum(count for _, count in members) for members in groups.values()]
        )
        for configuration, count in solve_configuration_lp(sizes, demand, capacity):
            layouts += _assign_actual_lengths(
                [groups[size] for size in np.repeat(sizes, configuration)],
                count,
                capacity,
            )
    unassigned_counts = Counter(histogram)
    for layout in layouts:
        for length, copies in layout.runs:
            unassigned_counts[length] -= copies * layout.count
    return best_fit(layouts, unassigned_counts, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the pieces, longest first, into groups of equal cardinality, each rounded up to its maximum length.

    Returns the (length, count) pairs for each rounded size. Groups with the same rounded size are merged.
    """
    pieces = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups = {}
    while pieces:
        size = pieces[0][0]
        groups.setdefault(size, deque()).extend(_take_pieces(pieces, cardinality))
    return groups


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP by column generation and round the counts down.

    A configuration gives the number of pieces of each size in one sequence. The simplex basis has one
    configuration per size, so rounding leaves less than one sequence's worth of pieces unassigned per size.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to prevent the simplex method from cycling on degenerate bases.
    counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    improved = True
    while improved:
        improved = False
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        while (
            candidate_values := candidates @ basis_inverse.sum(axis=0)
        ).max() > 1 + _OPTIMALITY_GAP:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                counts,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            counts = np.maximum(counts - ratios[leaving] * direction, 0)
            basis[leaving], basis_inverse[leaving], counts[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
            improved = True
    return [
        (configuration, int(count))
        for configuration, count in zip(basis, counts + 0.01)
        if count >= 1
    ]


def best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add pieces to the layouts using best-fit decreasing, filling identical sequences in bulk."""
    layouts = sorted(layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(layouts, (length,))
            free, runs, count = (
                layouts.pop(best_idx)
                if best_idx < len(layouts)
                else (capacity, (), remaining)
            )
            copies = min(free // length, remaining)
            n_filled = min(count, remaining // copies)
            insort(
                layouts,
                Layout(free - copies * length, (*runs, (length, copies)), n_filled),
            )
            if runs and n_filled < count:
                insort(layouts, Layout(free, runs, count - n_filled))
            remaining -= copies * n_filled
    return layouts


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, by unbounded knapsack on the remaining capacity."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while (unfinished := np.flatnonzero(best_item[capacities] >= 0)).size:
        next_items = best_item[capacities[unfinished]]
        configurations[unfinished, next_items] += 1
        capacities[unfinished] -= sizes[next_items]
    return configurations


def _assign_actual_lengths(
    slot_groups: list[deque], count: int, capacity: int
) -> list[Layout]:
    """Fill each slot of ``count`` identical configurations with actual lengths from that slot's group."""
    layouts = [Layout(capacity, (), count)]
    for members in slot_groups:
        layouts = [
            Layout(layout.free - length, (*layout.runs, (length, 1)), n_assigned)
            for layout in layouts
            for length, n_assigned in _take_pieces(members, layout.count)
        ]
    return layouts


def _take_pieces(pieces: deque, n_needed: int) -> list[tuple[int, int]]:
    selected = []
    while n_needed and pieces:
        length, count = pieces.popleft()
        if count > n_needed:
            pieces.appendleft((length, count - n_needed))
        selected.append((length, min(count, n_needed)))
        n_needed -= selected[-1][1]
    return selected
