"""Ragged array helpers for rings or polylines stored contiguously in one NumPy array."""

import numpy as np
import pyarrow as pa


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - run_starts(lengths)[run_ids]


def as_geometries(points: np.ndarray, *lengths: np.ndarray) -> pa.ListArray:
    """Convert complex ``points`` to nested lists of [lon, lat], given the ring, polygon and geometry lengths."""
    nested = pa.array(np.ascontiguousarray(points).view(float))
    for level_lengths in (np.full(len(points), 2), *lengths):
        nested = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(level_lengths)]).astype(np.int32), nested
        )
    return nested
