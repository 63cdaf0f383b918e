"""NumPy views of Arrow text columns for vectorized batch processing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class TextParts(NamedTuple):
    """Parent text indices, hashes and byte lengths of the non-empty words or lines in a batch, in order."""

    owners: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive row slices whose total size exceeds ``limit`` by less than one row."""
    group_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def text_sizes(texts: pa.Array, row_overhead: int = 256) -> np.ndarray:
    """Return each text's size in bytes plus a fixed overhead, since even empty texts have a processing cost."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_overhead
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to keep memory usage independent of the batch size."""
    for batch in batches:
        for row_slice in bounded_ranges(text_sizes(batch[column]), limit):
            yield batch[row_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of ``data`` split at ``offsets``, given in elements rather than bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def tokenize_words(texts: pa.Array) -> TextParts:
    """Lowercase the texts, split them on whitespace and hash each word."""
    # Trim first: Arrow sometimes returns the trailing whitespace of an array's last text as a word.
    return hash_parts(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    )


def hash_parts(parts: pa.ListArray) -> TextParts:
    """Hash the non-empty strings in each text's list using prefix sums of a polynomial rolling hash."""
    data, offsets = flatten_to_bytes(parts.flatten())
    powers = np.cumprod(np.full(len(data) + 1, GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    lengths = np.diff(offsets)
    aligned = np.diff(prefix_sums[offsets]) * powers[len(data) - offsets[:-1]]
    hashes = mix_hash64(
        aligned * pow(GOLDEN_GAMMA, -len(data), 1 << 64) + lengths.astype(np.uint64)
    )
    non_empty = lengths > 0
    return TextParts(
        pc.list_parent_indices(parts).to_numpy()[non_empty],
        hashes[non_empty],
        lengths[non_empty],
    )
