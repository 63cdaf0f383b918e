"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epiloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix_hash64,
    tokenize_words,
)


class Shingles(NamedTuple):
    """A text's distinct shingles as sorted ``hashes``, with their occurrence counts as ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_shingles(texts: pa.Array, n_words: int) -> list[Shingles]:
    """Hash each text's shingles of ``n_words`` lowercased words. Shorter or empty texts yield one shingle."""
    words = tokenize_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = counts_to_offsets(word_counts + n_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.arange(len(words.hashes)) + n_words * words.owners] = words.hashes
    rolling_hashes = np.zeros(max(len(padded) - n_words + 1, 0), np.uint64)
    for shift in range(n_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    hashes = mix_hash64(rolling_hashes)
    ends = starts[:-1] + np.maximum(word_counts - n_words + 1, 1)
    return [
        Shingles(*np.unique(hashes[start:end], return_counts=True))
        for start, end in zip(starts, ends)
    ]


def probability_jaccard(one: Shingles, other: Shingles) -> float:
    """Compute the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    With equal weights this reduces to the standard Jaccard similarity.
    """
    indices = np.minimum(
        np.searchsorted(other.hashes, one.hashes), len(other.hashes) - 1
    )
    is_shared = other.hashes[indices] == one.hashes
    x = one.weights[is_shared]
    y = other.weights[indices[is_shared]]
    total_x = one.weights.sum()
    total_y = other.weights.sum()
    if total_x == len(one.weights) and total_y == len(other.weights):
        return len(x) / (total_x + total_y - len(x))
    # After sorting by x / y, the maximum is y_j / y_i for j <= i and x_j / x_i for j > i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1 / ((total_x - np.cumsum(x)) / x + (total_y - y.sum() + np.cumsum(y)) / y)
        )
    )


def compute_signatures(shingle_sets: list[Shingles], n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each text, as one row of shingle hashes.

    The collision probability of a register equals the probability Jaccard similarity of the two texts.
    Each shingle generates arrivals at random registers as a Poisson process, seeded by its hash and with
    its weight as the rate. A register stores the shingle that arrives first. Sampling stops once a shingle's
    arrival time exceeds that of every register of its text, so most shingles of a long text need only one draw.
    """
    sizes = np.array([len(shingles.hashes) for shingles in shingle_sets])
    text_idx = np.repeat(np.arange(len(shingle_sets)), sizes)
    seeds, rates = (np.concatenate(column) for column in zip(*shingle_sets))
    min_times = np.full(len(shingle_sets) * n_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * n_registers, np.uint64)
    # Short texts need many arrivals per shingle, so batch several draws into each step.
    draws_per_step = np.exp2(
        np.floor(np.log2(np.maximum(n_registers // sizes, 1)))
    ).astype(np.int64)
    for n_draws in np.unique(draws_per_step):
        mask = draws_per_step[text_idx] == n_draws
        _update_registers(
            seeds[mask],
            rates[mask],
            text_idx[mask],
            n_draws,
            min_times,
            signatures,
            n_registers,
        )
    return signatures.reshape(len(shingle_sets), n_registers)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key, salted by band so keys differ across bands."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for register in range(bands.shape[2]):
        keys = mix_hash64(keys * GOLDEN_GAMMA + bands[:, :, register])
    return keys.view(np.int64)


def _update_registers(
    seeds: np.ndarray,
    rates: np.ndarray,
    text_idx: np.ndarray,
    n_draws: int,
    min_times: np.ndarray,
    signatures: np.ndarray,
    n_registers: int,
) -> None:
    """Update registers in place, drawing ``n_draws`` arrivals per step until no shingle can lower ``min_times``."""
    elapsed = np.zeros(len(seeds))
    draw_idx = np.arange(1, n_draws + 1, dtype=np.uint64)
    while len(seeds):
        random_bits = mix_hash64(seeds[:, None] + draw_idx * GOLDEN_GAMMA)
        intervals = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
            / rates[:, None]
        )
        arrivals = elapsed[:, None] + (
            intervals.cumsum(axis=1) if n_draws > 1 else intervals
        )
        registers = (
            text_idx[:, None] * n_registers
            + ((random_bits & 0xFFFFFF).view(np.int64) * n_registers >> 24)
        ).ravel()
        np.minimum.at(min_times, registers, arrivals.ravel())
        min_idx = np.flatnonzero(min_times[registers] == arrivals.ravel())
        signatures[registers[min_idx]] = seeds[min_idx // n_draws]
        active = np.flatnonzero(
            arrivals[:, -1] < min_times.reshape(-1, n_registers).max(axis=1)[text_idx]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = arrivals[active, -1]
        draw_idx += np.uint64(n_draws)
