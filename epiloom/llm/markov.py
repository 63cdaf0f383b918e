"""Character-level Markov models that distinguish random strings from ordinary identifiers by likelihood ratio."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiloom.llm.arrays import flatten_to_bytes, slice_batches, positions_in_runs

# The alphabet, grouped by character class. Space represents both start-of-string and any unknown character.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=",
    "_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_TRIGRAM_SHAPE = (len(_ALPHABET),) * 3
_BYTE_TO_SYMBOL = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])
_SYMBOL_TO_CHAR_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), list(map(len, _CHAR_CLASSES))
)
# Interpolation weight of the character-class model, which generalizes to languages absent from the training data.
_CHAR_CLASS_WEIGHT = 0.4
_PRIOR_COUNT = 20


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    def log_likelihood_ratios(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats. Positive values favor the random-string model."""
        token_indices, trigrams = _extract_trigrams(tokens)
        return np.bincount(token_indices, self.log_ratios[trigrams], len(tokens))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model by counting the transitions in each ``token`` of ``samples``, grouped by ``is_random``.

    Counting runs on the executors. Only the totals are collected, and their size is bounded by the alphabet.
    Rows with a null token or label are ignored. With no samples, both models are identical and all log ratios are 0.
    """
    n_trigrams = int(np.prod(_TRIGRAM_SHAPE))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * n_trigrams, np.int64)
        for batch in slice_batches(batches, "token"):
            token_indices, trigrams = _extract_trigrams(batch["token"])
            np.add.at(
                totals,
                batch["is_random"].to_numpy(zero_copy_only=False)[token_indices]
                * n_trigrams
                + trigrams,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = (
        samples.select("token", "is_random")
        .dropna()
        .mapInArrow(count_trigrams, "cell bigint, n bigint")
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        total_counts["cell"].to_numpy(), total_counts["n"].to_numpy(), 2 * n_trigrams
    )
    ordinary_probs, random_probs = map(
        _transition_probabilities, counts.reshape(2, *_TRIGRAM_SHAPE)
    )
    return RandomnessModel(
        np.log(random_probs / ordinary_probs).ravel().astype(np.float32)
    )


def _extract_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(tokens)
    symbols = _BYTE_TO_SYMBOL[data]
    positions = positions_in_runs(np.diff(offsets))
    lagged_symbols = [np.roll(symbols, lag) * (positions >= lag) for lag in (2, 1, 0)]
    return np.repeat(np.arange(len(tokens)), np.diff(offsets)), np.ravel_multi_index(
        lagged_symbols, _TRIGRAM_SHAPE
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate a second-order Markov chain with first-order backoff, interpolated with a character-class model."""
    membership = np.eye(len(_CHAR_CLASSES))[_SYMBOL_TO_CHAR_CLASS]
    class_counts = np.einsum(
        "abc,ax,by,cz->xyz", counts, membership, membership, membership, optimize=True
    )
    probs_by_class = _smooth_counts(
        class_counts, membership.mean(axis=0)
    ) / membership.sum(axis=0)
    class_model_probs = probs_by_class[np.ix_(*[_SYMBOL_TO_CHAR_CLASS] * 3)]
    char_model_probs = _smooth_counts(
        counts, _smooth_counts(counts.sum(axis=0), class_model_probs)
    )
    return (
        _CHAR_CLASS_WEIGHT * class_model_probs
        + (1 - _CHAR_CLASS_WEIGHT) * char_model_probs
    )


def _smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts + _PRIOR_COUNT * prior) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
    )
