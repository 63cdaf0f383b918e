"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiloom.llm.arrays import (
    GOLDEN_GAMMA,
    TextParts,
    flatten_to_bytes,
    hash_parts,
    mix_hash64,
    tokenize_words,
)

# The ASCII characters counted by each character-ratio feature.
_CHARACTER_CLASSES = {
    "lower_share": string.ascii_lowercase,
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": " \t\r",
    "newline_share": "\n",
    "stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
    "bracket_share": "\"'()[]{}<>",
    "symbol_share": "#$%&*+-/=@\\^_`|~",
}
FEATURE_NAMES = (
    "log_chars",
    *_CHARACTER_CLASSES,
    "other_share",
    "log_words",
    "mean_word_bytes",
    "word_bytes_spread",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_run_share",
    "log_lines",
    "words_per_line",
    "short_line_share",
    "distinct_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Null or empty texts yield all zeros."""
    n_texts = len(texts)
    words = tokenize_words(texts)
    lines = hash_parts(pc.split_pattern(texts, "\n"))
    n_words, n_lines = (
        np.bincount(parts.owners, minlength=n_texts) for parts in (words, lines)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(words.owners, values, n_texts), n_words)

    mean_length = average_over_words(words.lengths)
    bigrams = _combine_with_offset(words, 1)
    features = [
        *_character_statistics(texts),
        np.log1p(n_words),
        mean_length,
        np.sqrt(np.maximum(average_over_words(words.lengths**2) - mean_length**2, 0)),
        average_over_words(words.lengths <= 3),
        average_over_words(words.lengths >= 20),
        *_diversity_statistics(words, n_texts),
        *_diversity_statistics(bigrams, n_texts)[:2],
        _diversity_statistics(_combine_with_offset(bigrams, 2), n_texts)[0],
        np.log1p(n_lines),
        _safe_ratio(n_words, n_lines),
        _safe_ratio(np.bincount(lines.owners, lines.lengths < 30, n_texts), n_lines),
        _diversity_statistics(lines, n_texts)[0],
    ]
    return np.column_stack(features).astype(np.float32)


def _character_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    n_chars = byte_counts[:, :0x80].sum(axis=1) + byte_counts[:, 0xC0:].sum(axis=1)
    class_counts = [
        byte_counts[:, list(characters.encode())].sum(axis=1)
        for characters in _CHARACTER_CLASSES.values()
    ]
    return [
        np.log1p(n_chars),
        *(
            _safe_ratio(count, n_chars)
            for count in (*class_counts, n_chars - sum(class_counts))
        ),
    ]


def _combine_with_offset(parts: TextParts, offset: int) -> TextParts:
    """Combine each part's hash with that of the part ``offset`` positions later in the same text."""
    left_idx = np.flatnonzero(parts.owners[:-offset] == parts.owners[offset:])
    hashes = mix_hash64(
        parts.hashes[left_idx] * GOLDEN_GAMMA + parts.hashes[left_idx + offset]
    )
    return TextParts(parts.owners[left_idx], hashes, parts.lengths[left_idx])


def _diversity_statistics(
    parts: TextParts, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct-to-total ratio, highest relative frequency, and entropy of each text's parts."""
    index_bits = max(n_texts.bit_length(), 16)
    keys = (
        parts.owners.astype(np.uint64) << 64 - index_bits | parts.hashes >> index_bits
    )
    distinct_keys, counts = np.unique(keys, return_counts=True)
    text_idx = (distinct_keys >> 64 - index_bits).astype(np.int64)
    totals = np.bincount(parts.owners, minlength=n_texts)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_idx, counts)
    frequencies = counts / totals[text_idx]
    entropy = np.bincount(text_idx, -frequencies * np.log(frequencies), n_texts)
    return (
        _safe_ratio(np.bincount(text_idx, minlength=n_texts), totals),
        _safe_ratio(max_counts, totals),
        entropy,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
