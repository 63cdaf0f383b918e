"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from epiloom.llm.arrays import (
    split_bytes,
    flatten_to_bytes,
    slice_batches,
    counts_to_offsets,
    positions_in_runs,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 512
# Lookup table of UTF-8 leading bytes that can start a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The byte-level pre-tokenizer never splits a word made only of Latin letters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")


def tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only the first piece may be shorter. ``start`` is the
    piece's token offset in the document, and ``ids`` holds its token ids as little-endian 32-bit integers.
    A null or empty text yields one piece containing only ``eos_id``. Special-token strings are encoded as
    ordinary text. Each row is processed independently, even if its ``doc_id`` is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                capacity,
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    A byte-level tokenizer never merges across the space or newline before a word, or between a letter and a following
    period or comma, so a text's ids are the concatenation of its words' ids. Other tokenizers encode whole texts.
    Words of only Latin letters bypass the pre-tokenizer, because pre-tokenizing a word costs more than encoding it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and self._tokenizer.normalizer is None
        )
        self._by_word = (
            is_byte_level
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._has_added_words = any(
            not token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._alphabet = _byte_alphabet()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids_per_text), TOKEN_ID_DTYPE
            ), counts_to_offsets(list(map(len, ids_per_text)))
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            self._learn([words[i] for i in batch_indices])
            for i in batch_indices:
                ids[i] = self._known[words[i]]
        return pa.array(ids, pa.large_binary())

    def _learn(self, words: list[bytes]) -> None:
        plain_words, other_words = [], []
        for word in words:
            (
                plain_words
                if not self._has_added_words and _PLAIN_WORD.fullmatch(word.decode())
                else other_words
            ).append(word)
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = [
            charmap_decode(word, "strict", self._alphabet)[0] for word in plain_words
        ]
        self._remember(
            plain_words,
            [token.id for word in byte_level_words for token in tokenize(word)],
        )
        decoded = [word.decode() for word in other_words]
        self._remember(
            other_words,
            self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            ).ids,
        )

    def _remember(self, words: list[bytes], flat_ids: list[int]) -> None:
        ids = np.array(flat_ids, TOKEN_ID_DTYPE)
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            counts_to_offsets(list(map(len, words))),
        )
        self._known.update(
            zip(words, split_bytes(ids, offsets).to_numpy(zero_copy_only=False))
        )


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: printable bytes map to themselves, the rest to code points from 256 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = count(256)
    return "".join(
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    newlines_before_text = newlines[~_MAY_BE_SPACE[data[newlines + 1]]]
    is_boundary[newlines_before_text] = is_boundary[newlines_before_text + 1] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _IS_ASCII_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = positions_in_runs(n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": split_bytes(ids, counts_to_offsets(end - start)).cast(pa.binary()),
        }
    )
