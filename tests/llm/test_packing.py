"""Test tokenization against the reference tokenizer and sequence packing against best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiloom.llm import queries
from epiloom.llm.packing import assemble_sequences, pack
from epiloom.llm.packing_plan import build_linear_groups, plan_layouts
from epiloom.llm.tokens import CachingEncoder, tokenize_and_split, tokenizer_path
from tests.llm.samples import random_text, with_conflicting_columns

FRAGMENTS = [
    "a",
    "The",
    "é",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    ".",
    ",",
    "'s",
    "'",
    "12",
    "漢",
    "😀",
    "́",
    "<|endoftext|>",
]


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return CachingEncoder(
        Path(tokenizer_path(request.param)).read_text()
    ), make_reference_encoder(request.param)


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(histogram, capacity: int, n_groups: int = 256) -> int:
    """Assert that the packing plan contains exactly the given pieces and return its sequence count."""
    layouts = plan_layouts(histogram, capacity, n_groups)
    packed_counts = Counter()
    for layout in layouts:
        assert layout.count > 0 and 0 <= layout.free == capacity - sum(
            size * copies for size, copies in layout.runs
        )
        for length, copies in layout.runs:
            packed_counts[length] += copies * layout.count
    assert packed_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


def assert_gapless(rows, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


def test_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({9: 1, 8: 2, 6: 1, 5: 5}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        6: [(6, 1), (5, 2)],
        5: [(5, 3)],
    }


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 30) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_contains_each_piece_exactly_once(histogram, n_groups):
    assert validate_and_count_sequences(histogram, 100, n_groups) * 100 >= sum(
        size * count for size, count in histogram.items()
    )


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {513: 600, 258: 600, 257: 600, 254: 1200}
    assert best_fit_decreasing(Counter(histogram).elements(), 1024) == 1100
    assert validate_and_count_sequences(histogram, 1024, n_groups=5) == 900
    assert validate_and_count_sequences(histogram, 1024) <= 910


def test_plan_is_near_optimal_for_lognormal_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 0.9)) % 1024 + 1 for _ in range(100_000)]
    assert (
        validate_and_count_sequences(Counter(lengths), 1024)
        <= 1.003 * sum(lengths) / 1024
    )


def test_edge_case_documents_round_trip_through_packing(docs_of):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(3, 4000)),
        (4, "tie one"),
        (5, "tie two"),
        (5, "tie two"),
        (None, "no id"),
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(docs_of(*rows)), tokenizer_path(), capacity=64
    )
    packed_df = pack(with_conflicting_columns(pieces_df), capacity=64)
    packed_rows = packed_df.collect()
    reference_encode = make_reference_encoder("byte_bpe_50k.json")
    assert_gapless(packed_rows, 64)
    assert {row.rank for row in packed_rows} == {"mine"}
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    recovered = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.piece):
        recovered[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*reference_encode(text), 2]
    assert recovered == expected


def test_packing_handles_empty_input_and_rejects_oversized_pieces(docs_of, frame):
    assert queries.build_packing_manifest(docs_of()).count() == 0
    schema = "doc_id bigint, piece int, length bigint"
    assert pack(frame(schema, (1, 0, None), (2, 0, 0), (3, 0, 5))).count() == 1
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack(frame(schema, (1, 0, 2000)))


def test_job_splits_and_packs_all_documents(spark, corpus_dir, documents):
    reference_encode = make_reference_encoder("byte_bpe_50k.json")
    expected = []
    for row in documents.collect():
        ids = np.array([*reference_encode(row.text), 2], "<u4")
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (row.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = queries.packed_documents(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert_gapless(packed_rows, 1024)
    assert len({row.sequence_id for row in packed_rows}) <= 1.003 * best_fit_decreasing(
        [row[3] for row in expected], 1024
    )


def test_simple_words_bypass_pre_tokenizer_even_at_line_start():
    encoder = CachingEncoder(Path(tokenizer_path()).read_text())
    text = "Première ligne.\nSegunda línea\n\nthird x2"
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert encoder.encode(pa.array([text]))[0].tolist() == make_reference_encoder(
        "byte_bpe_50k.json"
    )(text)
    assert {
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    } == {".", "\n", " línea\n", " x2"}


def test_latin_character_encoding_matches_reference_tokenizer(encoders):
    encoder, reference_encode = encoders
    text = "".join(
        f" a{chr(code_point)}b\n{chr(code_point)} \n{chr(code_point)}s\n"
        for code_point in range(0x250)
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)
