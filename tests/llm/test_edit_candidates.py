"""Tests for edit-similarity candidate pair generation. All texts and edits are synthetic."""

import random
from string import ascii_lowercase

import pytest

from epiloom.llm.edit_candidates import (
    _extract_blocks,
    _extract_probe_substrings,
    _Tile,
    _batch_tiles,
    candidate_pairs,
)
from tests.executed_plans import capture_final_plans


def collect_candidate_pairs(
    frame, texts: list[str], min_similarity: float = 0.9
) -> set[tuple[int, int]]:
    df = frame(
        "node bigint, group bigint, text string, length int",
        *((node, node, text, len(text)) for node, text in enumerate(texts)),
    )
    return {
        tuple(sorted(row[:2])) for row in candidate_pairs(df, min_similarity).collect()
    }


def apply_edits(
    text: str, positions: list[int], edit_templates: list[str], rng: random.Random
) -> str:
    edits = {position: rng.choice(edit_templates) for position in positions}
    return "".join(
        edits.get(position, "{}").format(char) for position, char in enumerate(text)
    )


def test_texts_sharing_only_scattered_blocks_are_not_candidates(frame):
    rng = random.Random(0)
    left, right = ("".join(rng.choices(ascii_lowercase, k=400)) for _ in range(2))
    interleaved = "".join(
        (left, right)[position // 8 % 2][position] for position in range(400)
    )
    assert collect_candidate_pairs(frame, [left, interleaved]) == set()


def test_texts_sharing_only_a_few_common_phrases_are_not_candidates(frame):
    rng = random.Random(1)
    phrases = ["".join(rng.choices(ascii_lowercase, k=16)) for _ in range(5)]
    texts = [
        "".join(
            phrase + "".join(rng.choices(ascii_lowercase, k=24)) for phrase in phrases
        )
        for _ in range(40)
    ]
    assert collect_candidate_pairs(frame, texts) == set()


def test_block_counts_are_collected_in_few_rows(spark, frame, monkeypatch):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_collect = dataframe_cls.collect

    def counting_collect(df) -> list:
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", counting_collect)
    collect_candidate_pairs(
        frame, ["".join(random.Random(0).choices(ascii_lowercase, k=8000))]
    )
    assert max(row_counts) < 127


def test_tile_batches_hold_fewer_characters_for_short_texts():
    tiles = [
        _Tile(length, length, 8, 4_000_000, shard, 50)
        for length in (50, 2000)
        for shard in range(50)
    ]
    batches = list(_batch_tiles(tiles))
    assert [tile for batch in batches for tile in batch] == tiles
    assert 4 * len(batches[0]) < len(batches[-1])


@pytest.mark.parametrize("percent", [10, 30])
def test_finds_all_pairs_at_similarity_threshold(frame, percent):
    rng, texts = random.Random(percent), []
    for length in [*range(10, 400), 1000, 7000, 7001, 7002]:
        text = "".join(rng.choices(ascii_lowercase + " ñ\N{GRINNING FACE}", k=length))
        text = (text[:7] * length)[:length] if length % 20 == 1 else text
        n_edits = length * percent // 100
        positions = rng.choice(
            [
                rng.sample(range(length), n_edits),
                range(rng.randrange(2), length, 80 // percent)[:n_edits],
                range(length - 1, -1, -(80 // percent))[:n_edits],
                range(n_edits),
                range(length - n_edits, length),
            ]
        )
        texts += [
            text,
            apply_edits(
                text,
                positions,
                rng.choice([[""], ["#"], ["#{}"], ["", "#", "#{}"]]),
                rng,
            ),
        ]
    expected_pairs = {(node, node + 1) for node in range(0, len(texts), 2)}
    assert (
        expected_pairs - collect_candidate_pairs(frame, texts, 1 - percent / 100)
        == set()
    )


def test_block_counts_are_not_inlined_in_query_plans(spark, frame):
    df = frame(
        "node bigint, group bigint, text string, length int",
        (1, 1, ascii_lowercase, 26),
    )
    assert (
        max(map(len, capture_final_plans(spark, lambda: candidate_pairs(df, 0.9))))
        < 100_000
    )


def test_probe_rows_contain_only_nearby_text(frame):
    chunk = "".join(random.Random(0).choices(ascii_lowercase + "ñ", k=3000))
    chunks_df = frame(
        "zone int, length int, size int, first int, last int, piece string",
        (0, 9000, 8, 50, 3042, chunk),
    )
    probes = sorted(
        _extract_probe_substrings(chunks_df).select("place", "at", "piece").collect()
    )
    assert [(row.place, row.piece[row.at : row.at + 64]) for row in probes] == [
        (2 * (50 + offset) - 9000, chunk[offset : offset + 64])
        for offset in range(2993)
    ]
    assert max(len(row.piece) for row in probes) < 200


def test_repeated_blocks_are_deduplicated_within_chunk(frame):
    int_fields = ", ".join(
        f"{name} int"
        for name in "node group task zone length size first allowed final_start".split()
    )
    texts = ["echo " * 160, "".join(random.Random(0).choices(ascii_lowercase, k=800))]
    chunks_df = frame(
        f"{int_fields}, piece string, starts array<int>",
        *(
            (node, node, 0, 0, 4000, 8, 0, 400, 3976, text, list(range(0, 640, 8)))
            for node, text in enumerate(texts)
        ),
    )
    assert dict(_extract_blocks(chunks_df).groupBy("node").count().collect()) == {
        0: 5,
        1: 80,
    }


def test_finds_all_repetitive_pairs_at_similarity_threshold(frame):
    rng, texts = random.Random(3), []
    for period in range(3, 60, 2):
        prefix, phrase = (
            "".join(rng.choices(ascii_lowercase, k=n))
            for n in (rng.randrange(300), period)
        )
        text = (prefix + phrase * 1000)[: rng.randrange(900, 3000)]
        positions = rng.choice(
            [rng.sample(range(len(text)), len(text)), range(0, len(text), 8)]
        )[: len(text) // 10]
        texts += [text, apply_edits(text, positions, ["", "#", "#{}"], rng)]
    assert {
        (node, node + 1) for node in range(0, len(texts), 2)
    } <= collect_candidate_pairs(frame, texts)
