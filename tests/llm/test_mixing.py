"""Tests for source mixing: token targets against a reference implementation, and schedule invariants."""

import re
from collections import Counter, defaultdict

import pytest

from epiloom.llm import queries
from epiloom.llm.mixing import mix_sources, count_sampled_tokens
from tests.llm.samples import with_conflicting_columns

SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: n % 3 + 1 for n, name in enumerate(names)}, {}
    while True:
        budget, uncapped = sum(sizes.values()) - sum(capped.values()), [
            name for name in names if name not in capped
        ]
        targets = {
            name: budget * weights[name] / sum(weights[source] for source in uncapped)
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(rows) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size and row.source_size == sizes[row.source]
        assert (
            row.target == pytest.approx(targets[row.source])
            and abs(sampled_tokens[row.source] - row.target) <= 0.5
        )


def test_job_meets_targets_and_is_deterministic(spark, corpus_dir, documents):
    rows = queries.source_mix(spark, corpus_dir).collect()
    word_counts = {
        row.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
        for row in documents.collect()
    }
    assert (
        len(rows) == len(word_counts)
        and {row.doc_id: row.size for row in rows} == word_counts
    )
    assert_meets_targets(rows)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    assert sorted(queries.source_mix(other_session, corpus_dir).collect()) == sorted(
        rows
    )


def test_handles_edge_case_rows_and_cascading_caps(frame):
    rows = [(n, "big", 500) for n in range(100)] + [
        (100, "Z", 7),
        (101, "é", 2500),
        (102, None, 6000),
        (103, "", 0),
    ]
    rows += [
        (104, "null", None),
        (None, "big", 1_000_000),
        (105, "twin", 40_000),
        (105, "twin", 40_000),
    ]
    actual = count_sampled_tokens(
        mix_sources(with_conflicting_columns(frame(SCHEMA, *rows)), (1, 2, 3))
    ).collect()
    assert len(actual) == len(rows)
    assert_meets_targets(actual)


def test_blocks_have_equal_size_and_every_schedule_prefix_follows_weights(frame):
    docs = frame(SCHEMA, *((n, "abcd"[n % 4], 20 + n % 50) for n in range(1200)))
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    blocks = defaultdict(list)
    for span in (
        mix_sources(docs, weights, block_size=64)
        .schedule.orderBy("slot", "offset")
        .collect()
    ):
        assert span.offset == sum(previous.length for previous in blocks[span.slot])
        assert 0 <= span.start < span.start + span.length <= span.size
        blocks[span.slot].append(span)
    assert sum(
        sum(span.length for span in spans) != 64 for spans in blocks.values()
    ) <= len(weights)
    block_counts = Counter()
    for n, spans in enumerate(blocks.values(), 1):
        (source,) = {span.source_key.source for span in spans}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * n) <= 4
            for name, weight in weights.items()
        )
    doc_order = [
        span.doc_id
        for spans in blocks.values()
        for span in spans
        if span.source_key.source == "c"
    ]
    assert block_counts["d"] == 0 and doc_order != sorted(doc_order)


def test_handles_empty_input_and_rejects_negative_weights(frame):
    assert count_sampled_tokens(mix_sources(frame(SCHEMA), (1, 2, 3))).count() == 0
    assert count_sampled_tokens(
        mix_sources(frame(SCHEMA, (1, "a", 0)), (1,))
    ).collect() == [(1, 0, 0, 0.0, 0, "a")]
    with pytest.raises(ValueError, match="negative"):
        mix_sources(frame(SCHEMA), {"a": -1})
