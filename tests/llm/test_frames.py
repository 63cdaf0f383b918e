"""Tests for helpers shared by the corpus operators."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from epiloom.llm.arrays import slice_batches, tokenize_words
from epiloom.llm.frames import fetch_texts, store, with_shuffled_offset
from epiloom.llm.linking import cluster_similar_nodes, drop_singleton_buckets
from tests.llm.samples import find_connected_components


class CountingProximityMatcher:
    """Match nodes that differ by at most two and count the pairs compared."""

    def __init__(self):
        self.n_compared = 0

    def link_pairs(self, pairs):
        self.n_compared += pairs.count()
        return pairs.filter("abs(source - target) <= 2")

    def link_tiles(self, probes, members):
        pairs = probes.alias("a").join(members.alias("b"), "tile")
        self.n_compared += pairs.count()
        return (
            pairs.filter("abs(a.node - b.node) <= 2")
            .select("a.group", "b.group")
            .toDF("source", "target")
        )


def test_shuffled_offsets_match_window_cumulative_sum(spark):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 7, 2) AS key", "id % 5 AS size", "0 AS band"
    )
    expected = F.sum("size").over(
        Window.partitionBy("key").orderBy(xxhash64("id"))
    ) - col("size")
    result = with_shuffled_offset(
        df, ["key"], xxhash64("id"), col("size"), "offset"
    ).withColumn("plain", expected)
    assert result.filter("offset = plain AND band = 0").count() == 3000


@pytest.mark.parametrize("word_bits", [20, 1], ids=["roomy", "saturated"])
def test_fetch_texts_matches_join_regardless_of_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr("epiloom.llm.frames._FILTER_WORD_BITS", word_bits)
    texts = spark.range(5000).selectExpr("nullif(id % 2500, 0) AS key", "id AS word")
    actual = fetch_texts(
        texts, spark.range(0, 9000, 7).selectExpr("id AS key", "-id AS value"), "key"
    )
    assert sorted(actual.collect()) == [
        (key, key + offset, -key) for key in range(7, 2500, 7) for offset in (0, 2500)
    ]


def test_drops_only_singleton_buckets_even_with_salting(spark):
    members = spark.range(20_004).selectExpr(
        "CASE WHEN id < 4 THEN greatest(id, 1) ELSE 0 END AS bucket", "id AS node"
    )
    actual = drop_singleton_buckets(members).collect()
    assert sorted(Counter(row.bucket for row in actual).values()) == [2, 20_000]
    assert sorted((row.node, row.peers) for row in actual if row.peers) == [
        (0, [0, 1]),
        (1, [0, 1]),
    ]


def test_clusters_match_brute_force_within_buckets(frame):
    members = [(node % 3, node, 1) for node in range(0, 90, 2)] + [
        (7, node, 1) for node in (0, 10, 12, 14, 40, 41, 50)
    ]
    members += [(8, node, 1) for node in range(60, 80)] + [(9, 3, 1), (9, 5, 1)]
    buckets = defaultdict(list)
    for bucket, node, _ in members:
        buckets[bucket].append(node)
    edges = [
        (a, b)
        for nodes in buckets.values()
        for a, b in combinations(nodes, 2)
        if abs(a - b) <= 2
    ]
    actual = cluster_similar_nodes(
        store(frame("bucket bigint, node bigint, weight int", *members)),
        CountingProximityMatcher(),
        4,
    )
    assert dict(actual.collect()) == find_connected_components(
        {node for _, node, _ in members}, edges
    )


def test_bucket_of_duplicates_needs_one_comparison_per_member(spark):
    matcher = CountingProximityMatcher()
    members = store(
        spark.range(2000).selectExpr("0L AS bucket", "id / 1000 AS node", "1 AS weight")
    )
    assert (
        cluster_similar_nodes(members, matcher, 100).filter("group = 0").count() == 2000
    )
    assert matcher.n_compared == 1999


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\t", max_size=12), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = tokenize_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in (text or "").lower().split()
    ]
    assert words.owners.tolist() == [row for row, _ in expected]
    pairs = set(zip(words.hashes.tolist(), (word for _, word in expected)))
    assert (
        len(pairs)
        == len(set(words.hashes.tolist()))
        == len({word for _, word in expected})
    )


def test_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", *["y" * 700] * 20]})
    slices = list(slice_batches([batch, batch[:0]], "text", 2000))
    assert (
        pa.Table.from_batches(slices).equals(pa.table(batch))
        and max(map(len, slices)) <= 4
    )
