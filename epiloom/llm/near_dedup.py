"""Cluster near-duplicate documents using ProbMinHash on weighted word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    unhex,
    when,
)

from epiloom.functions.frames import skew_join
from epiloom.llm.arrays import SLICE_BYTES, bounded_ranges, slice_batches, text_sizes
from epiloom.llm.frames import store_lookup_table, fetch_texts, store
from epiloom.llm.linking import (
    cluster_similar_nodes,
    with_endpoint_values,
    drop_singleton_buckets,
)
from epiloom.llm.probminhash import (
    Shingles,
    compute_band_keys,
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from epiloom.llm.tables import coalesce_to_empty

_LINK_SCHEMA = "source bigint, target bigint"
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_registers: int = 8,
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its near-duplicate cluster) and ``kept`` flag.

    Shingles are n-grams of ``shingle_words`` lowercased words, weighted by frequency. Exact duplicates are
    reduced to one representative. Texts whose signatures match in an LSH band are linked if their exact
    probability Jaccard similarity is at least ``threshold``, and clusters are the connected components. With
    the default bands, a pair shares a band with probability 0.997 at similarity 0.8, and 0.99996 at 0.85.

    A text shorter than one shingle only matches texts with the same words. Null, empty and blank texts form
    one cluster. Duplicate rows are kept or dropped together. Rows with a null id have no cluster and are
    kept. Texts that share an id are treated as versions of one document. Empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce_to_empty("text").alias("text")
    )
    sketches = store(_compute_sketches(texts, shingle_words, n_bands, band_registers))
    representatives = store(
        sketches.dropna().groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    node_sketches = sketches.withColumnRenamed("doc_id", "node").join(
        representatives, ["digest", "node"], "semi"
    )
    buckets = node_sketches.dropDuplicates(["digest", "node"]).select(
        explode("bands").alias("bucket"), "node"
    )
    weights = sketches.groupBy(col("doc_id").alias("node")).agg(
        F.max("weight").alias("weight")
    )
    members = store(
        drop_singleton_buckets(buckets).drop("peers").distinct().join(weights, "node")
    )

    candidates = store(
        fetch_texts(
            texts.toDF("node", "text"), members.select("node").distinct(), "node"
        )
    )
    comparer = _TextComparer(candidates, threshold, shingle_words)
    groups = representatives.join(
        cluster_similar_nodes(members, comparer, tile_bytes), "node", "left"
    )
    clusters = groups.select("digest", coalesce("group", "node").alias("class_id"))
    class_id = when(col("doc_id").isNotNull(), col("class_id"))
    return skew_join(
        sketches.select("doc_id", "digest"), clusters, "digest", "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, **options)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    return docs.join(store_lookup_table(duplicate_ids), "doc_id", "anti")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, n_bands: int, band_registers: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            keys = compute_band_keys(
                compute_signatures(
                    compute_shingles(batch["text"], shingle_words),
                    n_bands * band_registers,
                ),
                n_bands,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "weight": text_sizes(batch["text"]),
                    "bands": pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, n_bands, np.int32), keys.ravel()
                    ),
                }
            )

    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    return hashed_texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, digest binary, weight bigint, bands array<bigint>",
    )


@dataclass(frozen=True)
class _TextComparer:
    """Link candidate nodes by exact text similarity. ``texts`` has ``node`` and ``text`` columns."""

    texts: DataFrame
    threshold: float
    shingle_words: int

    def link_pairs(self, pairs: DataFrame) -> DataFrame:
        min_similarity = self.threshold - _ROUNDING_TOLERANCE
        n_words = self.shingle_words

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = text_sizes(batch["source_text"]) + text_sizes(
                    batch["target_text"]
                )
                for chunk in map(batch.__getitem__, bounded_ranges(sizes, SLICE_BYTES)):
                    endpoint_shingles = (
                        compute_shingles(chunk[name], n_words)
                        for name in ("source_text", "target_text")
                    )
                    is_similar = (
                        np.fromiter(map(probability_jaccard, *endpoint_shingles), float)
                        >= min_similarity
                    )
                    yield chunk.select(["source", "target"]).filter(is_similar)

        return with_endpoint_values(pairs, self.texts, "text").mapInArrow(
            verify_pairs, _LINK_SCHEMA
        )

    def link_tiles(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        min_similarity = self.threshold - _ROUNDING_TOLERANCE
        n_words = self.shingle_words

        def link_tile(tile: pa.Table) -> pa.Table:
            return _find_spanning_links(tile, min_similarity, n_words)

        tagged_nodes = probes.withColumn("asks", lit(True)).unionByName(
            members.withColumn("asks", lit(False))
        )
        node_roles = tagged_nodes.groupBy("tile", "node", "group").agg(
            bool_or("asks").alias("asks"), bool_or(~col("asks")).alias("answers")
        )
        return (
            node_roles.join(self.texts, "node")
            .groupBy("tile")
            .applyInArrow(link_tile, _LINK_SCHEMA)
        )


def _find_spanning_links(
    tile: pa.Table, min_similarity: float, n_words: int
) -> pa.Table:
    """Return links that merge the groups of similar texts in a tile, skipping pairs already in the same group."""
    shingles = compute_shingles(tile["text"].combine_chunks(), n_words)
    bounds = _SimilarityBounds(shingles)
    is_member = tile["answers"].to_numpy()
    group = tile["group"].to_numpy().copy()
    links = []
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        is_candidate = is_member & (group != group[probe])
        if not is_candidate.any():
            continue
        for candidate in np.flatnonzero(
            is_candidate & (bounds.upper_bounds(probe) >= min_similarity)
        ):
            if (
                group[candidate] != group[probe]
                and probability_jaccard(shingles[probe], shingles[candidate])
                >= min_similarity
            ):
                links.append((group[probe], group[candidate]))
                group[group == group[candidate]] = group[probe]
    return pa.table(
        dict(zip(("source", "target"), np.array(links, np.int64).reshape(-1, 2).T))
    )


class _SimilarityBounds:
    """Upper bounds on the similarity between texts in a tile, computed from bitsets of their shared shingles."""

    def __init__(self, texts: list[Shingles]) -> None:
        sizes = [len(text.hashes) for text in texts]
        hashes, weights = (np.concatenate(column) for column in zip(*texts))
        text_idx = np.repeat(np.arange(len(texts)), sizes)
        _, shingle_idx, doc_freq = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_idx] > 1
        # Each bit represents one shared shingle, or several if there are more shared shingles than bits.
        n_longs = max(
            1,
            min(np.count_nonzero(doc_freq > 1), 8 * len(hashes) // len(texts)) // 64
            + 1,
        )
        bit_idx = np.cumsum(doc_freq > 1)[shingle_idx[is_shared]] % (64 * n_longs)
        bitmap = np.zeros((len(texts), 64 * n_longs), bool)
        bitmap[text_idx[is_shared], bit_idx] = True
        self._bits = np.packbits(bitmap, axis=1).view(np.uint64)
        self._n_bits = bitmap.sum(axis=1)
        self._total = np.bincount(text_idx, weights)
        self._shareable = np.bincount(text_idx, weights * is_shared)

    def upper_bounds(self, text_idx: int) -> np.ndarray:
        """Return an upper bound on the similarity of text ``text_idx`` to each text in the tile.

        If two texts share fractions p and q of their weight, their similarity is at most 1 / (1/p + 1/q - 1).
        """
        n_common = np.bitwise_count(self._bits & self._bits[text_idx]).sum(
            axis=1, dtype=np.int64
        )
        p = (
            self._shareable[text_idx] - (self._n_bits[text_idx] - n_common)
        ) / self._total[text_idx]
        q = (self._shareable - (self._n_bits - n_common)) / self._total
        return p * q / np.maximum(p + q - p * q, _ROUNDING_TOLERANCE)
