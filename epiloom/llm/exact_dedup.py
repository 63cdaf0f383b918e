"""Exact deduplication of documents by text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    spark_partition_id,
    xxhash64,
)

from epiloom.functions.frames import skew_join
from epiloom.llm.frames import fetch_texts, store
from epiloom.llm.tables import coalesce_to_empty


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, n_salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    ``keep_id`` is the largest id in the group. Texts with a unique digest skip further comparison. The rest
    are aggregated within each partition, then by digest and salt, then by digest, always also grouping by
    text. Salting spreads a heavily duplicated text across tasks to limit skew, and a weak ``digest`` is
    slower but never merges different texts.

    Null text is treated as empty. Duplicate rows all count towards ``group_size`` and are kept or dropped together.
    Non-null ids take precedence over null ids. Empty input returns no rows.
    """
    texts = docs.select("doc_id", coalesce_to_empty("text").alias("text")).withColumn(
        "digest", digest(col("text"))
    )
    digests = store(texts.drop("text"))
    duplicate_digests = digests.groupBy("digest").count().filter(col("count") > 1)
    # Use a hash of the id as the join key, since null ids would not match.
    id_hash = xxhash64("doc_id").alias("id_hash")
    candidate_ids = (
        skew_join(digests, duplicate_digests, "digest", "semi")
        .select(id_hash)
        .distinct()
    )
    candidates = fetch_texts(texts.select("*", id_hash), candidate_ids, "id_hash")

    groups = store(_aggregate_by_text(candidates, n_salts).drop("text"))
    collisions = groups.groupBy("digest").count().filter(col("count") > 1)
    if collisions.isEmpty():
        members = skew_join(digests, groups, "digest", "left")
    else:
        non_colliding = skew_join(
            skew_join(digests, collisions, "digest", "anti"), groups, "digest", "left"
        )
        colliding = store(skew_join(candidates, collisions, "digest", "semi"))
        matched_by_text = skew_join(
            colliding, _aggregate_by_text(colliding, n_salts), ["digest", "text"]
        )
        members = non_colliding.unionByName(
            matched_by_text.select(non_colliding.columns)
        )

    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def _aggregate_by_text(texts: DataFrame, n_salts: int) -> DataFrame:
    """Return one row per distinct text. Each partition has one salt, so partial aggregation deduplicates locally."""
    salted = texts.withColumn("salt", spark_partition_id() % n_salts)
    partial_aggregates = salted.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return partial_aggregates.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
