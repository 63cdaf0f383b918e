"""Queries that run each operator on a full table in a data directory, with equivalent DuckDB SQL where possible."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    regexp_extract,
    substring_index,
    when,
)

from epiloom.llm import mixing, quality, warc
from epiloom.llm.exact_dedup import find_exact_duplicates
from epiloom.llm.html_extraction import extract_main_text
from epiloom.llm.line_dedup import dedup_lines
from epiloom.llm.markov import fit_randomness_model
from epiloom.llm.near_dedup import find_near_duplicates
from epiloom.llm.neighbours import nearest_neighbours
from epiloom.llm.packing import pack
from epiloom.llm.tables import read_table
from epiloom.llm.tokens import tokenize_and_split, tokenizer_path
from epiloom.workspace import new_scratch_path

# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, then read them back and return per-record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        warc_dir,
        f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )
    fields = col("fields")
    content_length = regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    payload_bytes = when(col("record_type") == "revisit", content_length).otherwise(
        length("payload")
    )
    return warc.read_warc(spark, warc_dir).select(
        warc.extract_page_id(col("record_id")).alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id(fields["warc-refers-to"]).alias("refers_to"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a CRC32 checksum."""
    pieces = tokenize_and_split(docs, tokenizer_path())
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the one-third holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scores = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality.quality_score(model).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and return each text with its line counts."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a source mix the same size as the corpus."""
    return count_sampled_words(read_table(spark, data_dir, "documents"))


def count_sampled_words(docs: DataFrame) -> DataFrame:
    """Mix ``docs`` by ``SOURCE_WEIGHTS``, treating words as tokens, and count the sampled words per document."""
    doc_sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.count_sampled_tokens(mixing.mix_sources(doc_sizes, SOURCE_WEIGHTS))
