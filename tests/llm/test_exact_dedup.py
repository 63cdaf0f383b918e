"""Tests for exact text deduplication."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length

from epiloom.llm import queries
from epiloom.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.samples import random_text, with_conflicting_columns

LONG_TEXT = random_text(1, 200_000)


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha256", "colliding"]
)
def test_edge_cases_are_grouped_by_content_regardless_of_digest(docs_of, digest):
    docs = docs_of(
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (6, "a"),
        (6, "a"),
        (None, "a"),
        (None, "alone"),
        (7, LONG_TEXT),
        (8, LONG_TEXT),
        (9, LONG_TEXT[:-1] + "!"),
    )
    actual = find_exact_duplicates(
        with_conflicting_columns(docs).repartition(3), n_salts=2, digest=digest
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 6, 4, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 6, 4, True),
            (6, 6, 4, True),
            (None, 6, 4, False),
            (None, None, 1, True),
            (7, 8, 2, False),
            (8, 8, 2, True),
            (9, 9, 1, True),
        ]
    )


def test_skewed_duplicate_group_has_single_keep_id(spark):
    docs = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups = (
        find_exact_duplicates(docs, n_salts=4)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert groups.collect() == [(29_997, 10_000, 10_000)]


def test_empty_input_returns_no_rows(docs_of):
    assert find_exact_duplicates(docs_of()).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
    actual = queries.exact_copies(spark, corpus_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
