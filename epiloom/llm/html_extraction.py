"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

Follows Arasu and Garcia-Molina (2003): tokens that occur equally often on every page come from the
same part of a template, and the content between them is data.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract, shiftright, when, xxhash64

from epiloom.functions.frames import skew_join
from epiloom.llm.arrays import slice_batches
from epiloom.llm.frames import store
from epiloom.llm.html_tokens import ROOT, tokenize_page
from epiloom.llm.page_template import (
    TokenStats,
    Template,
    extract_article_blocks,
    infer_template,
    compute_page_token_stats,
)
from epiloom.sources.sizing import can_broadcast

_MEMBER_SCHEMA = ", ".join(
    f"{name} {'string' if name == 'tag' else 'bigint'}"
    for name in ("host", *TokenStats._fields)
)
_PAGE_WEIGHT_BITS = 26


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_support: float = 0.1
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks joined by blank lines) for each page.

    The article is the content of the host template's slots within the element that holds most of the
    variable text. Slots whose tag or attributes mark them as boilerplate (menus, ads, comments, etc.) are
    excluded. If a host has fewer than ``min_pages`` pages, or a page does not match the template, the page
    is processed without a template.

    Null or empty HTML yields empty text. A page whose URL is null or has no host has no template.
    The output has one row per input row, so duplicates are preserved and empty input yields no rows.
    """
    templates = store(infer_host_templates(pages, min_pages, min_support))
    lookup = templates.hint("broadcast" if can_broadcast(templates) else "shuffle_hash")
    joined = skew_join(
        pages.select("page_id", "url", "html", _host_hash()), lookup, "host", "left"
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parse_template = lru_cache(1024)(
            lambda serialized: serialized and Template(*json.loads(serialized))
        )
        for batch in slice_batches(batches, "html"):
            pairs = zip(batch["html"].to_pylist(), batch["template"].to_pylist())
            texts = [
                "\n\n".join(
                    extract_article_blocks(
                        tokenize_page(html), parse_template(serialized)
                    )
                )
                for html, serialized in pairs
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return joined.drop("host").mapInArrow(
        extract_partition,
        joined.select("page_id", "url", col("html").alias("text")).schema,
    )


def infer_host_templates(
    pages: DataFrame, min_pages: int = 3, min_support: float = 0.1
) -> DataFrame:
    """Return a JSON-serialized ``template`` for each ``host`` that has equivalence classes."""

    def infer_for_host(classes: pa.Table) -> pa.Table:
        token_stats = map(
            TokenStats, *(classes[name].to_pylist() for name in TokenStats._fields)
        )
        return pa.table(
            {
                "host": classes["host"][:1],
                "template": [json.dumps(infer_template(token_stats))],
            }
        )

    classes = find_equivalence_classes(pages, min_pages, min_support)
    return classes.groupBy("host").applyInArrow(
        infer_for_host, "host bigint, template string"
    )


def find_equivalence_classes(
    pages: DataFrame, min_pages: int = 3, min_support: float = 0.1
) -> DataFrame:
    """Return the tokens found on at least a ``min_support`` fraction of their host's pages.

    Tokens in the same equivalence class share a ``vector``. A full occurrence vector has one entry per
    page of the host, so it is never materialized. It is represented by its dot product with random page
    weights, which can be summed in any order, divided by the occurrence count. A token that occurs k times
    wherever another occurs once therefore falls in the same class, as its k positions would. The support
    threshold bounds a host's row count by a multiple of its average page size, regardless of page count.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            stats_by_page = [
                compute_page_token_stats(tokenize_page(html))
                for html in batch["html"].to_pylist()
            ]
            page_indices = np.repeat(
                np.arange(len(stats_by_page)), list(map(len, stats_by_page))
            )
            columns = dict(
                zip(
                    TokenStats._fields,
                    zip(
                        *(stats for page_stats in stats_by_page for stats in page_stats)
                    ),
                )
            )
            columns["vector"] = (
                np.array(columns["occurrences"])
                * batch["weight"].to_numpy()[page_indices]
            )
            yield pa.record_batch({"host": batch["host"].take(page_indices), **columns})

    weight = shiftright(xxhash64("page_id", "url"), 64 - _PAGE_WEIGHT_BITS).alias(
        "weight"
    )
    occurrences = (
        pages.select(_host_hash(), weight, "html")
        .dropna()
        .mapInArrow(count_tokens, _MEMBER_SCHEMA)
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("vector", "pages", "occurrences", "position", "chars")
    ]
    tokens = occurrences.groupBy("host", "key", "parent", "tag", "label", "role").agg(
        *sums
    )
    repeated_tokens = store(tokens.filter(col("pages") >= min_pages))
    host_page_counts = repeated_tokens.filter(col("key") == ROOT).select(
        "host", col("pages").alias("host_pages")
    )
    frequent_tokens = skew_join(repeated_tokens, host_page_counts, "host").filter(
        col("pages") >= min_support * col("host_pages")
    )
    vector_hash = xxhash64("pages", col("vector") / col("occurrences"))
    return frequent_tokens.withColumn("vector", vector_hash).drop("host_pages")


def _host_hash() -> Column:
    hostname = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return when(hostname != "", xxhash64(hostname)).alias("host")
