"""A text quality classifier using boosted trees on document-level features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from epiloom.llm.arrays import SLICE_BYTES, bounded_ranges, text_sizes
from epiloom.llm.boosting import BoostedTrees, fit_trees
from epiloom.llm.text_statistics import FEATURE_NAMES, text_statistics


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, **boosting_params
) -> BoostedTrees:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document ``text``, joined on ``doc_id``.

    Samples at most ``max_examples`` labelled documents by id hash, which bounds both the label broadcast
    and the features collected to the driver. Other label values and null ids are ignored, and multiple
    labels for the same id are averaged. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        values = _extract_features(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(FEATURE_NAMES), np.int32), values
        )

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized_docs = labelled_docs.select(
        "doc_id", "quality", featurize("text").alias("row")
    )
    examples = (
        featurized_docs.groupBy("doc_id", "quality")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_trees(features, examples["quality"].to_numpy(), **boosting_params)


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Scoring is deterministic and treats null as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_features(texts)))

    return score(text)


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(model) >= threshold)


def _extract_features(texts: pa.Array) -> np.ndarray:
    features = np.empty((len(texts), len(FEATURE_NAMES)), np.float32)
    for batch_slice in bounded_ranges(text_sizes(texts), SLICE_BYTES):
        features[batch_slice] = text_statistics(texts[batch_slice])
    return features
