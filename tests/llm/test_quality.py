"""Test text statistics, boosted trees, and quality classifier performance on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from epiloom.llm import queries
from epiloom.llm.boosting import fit_trees
from epiloom.llm.quality import fit_quality_model, filter_by_quality, quality_score
from epiloom.llm.tables import SCHEMAS, read_table
from epiloom.llm.text_statistics import FEATURE_NAMES, text_statistics
from tests.llm.samples import random_text, with_conflicting_columns


def test_text_statistics_match_expected_values():
    features = text_statistics(pa.array([None, "Go go, é 12\ngo go,", ""]))
    actual = dict(zip(FEATURE_NAMES, features[1], strict=True))
    expected = {
        "log_chars": np.log(19),
        "upper_share": 1 / 18,
        "digit_share": 2 / 18,
        "other_share": 1 / 18,
        "mean_word_bytes": 14 / 6,
        "distinct_word_share": 4 / 6,
        "top_word_share": 2 / 6,
        "distinct_pair_share": 4 / 5,
        "distinct_run_share": 1,
        "words_per_line": 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[0].any() and not features[2].any()


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(1).normal(size=(6000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(float)
    model = fit_trees(features[:4000], labels[:4000])
    scores = model.probabilities(features[4000:])
    assert np.mean((scores >= 0.5) == labels[4000:]) > 0.97

    def predict_row(row: np.ndarray) -> float:
        margin = model.base
        for feature, threshold, value in zip(
            model.feature, model.threshold, model.value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    assert scores[:50] == pytest.approx(
        [predict_row(row) for row in features[4000:4050]]
    )


def test_held_out_labels_are_predicted_without_leakage(spark, test_data, tmp_path):
    input_dir = str(test_data / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.quality_scores(spark, input_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.99

    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_edge_case_rows_are_scored(docs_of, frame):
    rows = [
        (n, random_text(n, 60) if n % 2 else "BUY!! " * (20 + n)) for n in range(60)
    ]
    edge_case_rows = [
        (60, None),
        (61, ""),
        (None, random_text(62, 60)),
        (63, "BUY!! " * 200_000),
        rows[1],
    ]
    labels_df = frame(
        SCHEMAS["labels"],
        *((n, n % 2, None) for n in range(60)),
        (1, 1, 0),
        (None, 1, 0),
        (60, None, 0),
    )
    docs_df = with_conflicting_columns(docs_of(*rows, *edge_case_rows))
    model = fit_quality_model(docs_df, labels_df, max_examples=50)
    scores = dict(docs_df.select("doc_id", quality_score(model)).collect())
    assert scores[60] == scores[61] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] > 0.5 > scores[63]
    filtered_df = filter_by_quality(docs_df.filter("doc_id < 60"), model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, *range(1, 60, 2)]


def test_empty_training_data_yields_neutral_model(docs_of, frame):
    model = fit_quality_model(docs_of(), frame(SCHEMAS["labels"]))
    assert docs_of((1, "text")).select(quality_score(model)).first()[0] == 0.5
    assert filter_by_quality(docs_of(), model).count() == 0
