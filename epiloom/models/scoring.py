"""Model evaluation metrics, returned as single-row DataFrames."""

from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from epiloom.workspace import run_concurrently


def compute_mae(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``predicted`` and ``baseline`` over rows with a non-null ``actual``."""
    return predictions.agg(
        count("actual").alias("n_rows"),
        avg(F.abs(col("predicted") - col("actual"))).alias("model_error"),
        avg(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )


def compute_roc_auc(
    predictions: DataFrame, label_col: str, *score_cols: str
) -> DataFrame:
    """Compute the exact area under the ROC curve for each score column against the boolean ``label_col``."""

    def evaluate_auc(score_col: str) -> float:
        score_and_labels = predictions.select(
            col(score_col).cast("double"), col(label_col).cast("double")
        ).toDF("score", "label")
        return BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(score_and_labels)

    spark = predictions.sparkSession
    auc_values = run_concurrently(
        spark, *(partial(evaluate_auc, score_col) for score_col in score_cols)
    )
    columns = [
        lit(value).alias(f"{score_col}_auc")
        for score_col, value in zip(score_cols, auc_values)
    ]
    return spark.range(1, numPartitions=1).select(*columns)
