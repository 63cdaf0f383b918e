"""Build weekly epidemic curves as vectors and cluster them by shape."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    row_number,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from epiloom.functions.dates import week_end
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.functions.numbers import rate_per_100k
from epiloom.workspace import materialize, run_concurrently

# K-means has converged when no centroid moves further than this; shapes are unit vectors.
_CENTROID_TOLERANCE = 1e-4


def build_weekly_curves(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Build each province's ``curve`` of cases per 100,000 over all weeks in the data, filling missing weeks with 0."""
    weekly = (
        daily.groupBy("province_id", week_end())
        .agg(F.sum("cases_new").alias("cases"))
        .join(areas, "province_id")
    )
    entries = collect_list(struct("week_end", rate_per_100k("cases", "population")))
    sparse_rates = materialize(
        weekly.groupBy("province_id").agg(map_from_entries(entries).alias("rates"))
    )
    weeks = (
        sparse_rates.select(explode(map_keys("rates")).alias("week"))
        .agg(collect_set("week"))
        .first()[0]
    )
    values = [
        coalesce(try_element_at("rates", lit(week)), lit(0.0)) for week in sorted(weeks)
    ]
    return sparse_rates.select(
        "province_id", array(*values).cast("array<double>").alias("curve")
    )


def cluster_shapes(
    curves: DataFrame, k: int = 6, n_starts: int = 5
) -> tuple[DataFrame, DataFrame]:
    """L2-normalise the non-zero curves and cluster them using the best of ``n_starts`` k-means runs.

    Returns each province's ``cluster_no`` and ``distance`` to its centroid, and each cluster's
    ``mean_curve`` and size. Clusters are numbered in order of their minimum province ID.
    """
    nonzero_curves = with_column_evaluated_once(
        curves, "length", _length(col("curve"))
    ).filter(col("length") > 0)
    shapes = nonzero_curves.select(
        "province_id",
        transform("curve", lambda value: value / col("length")).alias("shape"),
    )
    assignments = _assign_clusters(
        materialize(shapes).withColumn("features", array_to_vector("shape")),
        k,
        n_starts,
    )
    clusters = materialize(_summarise_clusters(assignments))
    members = assignments.join(clusters, "cluster").select(
        "province_id", "cluster_no", _distance_to_centroid().alias("distance")
    )
    return members, clusters.select("cluster_no", "n_provinces", "mean_curve")


def fill_empty_clusters(assignments: DataFrame, n_empty: int) -> DataFrame:
    """For each cluster that k-means left empty, move the shape farthest from its centroid to a new cluster."""
    for empty_index in range(n_empty):
        outlier = (
            assignments.join(_summarise_clusters(assignments), "cluster")
            .agg(max_by("shape", _distance_to_centroid()))
            .first()[0]
        )
        is_outlier = col("shape") == lit(outlier)
        assignments = assignments.withColumn(
            "cluster", when(is_outlier, -1 - empty_index).otherwise(col("cluster"))
        )
    return assignments


def _assign_clusters(shapes: DataFrame, k: int, n_starts: int) -> DataFrame:
    """Add a ``cluster`` column. If there are at most ``k`` distinct shapes, each forms its own cluster."""
    if len(shapes.select("shape").distinct().take(k + 1)) <= k:
        return shapes.withColumn("cluster", col("shape"))
    convergence_params = {"tol": _CENTROID_TOLERANCE, "maxIter": 2**31 - 1}
    estimators = [
        KMeans(k=k, seed=seed, predictionCol="cluster", **convergence_params)
        for seed in range(n_starts)
    ]
    models = run_concurrently(
        shapes.sparkSession,
        *(partial(estimator.fit, shapes) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return fill_empty_clusters(
        best_model.transform(shapes),
        k - sum(size > 0 for size in best_model.summary.clusterSizes),
    )


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    clusters = assignments.groupBy("cluster").agg(
        F.min("province_id").alias("first_province"),
        count("*").alias("n_provinces"),
        vector_to_array(Summarizer.mean(array_to_vector("shape"))).alias("mean_curve"),
    )
    # An unpartitioned window is safe because there are only k rows.
    return clusters.withColumn(
        "cluster_no", row_number().over(Window.orderBy("first_province"))
    )


def _distance_to_centroid() -> Column:
    return _length(zip_with("shape", "mean_curve", lambda value, mean: value - mean))


def _length(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, value: acc + value * value))
