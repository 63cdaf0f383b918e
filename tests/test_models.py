"""Tests for models, using reference implementations and held-out data."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, when

from epiloom.errors import ConvergenceError
from epiloom.models import curves, imputation, nowcast, outlook, regression, similarity
from epiloom.operators.cases import parse_case_dates
from epiloom.operators.revisions import apply_pcr_revisions
from epiloom.operators.trips import weekly_trips
from epiloom.plans import modelling
from epiloom.plans.inputs import Inputs
from epiloom.plans.sql import load_statement
from tests.comparing import assert_matches_sql, connect_duckdb

CURVE_SCHEMA = "province_id bigint, curve array<double>"


@pytest.fixture(scope="module")
def learning_dir(request, test_data) -> str:
    """Return the path to a dataset with enough provinces for model evaluation."""
    return str(
        test_data / (request.config.getoption("--tables", default=None) or "sf0.01")
    )


@pytest.fixture(scope="module")
def true_curves(learning_dir) -> pd.DataFrame:
    rates = connect_duckdb(learning_dir).sql(load_statement("weekly_rates")).df()
    return rates.pivot(index="province_id", columns="week_end", values="rate").fillna(0)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def true_match_rate(result: pd.DataFrame, points: pd.DataFrame) -> float:
    assert set(result.province_id) == set(points.index)
    hits = 0
    for province, matches in result.sort_values(["distance", "match_id"]).groupby(
        "province_id"
    ):
        distances = np.sqrt(
            ((points.drop(province) - points.loc[province]) ** 2).sum(axis=1)
        )
        assert (
            matches.match_no.tolist() == list(range(1, min(5, len(distances)) + 1))
            and matches.match_id.is_unique
        )
        assert matches.distance.tolist() == pytest.approx(
            distances[matches.match_id].tolist()
        )
        hits += (matches.distance <= distances.nsmallest(5).max() + 1e-9).sum()
    return hits / len(result)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def test_forecast_has_no_future_data_leakage(spark, data_dir, tmp_path):
    inputs = Inputs.read(spark, data_dir)
    cutoff = date(2021, 1, 26) - timedelta(28)

    def run_forecast(scale: int) -> dict:
        factor = when(col("date") > cutoff, scale).otherwise(1)
        panel = inputs.stored_panel.withColumns(
            {
                name: col(name) * factor
                for name in ("cases_new", "incidence_7", "incidence_14")
            }
        )
        flux_offset = when(col("trip_date") > cutoff, scale).otherwise(0)
        trips = weekly_trips(
            inputs.table("province_flux").withColumn("flux", col("flux") + flux_offset)
        )
        features = outlook.with_features(panel, trips, inputs.areas)
        predictions = outlook.forecast_incidence(features, str(tmp_path)).where(
            col("date") == cutoff
        )
        return dict(predictions.select("province_id", "predicted").collect())

    baseline = run_forecast(1)
    assert baseline and run_forecast(50) == pytest.approx(baseline)


def test_alert_onset_returns_scores_with_insufficient_training_history(
    spark, data_dir, tmp_path
):
    inputs = Inputs.read(spark, data_dir)
    features = outlook.with_features(
        inputs.stored_panel.where("date < '2020-09-20'"),
        inputs.weekly_trips.limit(0),
        inputs.areas,
    )
    probabilities = [
        row.probability
        for row in outlook.predict_alert_onset(features, str(tmp_path)).collect()
    ]
    assert probabilities and probabilities == pytest.approx([0.5] * len(probabilities))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(3, 2.0), (5, 2.0)],
        [(0, 1.0), (0, 1.0), (4, 0.0), (6, 0.0)],
    ],
    ids=["no examples", "collinear", "separated"],
)
def test_poisson_fit_returns_none_for_degenerate_data(frame, rows):
    examples = frame("outcome bigint, x double", *rows).withColumns(
        {"exposure": lit(1.0), "one": lit(1.0)}
    )
    assert regression.fit_poisson(examples, ["one", "x"]) is None


def test_gravity_model_matches_least_squares_fit(spark, data_dir, stated):
    fits = {
        row.week_end: list(row)[1:]
        for row in modelling.gravity_model(spark, data_dir).collect()
    }
    weeks = pd.DataFrame(stated("gravity_examples")).groupby("week_end")
    assert fits.keys() == weeks.groups.keys()
    for week, examples in weeks:
        design_matrix = np.c_[
            np.ones(len(examples)), examples[["origin", "destination", "distance"]]
        ]
        coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, examples.flux)
        r_squared = 1 - residual / examples.flux.var(ddof=0) / len(examples)
        assert fits[week] == pytest.approx([len(examples), *coefficients, r_squared])


def test_least_squares_handles_degenerate_groups(frame):
    groups = {
        "few": [(i, i * i, i) for i in range(4)],
        "collinear": [(i, 0.1 * i + 3, i % 2) for i in range(9)],
        "constant": [(i, 0.7, i) for i in range(9)],
        "flat": [(i, i * i, 0.3) for i in range(9)],
    }
    df = frame(
        "g string, a double, b double, y double",
        *((name, *row) for name, rows in groups.items() for row in rows),
    )
    fits = {
        row.g: tuple(row)[2:]
        for row in regression.fit_least_squares(
            df, "g", "y", ["a", "b"], min_rows=5
        ).collect()
    }
    assert fits == dict.fromkeys(["few", "collinear", "constant"], (None,) * 4) | {
        "flat": pytest.approx((0.3, 0, 0, None))
    }


def test_curve_similarity_search_has_high_recall(spark, learning_dir, true_curves):
    assert (
        true_match_rate(
            modelling.similar_incidence_curves(spark, learning_dir).toPandas(),
            true_curves,
        )
        >= 0.9
    )


@pytest.mark.parametrize("n_points", [3, 150])
def test_full_reach_search_is_exact_with_duplicate_curves(frame, n_points):
    points = pd.DataFrame(np.random.default_rng(3).normal(size=(n_points, 4)))
    points.iloc[: n_points // 3] = 0
    df = frame(CURVE_SCHEMA, *enumerate(points.to_numpy().tolist()))
    matches = similarity.find_nearest_curves(df, reach=1, cell_rows=20, tile_rows=8)
    assert true_match_rate(matches.toPandas(), points) == 1


@pytest.mark.parametrize(("reach", "least_share"), [(0.5, 0.9), (0, 0)])
def test_outliers_get_five_neighbours_at_any_reach(frame, reach, least_share):
    """Each seed generates a well-separated cluster of curves with widely varying magnitudes."""
    rngs = [np.random.default_rng(seed) for seed in range(25)]
    clusters = [
        rng.lognormal(0, 1.5, (120, 1)) * rng.random((120, 6)) + 1e4 * rng.random(6)
        for rng in rngs
    ]
    points = pd.DataFrame(np.vstack(clusters))
    df = frame(CURVE_SCHEMA, *enumerate(points.to_numpy().tolist()))
    matches = similarity.find_nearest_curves(df, reach=reach, cell_rows=40).toPandas()
    assert matches.groupby("province_id").match_id.nunique().tolist() == [5] * len(
        points
    )
    assert true_match_rate(matches, points) >= least_share


def test_clustering_cost_is_close_to_best_k_means_run(
    spark, learning_dir, true_curves, tmp_path
):
    normalized = true_curves.div(np.linalg.norm(true_curves, axis=1), axis=0).dropna()
    result = modelling.cluster_incidence_curves(
        spark, learning_dir, str(tmp_path)
    ).toPandas()
    result = result.set_index("province_id").sort_index()
    assert result.index.equals(
        normalized.index
    ) and result.cluster_no.unique().tolist() == [1, 2, 3, 4, 5, 6]
    clusters = normalized.groupby(result.cluster_no)
    assert result.distance.tolist() == pytest.approx(
        np.linalg.norm(normalized - clusters.transform("mean"), axis=1)
    )
    assert (result.distance**2).sum() <= 1.1 * min(
        k_means_cost(normalized.to_numpy(), seed) for seed in range(10)
    )
    stored = (
        spark.read.parquet(f"{tmp_path}/curve_clusters")
        .orderBy("cluster_no")
        .toPandas()
    )
    assert stored.n_provinces.tolist() == clusters.size().tolist()
    assert np.allclose(stored.mean_curve.tolist(), clusters.mean())


def test_each_distinct_shape_gets_own_cluster_when_fewer_than_k(frame):
    df = frame(
        CURVE_SCHEMA, (9, [1.0, 0.0]), (4, [0.0, 2.0]), (7, [5.0, 0.0]), (1, [0.0, 0.0])
    )
    assert sorted(curves.cluster_shapes(df)[0].collect()) == [
        (4, 1, 0),
        (7, 2, 0),
        (9, 2, 0),
    ]


def test_farthest_shape_is_reassigned_to_empty_cluster(frame):
    rows = [
        (1, [0.0], 0),
        (2, [0.1], 0),
        (3, [0.2], 0),
        (4, [5.0], 0),
        (5, [5.0], 0),
        (6, [9.0], 1),
    ]
    filled = curves.fill_empty_clusters(
        frame("province_id bigint, shape array<double>, cluster int", *rows), 1
    )
    assert [row.cluster for row in filled.orderBy("province_id").collect()] == [
        0,
        0,
        0,
        -1,
        -1,
        1,
    ]


def test_imputation_beats_mean_baseline_without_holdout_leakage(spark, data_dir):
    result = modelling.impute_missing_flux(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted"), load_statement("unmeasured_days"), data_dir
    )
    imputed = result.orderBy("date", "origin", "destination").toPandas()
    assert imputed.predicted.between(0, 1e12).all()
    assert (imputed.predicted - imputed.actual).abs().sum() <= 0.7 * (
        imputed.baseline - imputed.actual
    ).abs().sum()

    feed = Inputs.read(spark, data_dir).table("province_flux")
    perturbed = feed.withColumn(
        "flux", col("flux") * when(dayofmonth("trip_date") % 10 == 0, 1e6).otherwise(1)
    )
    reimputed = (
        imputation.impute_flux(weekly_trips(perturbed))
        .orderBy("date", "origin", "destination")
        .toPandas()
    )
    assert np.allclose(reimputed.predicted, imputed.predicted)


@pytest.mark.parametrize("today", ["2020-11-29", "2020-12-10", "2020-12-20"])
def test_nowcast_backtest_is_no_worse_than_reported_counts(
    spark, learning_dir, today, record_property
):
    inputs = Inputs.read(spark, learning_dir)
    as_of_inputs = inputs.cases.where(f"date < '{today}'"), inputs.revisions.where(
        f"published_at < '{today}'"
    )
    final_counts = apply_pcr_revisions(inputs.cases, inputs.revisions, inputs.codes)
    predictions = nowcast.nowcast_cases(*as_of_inputs, inputs.codes)
    result = (
        predictions.join(final_counts, ["province_id", "date"], "left")
        .fillna(0)
        .toPandas()
    )
    assert (
        result.date.max() == date.fromisoformat(today) - timedelta(1)
        and result.date.nunique() == 21
    )
    assert result.nowcast.between(result.lower, result.upper).all()
    assert (result.nowcast - result.cases_new).abs().mean() <= (
        result.reported - result.cases_new
    ).abs().mean()
    assert abs((result.expected - result.cases_new).sum()) < abs(
        (result.reported - result.cases_new).sum()
    )
    covered = result.cases_new.between(result.lower, result.upper)
    changed = result.cases_new != result.reported
    record_property("coverage_of_changed_counts", covered[changed].mean())
    assert covered.mean() >= 0.9 and covered[changed].mean() >= 0.7


def test_nowcast_adjusts_for_systematic_revisions_and_keeps_counts_without_revisions(
    frame,
):
    days = [date(2020, 9, 1) + timedelta(n) for n in range(60)]
    cases = parse_case_dates(
        frame("daily_cases", *(("A", str(day), 9, 9) for day in days))
    )
    upward_revisions = [
        (
            n,
            datetime.combine(day + timedelta(3), time()),
            "A",
            str(day),
            19,
            19,
            0,
            0,
            0,
            0,
            False,
        )
        for n, day in enumerate(days[:-3])
    ]

    def run_nowcast(*revisions: tuple) -> list:
        codes = frame("code string, province_id bigint", ("A", 1))
        result = nowcast.nowcast_cases(
            cases,
            parse_case_dates(frame("case_revisions", *revisions)),
            codes,
            n_days=4,
        )
        return [row[2:] for row in result.orderBy("age_days").collect()]

    assert run_nowcast(*upward_revisions) == [
        *((age, 9, 19, 9, 19, 1, 19) for age in range(3)),
        (3, 19, 19, 19, 19, 0, 19),
    ]
    assert run_nowcast() == [(age, 9, 9, 9, 9, 0, 9) for age in range(4)]


def test_poisson_fit_raises_when_not_converged(frame):
    rows = [(0, 1, 1, 0), (3, 1, 1, 0), (0, 1, 1, 1), (40, 1, 1, 1)]
    examples = frame("outcome bigint, exposure double, one double, x double", *rows)
    assert np.exp(regression.fit_poisson(examples, ["one", "x"])) == pytest.approx(
        [1.5, 20 / 1.5]
    )
    with pytest.raises(ConvergenceError):
        regression.fit_poisson(examples, ["one", "x"], max_steps=2)
