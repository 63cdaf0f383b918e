"""Jobs that fit models to the province panel and trip data."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.models import (
    curves,
    imputation,
    nowcast,
    outlook,
    regression,
    scoring,
    similarity,
)
from epiloom.models.reproduction import estimate_reproduction_numbers, serial_interval
from epiloom.operators.panel import build_calendar_panel
from epiloom.operators.travel import build_geocoded_flows
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources.sinks import write_report, write_table


def forecast_incidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a week-ahead forecast model for 7-day incidence, and report MAE on the last four weeks."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/incidence_forecast"
    forecasts = outlook.forecast_incidence(
        _build_feature_panel(spark, data_dir), f"{job_dir}/model"
    )
    write_report(scoring.compute_mae(forecasts), f"{job_dir}/report")
    return forecasts


def predict_alert_onset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier for reaching the highest risk level within two weeks, and report ROC AUC."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/alert_onset"
    predictions = outlook.predict_alert_onset(
        _build_feature_panel(spark, data_dir), f"{job_dir}/model"
    )
    write_report(
        scoring.compute_roc_auc(predictions, "reached", "probability", "incidence_14"),
        f"{job_dir}/report",
    )
    return predictions


def risk_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of local incidence, import risk and population size on next week's cases."""
    inputs = Inputs.read(spark, data_dir)
    return regression.estimate_risk_factors(
        inputs.table("province_flux"), inputs.panel, inputs.areas
    )


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number (Rt) by province and day, with a 95% interval."""
    inputs = Inputs.read(spark, data_dir)
    return estimate_reproduction_numbers(
        build_calendar_panel(inputs.daily, inputs.areas), serial_interval()
    )


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weekly gravity models of travel on origin population, destination population and distance."""
    inputs = Inputs.read(spark, data_dir)
    return regression.fit_gravity_models(
        build_geocoded_flows(inputs.weekly_trips, inputs.located), inputs.areas
    )


def similar_incidence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's five nearest neighbours by incidence curve similarity."""
    inputs = Inputs.read(spark, data_dir)
    return similarity.find_nearest_curves(
        curves.build_weekly_curves(inputs.daily, inputs.areas)
    )


def cluster_incidence_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster provinces by epidemic curve shape, and write each cluster's mean curve and size."""
    inputs = Inputs.read(spark, data_dir)
    assignments, clusters = curves.cluster_shapes(
        curves.build_weekly_curves(inputs.daily, inputs.areas)
    )
    write_table(clusters, f"{resolve_output_dir(spark, out_dir)}/curve_clusters")
    return assignments


def impute_missing_flux(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing daily flows on regular travel links, and report MAE on held-out days."""
    inputs = Inputs.read(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/imputed_flux"
    imputed = write_table(
        imputation.impute_flux(inputs.weekly_trips), f"{job_dir}/trips"
    )
    write_report(scoring.compute_mae(imputed), f"{job_dir}/report")
    return imputed


def nowcast_recent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the final values of each province's most recent case counts, with 90% intervals."""
    inputs = Inputs.read(spark, data_dir)
    return nowcast.nowcast_cases(inputs.cases, inputs.revisions, inputs.codes)


def _build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.read(spark, data_dir)
    return outlook.with_features(inputs.stored_panel, inputs.weekly_trips, inputs.areas)
