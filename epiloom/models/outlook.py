"""Models that forecast a province's incidence from its history and inbound travel.

Both models are trained on historical data and evaluated on a holdout of the most recent weeks.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    when,
)

from epiloom.functions.columns import ColumnOrName
from epiloom.functions.dates import date_range_window
from epiloom.functions.numbers import at_least_zero, rate_per_100k
from epiloom.functions.series import date_ordered_window
from epiloom.operators.panel import PANEL_KEY
from epiloom.operators.risk import estimate_imported_cases
from epiloom.operators.trends import HIGHEST_ALERT
from epiloom.operators.trips import join_on_endpoint
from epiloom.workspace import materialize

FEATURES = (
    "level",
    "growth_3",
    "growth_7",
    "growth_14",
    "spike",
    "origin_excess",
    "origin_growth",
)
# Added to incidence before the log transform so that small case counts do not look like rapid growth.
_LOG_OFFSET = 5
# Number of rows a province needs before all of its features are informative.
_WARM_UP_ROWS = 21


@dataclass(frozen=True)
class Horizon:
    """The forecast horizon and the number of most recent days held out from training."""

    ahead_days: int
    held_out_days: int


FORECAST_HORIZON = Horizon(ahead_days=7, held_out_days=28)
ALERT_ONSET_HORIZON = Horizon(ahead_days=14, held_out_days=42)


def with_features(
    panel: DataFrame, weekly_trips: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add the log-scale :data:`FEATURES` to the panel, using only data available as of each row's date.

    ``level`` is the 7-day incidence with the highest and lowest day trimmed, making it robust to reporting backlogs.
    """
    province_window = date_ordered_window("province_id")
    week_window = province_window.rowsBetween(-6, 0)
    trimmed_sum = (
        F.sum("cases_new").over(week_window)
        - F.max("cases_new").over(week_window)
        - F.min("cases_new").over(week_window)
    )
    imported_cases = join_on_endpoint(
        estimate_imported_cases(weekly_trips, panel),
        "destination",
        areas,
        province_id="province_id",
    )
    # Union instead of joining, so origin incidence is matched to panel rows in the single shuffle all windows share.
    unioned = panel.unionByName(
        imported_cases.select(*PANEL_KEY, "origin_incidence"), allowMissingColumns=True
    )
    levels = (
        unioned.withColumn(
            "origin_incidence",
            F.max("origin_incidence").over(province_window.rangeBetween(0, 0)),
        )
        .dropna(subset="cases_new")
        .join(areas.select("province_id", "population"), "province_id")
        .withColumns(
            {
                "row_no": row_number().over(province_window),
                "last_date": panel.agg(F.max("date")).scalar(),
                "level": _log_incidence(
                    rate_per_100k(trimmed_sum * 7 / 5, "population")
                ),
                "origin_level": when(
                    col("origin_incidence") > 0,
                    _log_incidence(col("origin_incidence") / 2),
                ),
            }
        )
    )
    deltas = {
        **{
            f"growth_{n}": col("level") - lag("level", n).over(province_window)
            for n in (3, 7, 14)
        },
        "spike": _log_incidence("incidence_7") - col("level"),
        "origin_excess": col("origin_level") - col("level"),
        "origin_growth": col("origin_level")
        - lag("origin_level", 7).over(province_window),
    }
    return levels.withColumns(
        {name: coalesce(delta, lit(0.0)) for name, delta in deltas.items()}
    )


def forecast_incidence(
    feature_panel: DataFrame, model_path: str, horizon: Horizon = FORECAST_HORIZON
) -> DataFrame:
    """Train and save a model of the future change in 7-day incidence, then forecast the held-out rows."""
    examples = _mark_train_test_split(
        feature_panel.withColumn(
            "actual", _value_at_horizon("incidence_7", horizon)
        ).dropna(subset="actual"),
        horizon,
    )
    # Clip the label so that unpredictable backlog releases do not dominate the fit.
    clipped_change = least(
        greatest(_log_incidence("actual") - col("level"), lit(-1.0)), lit(1.0)
    )
    scored = _fit_and_score(examples, clipped_change, "gaussian", [0.0], model_path)
    predicted = at_least_zero(exp(col("level") + col("prediction")) - _LOG_OFFSET)
    return scored.select(
        *PANEL_KEY,
        col("incidence_7").alias("baseline"),
        "actual",
        predicted.alias("predicted"),
    )


def predict_alert_onset(
    feature_panel: DataFrame, model_path: str, horizon: Horizon = ALERT_ONSET_HORIZON
) -> DataFrame:
    """Train and save a model of the probability of reaching the highest risk level, then score the held-out rows."""
    peak = F.max("incidence_14").over(
        date_range_window(["province_id"], 1, horizon.ahead_days)
    )
    labelled = feature_panel.withColumns(
        {
            "reached": peak >= HIGHEST_ALERT,
            "later": _value_at_horizon("incidence_14", horizon),
        }
    )
    examples = _mark_train_test_split(
        labelled.filter(
            (col("incidence_14") < HIGHEST_ALERT) & col("later").isNotNull()
        ),
        horizon,
    )
    scored = _fit_and_score(
        examples, col("reached").cast("double"), "binomial", [0.0, 1.0], model_path
    )
    return scored.select(
        *PANEL_KEY, "incidence_14", "reached", col("prediction").alias("probability")
    )


def _log_incidence(incidence: ColumnOrName) -> Column:
    return log(at_least_zero(incidence) + _LOG_OFFSET)


def _value_at_horizon(col_name: str, horizon: Horizon) -> Column:
    return F.max(col_name).over(
        date_range_window(["province_id"], horizon.ahead_days, horizon.ahead_days)
    )


def _mark_train_test_split(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Flag training rows (past warm-up, with the label known at the cutoff) and test rows (on or after the cutoff)."""
    days_since_cutoff = datediff("date", "last_date") + horizon.held_out_days
    return materialize(
        df.drop("province", "region").withColumns(
            {
                "learnable": (days_since_cutoff + horizon.ahead_days <= 0)
                & (col("row_no") >= _WARM_UP_ROWS),
                "held_out": days_since_cutoff >= 0,
            }
        )
    )


def _fit_and_score(
    examples: DataFrame,
    label: Column,
    family: str,
    prior_labels: list[float],
    model_path: str,
) -> DataFrame:
    """Fit a model on the training examples, save it, and score the held-out examples with the saved model.

    Pseudo-observations with all-zero features and ``prior_labels`` act as a weak prior, so a model can be
    fitted even when the history is too short to train on.
    """
    features = array_to_vector(array(*FEATURES)).alias("features")
    prior = examples.sparkSession.tvf.explode(lit(prior_labels)).select(
        array_to_vector(array_repeat(lit(0.0), len(FEATURES))), "col"
    )
    training = (
        examples.filter("learnable").select(features, label.alias("label")).union(prior)
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=1e-4, tol=1e-6, maxIter=1000
    ).fit(training)
    model.write().overwrite().save(model_path)
    return GeneralizedLinearRegressionModel.load(model_path).transform(
        examples.filter("held_out").select("*", features)
    )
