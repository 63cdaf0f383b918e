"""Explanatory regression models fitted from Spark aggregates."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    datediff,
    dayofweek,
    exp,
    inline,
    lead,
    lit,
    log,
    log1p,
    try_divide,
    var_pop,
    when,
)

from epiloom.errors import ConvergenceError
from epiloom.functions.columns import all_of
from epiloom.functions.numbers import PER_100K, at_least_zero, rate_per_100k
from epiloom.functions.series import date_ordered_window
from epiloom.operators.risk import estimate_imported_cases
from epiloom.operators.trips import weekly_trips
from epiloom.workspace import materialize

# A variable is treated as collinear when the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
_SUNDAY = 1


def fit_least_squares(
    df: DataFrame,
    group_col: str,
    outcome_col: str,
    predictors: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Fit OLS per group, returning ``n_rows``, ``intercept``, a slope named after each predictor, and ``r_squared``.

    Covariances are computed in a single pass, then the system is solved by Gauss-Jordan elimination on those
    columns. The fit is null for groups with fewer than ``min_rows`` rows or without a unique solution.
    """
    variables = [*predictors, outcome_col]
    y = len(predictors)
    matrix_indices = [(i, j) for i in range(y + 1) for j in range(y + 1)]

    def get_entry(i: int, j: int) -> Column:
        return col(f"cell_{i}_{j}")

    group_stats = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
        *(var_pop(name).alias(f"variance_{i}") for i, name in enumerate(variables)),
        *(
            covar_pop(variables[min(i, j)], variables[max(i, j)]).alias(f"cell_{i}_{j}")
            for i, j in matrix_indices
        ),
    )
    for pivot in range(y):
        scaled_row = {
            j: try_divide(get_entry(pivot, j), get_entry(pivot, pivot))
            for j in range(pivot + 1, y + 1)
        }
        group_stats = group_stats.withColumns(
            {
                f"cell_{i}_{j}": (
                    scaled_row[j]
                    if i == pivot
                    else get_entry(i, j) - get_entry(i, pivot) * scaled_row[j]
                )
                for i, j in matrix_indices
                if j > pivot
            }
        )
    estimates = {
        "intercept": col(f"mean_{y}")
        - sum(get_entry(i, y) * col(f"mean_{i}") for i in range(y)),
        **{name: get_entry(i, y) for i, name in enumerate(predictors)},
        "r_squared": 1 - try_divide(get_entry(y, y), f"variance_{y}"),
    }
    is_full_rank = all_of(
        get_entry(i, i) > _COLLINEARITY_TOLERANCE * col(f"variance_{i}")
        for i in range(y)
    )
    is_valid_fit = is_full_rank & (col("n_rows") >= min_rows)
    return group_stats.select(
        group_col,
        "n_rows",
        *(when(is_valid_fit, value).alias(name) for name, value in estimates.items()),
    )


def fit_gravity_models(
    flows: DataFrame, areas: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Fit a weekly gravity model to the geolocated flows, estimating exponents for both populations and distance."""
    examples = flows.filter((col("flux") > 0) & (col("distance_km") > 0.001))
    for endpoint in ("origin", "destination"):
        log_populations = areas.select(
            col("province_id").alias(f"{endpoint}_id"),
            log("population").alias(f"{endpoint}_exponent"),
        )
        examples = examples.join(log_populations, f"{endpoint}_id")
    log_examples = examples.withColumns(
        {"flux": log("flux"), "distance_exponent": log("distance_km")}
    )
    predictors = ["origin_exponent", "destination_exponent", "distance_exponent"]
    return fit_least_squares(
        log_examples, "week_end", "flux", predictors, min_pairs
    ).withColumnRenamed("n_rows", "n_pairs")


def fit_poisson(
    examples: DataFrame, terms: Sequence[str], max_steps: int = 1000
) -> list[float] | None:
    """Return maximum-likelihood coefficients for a Poisson ``outcome`` with mean ``exposure`` * exp(coefficients . terms).

    Each Newton step runs one aggregation. Returns None only if no fit exists: the terms are collinear,
    or the coefficients diverge without improving the likelihood, which a library solver would hide
    by regularising. Raises :class:`ConvergenceError` if the fit simply has not converged after ``max_steps``.
    """
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    agg_exprs = [
        array(*(F.sum(col("mean") * col(terms[i]) * col(terms[j])) for i, j in pairs))
    ]
    agg_exprs.append(array(*(F.sum(col("pull") * col(term)) for term in terms)))
    # The first step is a weighted regression of the log rates, which gives a starting point close to the solution.
    mean = col("outcome") + 0.5
    residual = mean * log(mean / col("exposure"))
    coefficients, step = np.zeros(len(terms)), np.zeros(len(terms))
    for iteration in range(max_steps):
        products, gradient = (
            examples.withColumns({"mean": mean, "pull": residual})
            .agg(*agg_exprs)
            .first()
        )
        information = np.zeros((len(terms), len(terms)))
        for (i, j), product in zip(pairs, products):
            information[i, j] = information[j, i] = product or 0
        if iteration and not np.isfinite(information).all():
            # The previous step overshot and the means overflowed, so backtrack by halving it.
            step /= 2
            coefficients -= step
        elif _is_singular(information):
            return None
        else:
            step = np.linalg.solve(information, gradient)
            coefficients += step
            if iteration and np.abs(step).max() < 1e-6:
                return coefficients.tolist()
            if iteration and np.abs(step).max() > 1e-2 and step @ gradient < 1e-10:
                return None
        mean = col("exposure") * exp(
            sum(value * col(term) for value, term in zip(coefficients.tolist(), terms))
        )
        residual = col("outcome") - mean
    raise ConvergenceError(f"The Poisson fit has not settled after {max_steps} steps")


def estimate_risk_factors(
    feed: DataFrame, panel: DataFrame, areas: DataFrame
) -> DataFrame:
    """Estimate rate ratios for next week's cases from each Sunday's local incidence, imported risk and population."""
    province_window = date_ordered_window("province_id")
    next_week_cases = when(
        datediff(lead("date", 7).over(province_window), "date") == 7,
        at_least_zero(lead("cases_acc", 7).over(province_window) - col("cases_acc")),
    )
    sunday_panel = materialize(
        panel.withColumn("outcome", next_week_cases).filter(
            dayofweek("date") == _SUNDAY
        )
    )
    trips = weekly_trips(feed.filter(dayofweek("trip_date") == _SUNDAY))
    imported_cases = estimate_imported_cases(trips, sunday_panel).withColumnRenamed(
        "destination", "province"
    )
    terms = {
        "intercept": lit(1.0),
        "own": log1p(at_least_zero("incidence_14")),
        "imported": log1p(at_least_zero(rate_per_100k("imported_cases", "population"))),
        "size": log("exposure"),
    }
    examples = materialize(
        imported_cases.join(sunday_panel.dropna(subset="outcome"), ["province", "date"])
        .join(areas.select("province_id", "population"), "province_id")
        .withColumn("exposure", col("population") / PER_100K)
        .select(
            "outcome", "exposure", *(term.alias(name) for name, term in terms.items())
        )
    )
    coefficients = fit_poisson(examples, list(terms))
    ratios = (
        [math.exp(value) for value in coefficients]
        if coefficients
        else [None] * len(terms)
    )
    rows = arrays_zip(
        lit(list(terms)).alias("term"),
        lit(ratios).cast("array<double>").alias("rate_ratio"),
    )
    return examples.agg(count("*").alias("n_examples")).select(
        inline(rows), "n_examples"
    )


def _is_singular(information: np.ndarray) -> bool:
    scale = np.sqrt(information.diagonal())
    if not (np.isfinite(information).all() and scale.all()):
        return True
    return (
        np.linalg.eigvalsh(information / np.outer(scale, scale))[0]
        < _COLLINEARITY_TOLERANCE
    )
