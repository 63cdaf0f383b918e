"""Algorithms that run a fixed number of passes over daily trips, processing all dates in the same joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, try_divide, when

from epiloom.functions.frames import skew_join, sort_merge_join
from epiloom.operators.trips import (
    TRIP_KEY,
    filter_inter_area,
    get_common_trips,
    join_on_endpoint_week,
)
from epiloom.operators.weeks import (
    build_week_array,
    day_accessor,
    pack_weeks,
    unpack_weeks,
)
from epiloom.workspace import materialize, materialize_all


def network_risk(
    weekly_trips: DataFrame, panel: DataFrame, n_hops: int = 5
) -> DataFrame:
    """Compute risk scores that combine each province's incidence with incidence one and up to ``n_hops`` hops upstream.

    In each pass, a province's score is the average of its own incidence and the flux-weighted mean of its
    origins' previous scores. On a day without a report, a province has no score and propagates nothing.
    """
    join_keys = ["province", "week_end"]
    weekly_panel, links = materialize_all(
        pack_weeks(panel, ["province_id", "province"], incidence_14="max"),
        filter_inter_area(weekly_trips),
    )
    flux = day_accessor("flux")
    incidence = day_accessor("incidence_14")
    score = day_accessor("network_risk")

    def weighted_mean(day: int) -> Column:
        return try_divide(
            F.sum(flux(day) * score(day)),
            F.sum(when(score(day).isNotNull(), flux(day))),
        )

    upstream_risk = build_week_array(weighted_mean).alias("upstream")
    combined_risk = build_week_array(
        lambda day: (incidence(day) + coalesce(get("upstream", day), incidence(day)))
        / 2
    )

    def propagate_risk(scores: DataFrame) -> DataFrame:
        messages = join_on_endpoint_week(
            links, "origin", scores, network_risk="network_risk"
        )
        aggregated = messages.groupBy(
            col("destination").alias("province"), "week_end"
        ).agg(upstream_risk)
        return sort_merge_join(weekly_panel, aggregated, join_keys, "left").select(
            *weekly_panel.columns, combined_risk.alias("network_risk")
        )

    scores = direct_scores = materialize(
        propagate_risk(weekly_panel.withColumn("network_risk", col("incidence_14")))
    )
    for _ in range(n_hops - 1):
        scores = propagate_risk(scores)
    joined = sort_merge_join(
        scores,
        direct_scores.select(*join_keys, col("network_risk").alias("direct_risk")),
        join_keys,
    )
    return unpack_weeks(
        joined, ["province_id"], "incidence_14", "direct_risk", "network_risk"
    )


def calibrate_to_margins(
    main_feed: DataFrame, survey_feed: DataFrame, n_passes: int = 10
) -> DataFrame:
    """Scale each day's survey trips towards the main feed's departure and arrival totals.

    Uses iterative proportional fitting. A cell is always its survey value times an origin factor and a
    destination factor, so the passes compute only those factors and never rewrite cells.
    """
    common_trips = filter_inter_area(get_common_trips(main_feed, survey_feed))
    cells = materialize(
        common_trips.filter((col("main_flux") > 0) & (col("survey_flux") > 0))
    )

    def fit_factors(endpoint_col: str, scaled: DataFrame) -> DataFrame:
        factor = F.sum("main_flux") / F.sum(col("survey_flux") * col("factor"))
        return scaled.groupBy("date", endpoint_col).agg(factor.alias("factor"))

    departure_factors = fit_factors("origin", cells.withColumn("factor", lit(1.0)))
    for _ in range(n_passes - 1):
        arrival_factors = fit_factors(
            "destination", skew_join(cells, departure_factors, ["date", "origin"])
        )
        departure_factors = fit_factors(
            "origin", skew_join(cells, arrival_factors, ["date", "destination"])
        )
    scaled = skew_join(cells, materialize(departure_factors), ["date", "origin"])
    arrival_factors = fit_factors("destination", scaled).withColumnRenamed(
        "factor", "arrival_factor"
    )
    calibrated_flux = col("survey_flux") * col("factor") * col("arrival_factor")
    return skew_join(scaled, arrival_factors, ["date", "destination"]).select(
        *TRIP_KEY, "survey_flux", "main_flux", calibrated_flux.alias("calibrated_flux")
    )
