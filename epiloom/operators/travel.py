"""Aggregations of cleaned trips by place, region and week, and the input tables for the flow map."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    greatest,
    inline,
    lit,
    median,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epiloom.functions.dates import date_range_window
from epiloom.functions.globe import great_circle_km
from epiloom.functions.numbers import sum_or_zero
from epiloom.operators.trips import (
    LINK_KEY,
    TRIP_KEY,
    filter_inter_area,
    join_on_endpoint,
)
from epiloom.operators.weeks import (
    aggregate_by_day,
    count_non_null_days,
    day_accessor,
    unpack_weeks,
    sum_over_week,
)

_UNIFORM_BITS = 53


def sum_daily_departures(weekly_trips: DataFrame, output_col: str) -> DataFrame:
    """Sum flux into ``output_col`` for each ``origin`` and ``date`` with at least one trip."""
    totals = weekly_trips.groupBy("origin", "week_end").agg(
        aggregate_by_day(F.sum, day_accessor("flux")).alias(output_col)
    )
    return unpack_weeks(totals, ["origin"], output_col)


def compute_daily_balance(weekly_trips: DataFrame) -> DataFrame:
    """Compute each place's daily inflow, outflow and internal flux in a single pass over both trip endpoints."""

    def build_endpoint(place_col: str, role: str) -> Column:
        return struct(col(place_col).alias("place"), lit(role).alias("role"))

    def sum_for_role(col_name: str, role: str) -> Column:
        return sum_or_zero(when(col("role") == role, col(col_name)))

    intra_area = array(build_endpoint("origin", "stay"))
    inter_area = array(
        build_endpoint("origin", "out"), build_endpoint("destination", "in")
    )
    endpoints = when(col("origin") == col("destination"), intra_area).otherwise(
        inter_area
    )
    role_totals = (
        weekly_trips.select("week_end", "flux", inline(endpoints))
        .groupBy("place", "role", "week_end")
        .agg(
            aggregate_by_day(F.sum, day_accessor("flux")).alias("people"),
            aggregate_by_day(count, day_accessor("flux")).alias("n_trips"),
        )
    )
    grouped = unpack_weeks(
        role_totals.repartition("place"), ["place", "role"], "people", "n_trips"
    ).groupBy("place", "date")
    return grouped.agg(
        sum_for_role("people", "in").alias("inflow"),
        sum_for_role("people", "out").alias("outflow"),
        sum_for_role("people", "stay").alias("internal_flux"),
        sum_for_role("n_trips", "in").alias("n_origins"),
        sum_for_role("n_trips", "out").alias("n_destinations"),
    ).withColumns(
        {
            "net_inflow": col("inflow") - col("outflow"),
            "containment": try_divide(
                "internal_flux", col("internal_flux") + col("outflow")
            ),
        }
    )


def compute_baseline_index(
    weekly_trips: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Express each origin's daily travellers as a percentage of its same-weekday median in the first ``baseline_days``."""
    daily = sum_daily_departures(weekly_trips, "travellers")
    start_date = daily.agg(F.min("date")).scalar()
    baseline_travellers = when(
        datediff("date", start_date) < baseline_days, col("travellers")
    )
    baseline = median("early").over(Window.partitionBy("origin", dayofweek("date")))
    return (
        daily.withColumn("early", baseline_travellers)
        .select(*daily.columns, baseline.alias("baseline"))
        .withColumn("index_pct", try_divide(col("travellers") * 100, "baseline"))
    )


def aggregate_weekly_links(weekly_trips: DataFrame) -> DataFrame:
    """Return total ``flux`` and days with a trip (``n_days``) per week and inter-area origin-destination pair."""
    return filter_inter_area(weekly_trips).select(
        "week_end",
        *LINK_KEY,
        sum_over_week(day_accessor("flux")).alias("flux"),
        count_non_null_days("flux").alias("n_days"),
    )


def aggregate_region_flows(weekly_trips: DataFrame, provinces: DataFrame) -> DataFrame:
    """Build the weekly origin-destination matrix between regions, with outflow shares and the previous week's flux."""
    links = join_on_endpoint(
        aggregate_weekly_links(weekly_trips),
        "origin",
        provinces,
        origin_region_id="region_id",
    )
    links = join_on_endpoint(
        links, "destination", provinces, destination_region_id="region_id"
    )
    origin_keys = ["week_end", "origin_region_id"]
    pair_keys = ["origin_region_id", "destination_region_id"]
    flows = links.groupBy("week_end", *pair_keys).agg(
        F.sum("flux").alias("flux"), count("*").alias("n_links")
    )
    outflows = flows.groupBy(*origin_keys).agg(F.sum("flux").alias("outflow"))
    return flows.join(outflows, origin_keys).select(
        *flows.columns,
        try_divide("flux", "outflow").alias("outflow_share"),
        F.max("flux")
        .over(date_range_window(pair_keys, -7, -7, "week_end"))
        .alias("flux_week_before"),
    )


def build_geocoded_flows(weekly_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return weekly flows between geocoded provinces, with the great-circle distance between them."""
    links = aggregate_weekly_links(weekly_trips)
    for endpoint in ("origin", "destination"):
        links = join_on_endpoint(
            links,
            endpoint,
            locations,
            **{
                f"{endpoint}_id": "province_id",
                f"{endpoint}_lat": "lat",
                f"{endpoint}_lon": "lon",
            },
        )
    distance = great_circle_km(
        "origin_lat", "origin_lon", "destination_lat", "destination_lon"
    )
    return links.select(
        "week_end",
        "origin_id",
        "destination_id",
        "flux",
        "n_days",
        distance.alias("distance_km"),
    )


def get_flow_locations(flows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``id``, ``name``, ``lat`` and ``lon`` for only the provinces referenced in ``flows``."""
    referenced_ids = flows.select(
        explode(array("origin_id", "destination_id")).alias("province_id")
    ).distinct()
    return locations.join(referenced_ids, "province_id").select(
        col("province_id").alias("id"), col("province").alias("name"), "lat", "lon"
    )


def sample_flows(trips: DataFrame, flux_threshold: float = 20_000) -> DataFrame:
    """Sample inter-area trips with probability min(1, flux/``flux_threshold``) and apply inverse probability weights.

    Sampling uses a hash of the trip key, so it is deterministic regardless of row order and task retries.
    """
    uniform_hash = shiftrightunsigned(xxhash64(*TRIP_KEY), 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )
    sampled = filter_inter_area(trips).filter(
        uniform_hash < col("flux") / flux_threshold
    )
    return sampled.select(
        *TRIP_KEY,
        "flux",
        greatest("flux", lit(float(flux_threshold))).alias("weighted_flux"),
    )
