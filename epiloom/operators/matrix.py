"""The mobility matrix: each province's inbound trips joined with the incidence at their origins.

The primary format is long, with one origin per row, because it scales with the number of trips rather
than quadratically with the number of provinces. The nested and wide formats are derived from it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructField, StructType

from epiloom.errors import DataQualityError
from epiloom.functions.frames import skew_join, sort_merge_join, estimate_task_count
from epiloom.functions.numbers import nan_as_null
from epiloom.operators.trips import (
    LINK_KEY,
    filter_inter_area,
    filter_intra_area,
    join_on_endpoint_week,
    drop_null_key_trips,
)
from epiloom.operators.weeks import pack_weeks, unpack_weeks

_AREA_COLUMNS = ("province", "province_id", "region", "region_id")
_METRIC_COLUMNS = ("cases_new", "cases_acc", "cases_inc", "incidence_14", "incidence_7")
DESTINATION_COLUMNS = ("date", *_AREA_COLUMNS, *_METRIC_COLUMNS, "flux_intra")
ORIGIN_COLUMNS = ("flux", "origin_incidence_14", "origin_incidence_7")
ORIGIN_MEASURES = ("flux", "incidence_14", "incidence_7")
_PROVINCE_WEEK_KEY = ["province", "week_end"]


def deduplicate_trips(feed: DataFrame) -> DataFrame:
    """Deduplicate trips by link and day, and pack them into one row per link and week.

    Each day keeps its source row count ``n_rows`` and its maximum ``flux``, which may be null or negative.
    """
    trips = drop_null_key_trips(feed).withColumns(
        {"flux": nan_as_null("flux"), "n_rows": lit(1)}
    )
    return pack_weeks(trips, LINK_KEY, n_rows="sum", flux="max")


def pack_panel_weeks(panel: DataFrame) -> DataFrame:
    """Pack the panel into the weekly layout of :func:`deduplicate_trips`.

    The functions below expect both the trips and the panel in this layout.
    """
    return pack_weeks(panel, _AREA_COLUMNS, **dict.fromkeys(_METRIC_COLUMNS, "max"))


def unpack_trip_days(trips: DataFrame) -> DataFrame:
    """Unpack the output of :func:`deduplicate_trips` into one row per link and day."""
    return unpack_weeks(trips, LINK_KEY, "n_rows", "flux")


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the link-days from :func:`deduplicate_trips` that occur more than once in the feed."""
    return unpack_trip_days(trips).filter(col("n_rows") > 1)


def require_unique_trips(trips: DataFrame) -> None:
    """Raise :class:`DataQualityError` with the offending trip if any inter-area trip is duplicated."""
    for trip in filter_inter_area(find_duplicate_trips(trips)).take(1):
        raise DataQualityError(
            f"Repeated trip from {trip.origin!r} to {trip.destination!r} on {trip.date}"
        )


def get_inbound_trips(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Return trips into each ``province`` from other provinces that reported that day, with the origin's incidence."""
    daily = unpack_weeks(
        _inbound_weeks(trips, panel), ["province", "origin"], "n_rows", *ORIGIN_COLUMNS
    )
    return daily.dropna(subset="origin_incidence_14").select(
        "date", "province", "origin", *ORIGIN_COLUMNS
    )


def get_destination_days(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the panel rows for days with an internal trip, adding its flux as ``flux_intra``."""
    daily = unpack_weeks(
        _destination_weeks(trips, panel),
        _AREA_COLUMNS,
        "n_internal",
        *_METRIC_COLUMNS,
        "flux_intra",
    )
    return daily.dropna(subset="incidence_14").select(*DESTINATION_COLUMNS)


def build_long_matrix(
    trips: DataFrame, panel: DataFrame, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Build one row per destination, day and origin. Pairs without a trip are omitted, not zero-filled.

    If given, ``order`` must be ``"province"``, optionally preceded by expressions derived from it. The
    output is then sorted by ``order``, date and origin with no extra shuffle, but each destination-week
    is processed by a single task.
    """
    if order:
        cells = _unpack_matrix_cells(
            _range_partition_weeks(trips, panel, order)
        ).orderBy(*order, "week_end", "date", "origin")
    else:
        cells = _unpack_matrix_cells(
            skew_join(
                _inbound_weeks(trips, panel),
                _destination_weeks(trips, panel).hint("merge"),
                _PROVINCE_WEEK_KEY,
            )
        )
    return cells.select(*DESTINATION_COLUMNS, "origin", *ORIGIN_COLUMNS)


def build_nested_matrix(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Build one row per destination and day, with an ``origins`` array sorted by name.

    The array has at most one entry per province, even if the feed contains duplicate trips.
    """
    return _with_origins(trips, panel, struct("origin", *_origin_measures()))


def build_map_matrix(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Build one row per destination and day, with an ``origins`` map from name to measures, sorted by key."""
    nested = _with_origins(trips, panel, struct("origin", struct(*_origin_measures())))
    return nested.withColumn("origins", map_from_entries("origins"))


def pivot_origins(map_matrix: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Pivot each of ``origins`` into three columns, such as ``origin_2_Sta_Ana_flux``, null if there is no trip.

    Place names are sanitised for use as identifiers, so each column's metadata keeps the exact name under ``origin``.
    """
    fields = list(map_matrix.select(*DESTINATION_COLUMNS).schema)
    for index, name in enumerate(origins, start=1):
        prefix = re.sub(r"\W+", "_", f"origin {index} {name} ")
        for measure in map_matrix.schema["origins"].dataType.valueType:
            fields.append(
                StructField(
                    prefix + measure.name, measure.dataType, metadata={"origin": name}
                )
            )
    cells = {
        f"cell_{i}": try_element_at("origins", lit(name))
        for i, name in enumerate(origins)
    }
    flattened = map_matrix.withColumns(cells).select(
        *DESTINATION_COLUMNS, *(f"{cell}.*" for cell in cells)
    )
    return flattened.toDF(*(field.name for field in fields)).to(StructType(fields))


def _inbound_weeks(trips: DataFrame, panel: DataFrame) -> DataFrame:
    inbound = filter_inter_area(trips).withColumnRenamed("destination", "province")
    incidence_cols = {
        "origin_incidence_14": "incidence_14",
        "origin_incidence_7": "incidence_7",
    }
    return join_on_endpoint_week(inbound, "origin", panel, **incidence_cols)


def _internal_weeks(trips: DataFrame) -> DataFrame:
    renames = {"destination": "province", "n_rows": "n_internal", "flux": "flux_intra"}
    return filter_intra_area(trips).drop("origin").withColumnsRenamed(renames)


def _destination_weeks(trips: DataFrame, panel: DataFrame) -> DataFrame:
    return sort_merge_join(panel, _internal_weeks(trips), _PROVINCE_WEEK_KEY)


def _range_partition_weeks(
    trips: DataFrame, panel: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Attach destination data to weekly inbound trips in one shuffle, range-partitioned by ``order`` and week."""
    reports = panel.select(
        *_PROVINCE_WEEK_KEY,
        struct(*panel.drop(*_PROVINCE_WEEK_KEY).columns).alias("report"),
    )
    destinations = reports.unionByName(_internal_weeks(trips), allowMissingColumns=True)
    combined = _inbound_weeks(trips, panel).unionByName(
        destinations, allowMissingColumns=True
    )
    week_window = Window.partitionBy(*order, "week_end")
    enriched = combined.repartitionByRange(
        estimate_task_count(trips, weight=7), *order, "week_end"
    ).withColumns(
        {
            "report": collect_list("report").over(week_window),
            **{
                name: first(name, ignorenulls=True).over(week_window)
                for name in ("n_internal", "flux_intra")
            },
        }
    )
    return enriched.dropna(subset="origin").select("*", inline("report")).drop("report")


def _unpack_matrix_cells(weekly: DataFrame) -> DataFrame:
    """Unpack weekly inbound trips, keeping days when both endpoints reported and the destination had an internal trip."""
    measures = ("n_rows", "n_internal", *_METRIC_COLUMNS, "flux_intra", *ORIGIN_COLUMNS)
    daily = unpack_weeks(weekly, [*_AREA_COLUMNS, "origin", "week_end"], *measures)
    return daily.dropna(subset=["n_internal", "incidence_14", "origin_incidence_14"])


def _origin_measures() -> list[Column]:
    return [
        col(column).alias(measure)
        for column, measure in zip(ORIGIN_COLUMNS, ORIGIN_MEASURES)
    ]


def _with_origins(trips: DataFrame, panel: DataFrame, entry: Column) -> DataFrame:
    """Collect a sorted array with one ``entry`` per origin for each destination and day."""
    origins = sort_array(collect_list(entry)).alias("origins")
    destination_aggs = (
        first(name).alias(name) for name in (*_METRIC_COLUMNS, "flux_intra")
    )
    # Unpack weeks only after the last shuffle; the daily aggregation then runs in the same task.
    grouped = _unpack_matrix_cells(
        _range_partition_weeks(trips, panel, ["province"])
    ).groupBy(*_AREA_COLUMNS, "week_end", "date")
    return grouped.agg(*destination_aggs, origins).select(
        *DESTINATION_COLUMNS, "origins"
    )
