"""Dashboard tables: weekly regional time series and municipal map layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from epiloom.functions.dates import parse_day_first_date, week_end
from epiloom.functions.frames import sort_merge_join
from epiloom.functions.numbers import is_finite, nan_as_null
from epiloom.labels import MUNICIPAL_METRICS, PROVINCE_METRICS
from epiloom.operators.municipal import is_placeholder
from epiloom.operators.ranking import compute_rank_counts

DEFAULT_LINE_METRIC = "incidence 14"
DEFAULT_MAP_METRIC = "incidence 100k"
COLOUR_CLASSES = 7


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metric_labels: Mapping[str, str],
    selected: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot metric columns into rows with a ``metric`` label and a double ``metric_value``.

    ``metric_labels`` maps columns to labels; ``selected`` lists the labels to include and defaults to all.
    """
    col_by_label = {label: name for name, label in metric_labels.items()}
    selected = list(col_by_label if selected is None else selected)
    if unknown := [label for label in selected if label not in col_by_label]:
        raise ValueError(
            f"Unknown metric {unknown[0]!r}; choose from {', '.join(col_by_label)}"
        )
    cast_df = df.withColumns(
        {
            f"value_{i}": col(col_by_label[label]).cast("double")
            for i, label in enumerate(selected)
        }
    )
    value_cols = [col(f"value_{i}").alias(label) for i, label in enumerate(selected)]
    return cast_df.unpivot(list(id_cols), value_cols, "metric", "metric_value")


def compute_weekly_means(panel: DataFrame) -> DataFrame:
    """Compute each metric's unweighted mean over a region's province-days, for each week with data.

    Infinite growth propagates to the mean, and mixing positive and negative infinity gives null. If a
    region's name has several spellings, the one from its lowest province id is used.
    """
    means = panel.groupBy("region_id", week_end()).agg(
        F.min("province_id").alias("first_province"),
        min_by("region", "province_id").alias("region"),
        *(nan_as_null(avg(name)).alias(name) for name in PROVINCE_METRICS),
    )
    region_name = min_by("region", "first_province").over(
        Window.partitionBy("region_id")
    )
    return means.select(
        "region_id", region_name.alias("region"), "week_end", *PROVINCE_METRICS
    )


def fill_empty_weeks(means: DataFrame) -> DataFrame:
    """Add a row with null metrics for each missing week between a region's first and last week."""
    next_week_end = lead("week_end").over(
        Window.partitionBy("region_id").orderBy("week_end")
    )
    spans = means.withColumn(
        "until", coalesce(date_sub(next_week_end, 7), col("week_end"))
    )
    weeks = posexplode(sequence("week_end", "until", expr("INTERVAL 7 DAYS"))).alias(
        "offset", "week"
    )
    metrics = [
        when(col("offset") == 0, col(name)).alias(name) for name in PROVINCE_METRICS
    ]
    return spans.select("*", weeks).select(
        "region_id", "region", col("week").alias("week_end"), *metrics
    )


def aggregate_region_weekly(panel: DataFrame) -> DataFrame:
    """Compute weekly regional means, filling missing weeks with nulls."""
    return fill_empty_weeks(compute_weekly_means(panel))


def region_series(
    weekly: DataFrame, metrics: Sequence[str] = (DEFAULT_LINE_METRIC,)
) -> DataFrame:
    """Collect a date-ordered ``points`` array per region and metric, bounded in size by the number of weeks."""
    unpivoted = unpivot_metrics(
        weekly, ["region_id", "region", "week_end"], PROVINCE_METRICS, metrics
    )
    points = sort_array(
        collect_list(struct("week_end", col("metric_value").alias("value")))
    )
    return unpivoted.groupBy("region_id", "region", "metric").agg(
        count("*").alias("n_weeks"), points.alias("points")
    )


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the rows for the latest valid date and the placeholder row, adding that date as ``snapshot_date``."""
    date = parse_day_first_date("fecha")
    with_snapshot_date = rates.withColumn(
        "snapshot_date", rates.agg(F.max(date)).scalar()
    )
    return with_snapshot_date.filter((date == col("snapshot_date")) | is_placeholder())


def with_boundaries(rates: DataFrame, features: DataFrame) -> DataFrame:
    """Join each municipal row to every boundary feature with its code, without validating the geometry."""
    boundaries = features.select(
        col("code").alias("codigo"), "feature_id", "geometry_json"
    )
    return sort_merge_join(rates, boundaries, ["codigo"])


def build_map_layers(
    rates: DataFrame,
    features: DataFrame,
    metrics: Sequence[str] = (DEFAULT_MAP_METRIC,),
) -> DataFrame:
    """Build one map layer per metric from the latest values, with their labels and boundaries."""
    map_data = with_boundaries(get_latest_rates(rates), features).withColumnRenamed(
        "municipality", "label"
    )
    leading_cols = ["snapshot_date", "codigo", "feature_id", "label"]
    trailing_cols = ["casos", "geometry_json"]
    layers = unpivot_metrics(
        map_data, leading_cols + trailing_cols, MUNICIPAL_METRICS, metrics
    )
    return layers.select("metric", *leading_cols, "metric_value", *trailing_cols)


def assign_colour_classes(
    latest: DataFrame, n_classes: int = COLOUR_CLASSES
) -> DataFrame:
    """Bin each municipal metric into quantiles, numbered from 1 to ``n_classes`` in ``colour_class``."""
    per_capita = when(col("population") > 0, col("casos") / col("population"))
    unpivoted = unpivot_metrics(
        latest.withColumn("incidence_rel", per_capita), ["codigo"], MUNICIPAL_METRICS
    )
    n_values = col("n_below") + col("n_equal") + col("n_above")
    colour_class = (
        (floor(n_classes * col("n_below") / n_values) + 1)
        .cast("int")
        .alias("colour_class")
    )
    rank_counts = compute_rank_counts(unpivoted, ["metric"], "metric_value")
    return unpivoted.join(rank_counts, ["metric", "metric_value"], "left").select(
        *unpivoted.columns, colour_class
    )


def summarise_charts(layers: DataFrame, series: DataFrame) -> DataFrame:
    """Summarise each available metric: point count, null or non-finite count, and range of finite values."""
    value = col("metric_value")
    points = layers.select("metric", value).union(
        series.select("metric", explode("points.value"))
    )
    finite_value = when(is_finite(value), value)
    stats = points.groupBy("metric").agg(
        count("*").alias("n_points"),
        count_if(finite_value.isNull()).alias("n_undrawable"),
        F.min(finite_value).alias("lowest"),
        F.max(finite_value).alias("highest"),
    )
    charts = {
        "map": (MUNICIPAL_METRICS, DEFAULT_MAP_METRIC),
        "lines": (PROVINCE_METRICS, DEFAULT_LINE_METRIC),
    }
    metric_structs = [
        struct(
            lit(chart).alias("chart"),
            lit(label).alias("metric"),
            lit(label == default).alias("is_default"),
        )
        for chart, (metric_labels, default) in charts.items()
        for label in metric_labels.values()
    ]
    chart_metrics = layers.sparkSession.tvf.inline(array(*metric_structs))
    summary = chart_metrics.join(stats, "metric", "left").fillna(
        0, ["n_points", "n_undrawable"]
    )
    return summary.select(*chart_metrics.columns, *stats.columns[1:])
