"""Match misspelled place names in the trip feed to official provinces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    levenshtein,
    lit,
    min_by,
    struct,
)

from epiloom.functions.text import deletion_keys, normalize_name
from epiloom.workspace import materialize

# In priority order, most reliable first.
MATCH_METHODS = ("id", "folded", "edit")


def count_unmatched_names(feed: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count trip endpoints whose name matches no province, by name and the feed's ``province_id``."""
    endpoints = [
        struct(
            col(f"province_{endpoint}").alias("raw_name"),
            col(f"province_id_{endpoint}").alias("province_id"),
        )
        for endpoint in ("origin", "destination")
    ]
    name_counts = (
        feed.select(inline(array(*endpoints)))
        .groupBy("raw_name", "province_id")
        .agg(count("*").alias("n_ends"))
    )
    official_names = provinces.select(col("province").alias("raw_name"))
    return name_counts.dropna(subset="raw_name").join(
        official_names, "raw_name", "left_anti"
    )


def resolve_names(feed: DataFrame, provinces: DataFrame) -> DataFrame:
    """Resolve each unmatched name using the first of :data:`MATCH_METHODS` that finds exactly one province.

    Fuzzy matching uses deletion keys as blocking keys to avoid a cross join with all provinces.
    """
    unmatched = materialize(
        count_unmatched_names(feed, provinces).withColumn(
            "folded", normalize_name("raw_name")
        )
    )
    names = unmatched.groupBy("raw_name", "folded").agg(F.sum("n_ends").alias("n_ends"))
    id_matches = unmatched.join(provinces, "province_id").select(
        "raw_name", "province_id", lit(0).alias("rule")
    )

    official_names = provinces.select(
        "province_id", normalize_name("province").alias("official")
    )
    ids_by_name = official_names.groupBy("official").agg(
        array(F.min("province_id"), F.max("province_id")).alias("ids")
    )
    edit_distance = levenshtein("folded", "official", 1)
    fuzzy_matches = (
        names.withColumn("key", explode(deletion_keys("folded")))
        .join(ids_by_name.withColumn("key", explode(deletion_keys("official"))), "key")
        .filter(edit_distance >= 0)
        .select(
            "raw_name",
            explode("ids").alias("province_id"),
            (edit_distance + 1).alias("rule"),
        )
    )

    best_matches = (
        id_matches.unionByName(fuzzy_matches)
        .groupBy("raw_name", "rule")
        .agg(
            F.min("province_id").alias("province_id"),
            F.max("province_id").alias("other_id"),
        )
        .filter(col("province_id") == col("other_id"))
        .groupBy("raw_name")
        .agg(
            F.min("rule").alias("rule"),
            min_by("province_id", "rule").alias("province_id"),
        )
        .join(provinces, "province_id")
    )
    method = coalesce(get(lit(list(MATCH_METHODS)), "rule"), lit("none")).alias(
        "method"
    )
    return names.join(best_matches, "raw_name", "left").select(
        "raw_name", "n_ends", method, "province_id", "province"
    )
