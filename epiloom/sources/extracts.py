"""Store the panel and the mobility matrix for efficient reads of a single region or province.

Partitioning by area would create millions of directories, so areas are hashed into a fixed number of
partitions and files are sorted by area. Reads then use partition pruning and Parquet statistics to skip data.
The panel is hash-partitioned by region. The matrix is hash-partitioned by destination name, since its rows are
already clustered on that key, so a region's trips are looked up by its province names.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from epiloom.sources.processed import MOBILITY_INCIDENCE, PROVINCE_INCIDENCE
from epiloom.sources.sinks import write_table
from epiloom.workspace import run_concurrently

LEVELS = ("region", "province")
N_PARTS = 32


class Extract(NamedTuple):
    """Panel and matrix rows, with each trip assigned to its destination area."""

    panel: DataFrame
    matrix: DataFrame


def get_area_id_column(level: str) -> str:
    """Return the name of the area id column for ``level``."""
    if level not in LEVELS:
        raise ValueError(f"The level is one of {', '.join(LEVELS)}, not {level!r}")
    return f"{level}_id"


def get_matrix_sort_order() -> list[Column | str]:
    """Return the destination sort keys that minimize the matrix's file count and maximize data skipping."""
    return [_hash_partition_id("province"), "province"]


def write_extracts(full_extract: Extract, base_dir: str) -> DataFrame:
    """Overwrite the panel, matrix and catalogue under ``extracts/``, and return the catalogue.

    The matrix is not reshuffled, so it should already be sorted by :func:`get_matrix_sort_order`.
    """
    panel = full_extract.panel.withColumn("part", _hash_partition_id("region_id")).hint(
        "rebalance", "part"
    )
    matrix = full_extract.matrix.withColumn("part", _hash_partition_id("province"))
    sorted_tables = {
        "panel": panel.sortWithinPartitions("part", "region_id", "province_id", "date"),
        "matrix": matrix.sortWithinPartitions("part", "province", "date"),
    }
    writes = [
        partial(write_table, df, f"{base_dir}/extracts/{name}", ["part"])
        for name, df in sorted_tables.items()
    ]
    written_extract = Extract(
        *run_concurrently(full_extract.panel.sparkSession, *writes)
    )
    return write_table(
        _build_catalogue(written_extract), f"{base_dir}/extracts/catalogue"
    ).drop("part")


def read_extract(
    spark: SparkSession, base_dir: str, level: str, area_id: int
) -> Extract:
    """Read all rows for one region or province. An unknown id returns empty DataFrames."""
    in_area = col(get_area_id_column(level)) == area_id
    catalogue = spark.read.parquet(f"{base_dir}/extracts/catalogue")
    entry = catalogue.filter(
        (col("level") == level) & (col("area_id") == area_id)
    ).first()

    def read_partitions(
        table_name: str, schema: str, partition_ids: list[int]
    ) -> DataFrame:
        df = spark.read.schema(f"{schema}, part int").parquet(
            f"{base_dir}/extracts/{table_name}"
        )
        return df.filter(col("part").isin(partition_ids) & in_area).drop("part")

    panel = read_partitions(
        "panel", PROVINCE_INCIDENCE.schema, [entry.part] if entry else []
    )
    province_names, partition_ids = panel.agg(
        collect_set("province"), collect_set(_hash_partition_id("province"))
    ).first()
    return Extract(
        panel,
        read_partitions("matrix", MOBILITY_INCIDENCE.schema, partition_ids).filter(
            col("province").isin(province_names)
        ),
    )


def _hash_partition_id(key_column: str) -> Column:
    return pmod(F.hash(key_column), lit(N_PARTS))


def _build_catalogue(extract: Extract) -> DataFrame:
    """Return each area's name and extract statistics. A region's name comes from its lowest-id province."""
    area_key = ["level", "area_id"]
    areas = inline(
        array(
            *(
                struct(
                    lit(level).alias("level"),
                    col(get_area_id_column(level)).alias("area_id"),
                )
                for level in LEVELS
            )
        )
    )
    province_stats = extract.panel.groupBy(
        "part", "region_id", "region", "province_id", "province"
    ).agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.sum("cases_new").alias("cases"),
    )
    area_name = when(col("level") == "region", col("region")).otherwise(col("province"))
    panel_stats = (
        province_stats.select("*", areas)
        .groupBy(*area_key, "part")
        .agg(
            min_by(area_name, "province_id").alias("area_name"),
            F.sum("n_rows").alias("n_panel_rows"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            F.sum("cases").alias("cases_total"),
        )
    )
    route_counts = extract.matrix.groupBy("region_id", "province_id", "origin").count()
    matrix_stats = (
        route_counts.select("*", areas)
        .groupBy(*area_key)
        .agg(
            F.sum("count").alias("n_matrix_rows"),
            count_distinct("origin").alias("n_origins"),
        )
    )
    return panel_stats.join(matrix_stats, area_key, "left").fillna(
        0, ["n_matrix_rows", "n_origins"]
    )
