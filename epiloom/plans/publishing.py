"""Jobs that publish results for external consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, explode, get, lit, nullif, struct

from epiloom.errors import DataQualityError
from epiloom.labels import LABELS
from epiloom.operators import municipal
from epiloom.operators.matrix import (
    deduplicate_trips,
    build_long_matrix,
    pack_panel_weeks,
)
from epiloom.plans.inputs import Inputs, resolve_output_dir
from epiloom.sources import deliveries
from epiloom.sources.extracts import Extract, get_matrix_sort_order, write_extracts
from epiloom.sources.processed import MUNICIPAL_INCIDENCE
from epiloom.sources.sinks import write_csv, write_quarantine
from epiloom.workspace import materialize, materialize_all

# Stay just below the column limit of Spark's CSV reader.
_MAX_EXTRA_COLUMNS = 20_000


def publish_municipal_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    region: str = municipal.MAPPED_REGION,
) -> DataFrame:
    """Publish rates from the delivered municipal files, preserving extra columns, and read the output back.

    Extra columns are returned in ``extras``, sorted by name. Every row includes the dated map ``title``.
    """
    inputs = Inputs.read(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = materialize(
        deliveries.MUNICIPAL.parse(inputs.table("landed_lines"), _name_value_struct)
    )
    write_quarantine(deliveries.rejected(parsed), out_dir, "municipal_lines")
    snapshots = deliveries.get_valid_rows(parsed).drop(*deliveries.LINE_KEY)
    extra_columns = _get_extra_column_names(snapshots)
    flattened = snapshots.withColumns(
        {f"extra_{i}": _first_value(name) for i, name in enumerate(extra_columns)}
    ).drop("extras")
    rates = municipal.add_placeholder(
        municipal.municipal_rates(flattened, inputs.municipalities)
    )
    standard_columns = rates.columns[: len(rates.columns) - len(extra_columns)]
    write_csv(
        rates.toDF(
            *(LABELS.get(name, name) for name in standard_columns), *extra_columns
        ),
        MUNICIPAL_INCIDENCE.path(out_dir),
    )

    published = MUNICIPAL_INCIDENCE.read_with_extras(spark, out_dir)
    title_date = (
        published.filter(municipal.is_placeholder()).agg(F.max("fecha")).scalar()
    )
    return published.withColumn("title", municipal.map_title(title_date, region))


def publish_area_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish panel and matrix extracts for lookup by region or province ID, and return a listing of them."""
    inputs = Inputs.read(spark, data_dir)
    matrix_inputs = materialize_all(
        deduplicate_trips(inputs.table("province_flux")),
        pack_panel_weeks(inputs.stored_panel),
    )
    full_extract = Extract(
        inputs.stored_panel, build_long_matrix(*matrix_inputs, get_matrix_sort_order())
    )
    return write_extracts(full_extract, resolve_output_dir(spark, out_dir))


def _name_value_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))


def _get_extra_column_names(snapshots: DataFrame) -> list[str]:
    """Return the sorted, distinct names of the non-standard columns to include in the published header."""
    name_rows = (
        snapshots.select(explode("extras.name")).distinct().take(_MAX_EXTRA_COLUMNS + 1)
    )
    if len(name_rows) > _MAX_EXTRA_COLUMNS:
        raise DataQualityError(
            f"The municipal files add more than {_MAX_EXTRA_COLUMNS} different columns"
        )
    return sorted(name for (name,) in name_rows)


def _first_value(name: str) -> Column:
    value = get("extras.value", (array_position("extras.name", name) - 1).cast("int"))
    return nullif(value, lit(""))
