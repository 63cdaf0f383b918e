"""Read and write the raw CSV formats of the health authority, the statistics office and the mobility study."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from epiloom.errors import DataQualityError
from epiloom.functions.columns import any_of, named
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.sources.sinks import CSV_OPTIONS, ROWS_PER_FILE, write_csv
from epiloom.sources.tables import SCHEMAS

# Use a nullValue that never occurs in the data, so empty fields are null but quoted ones stay empty strings.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00"}
_UNPARSED = "line_text"


@dataclass(frozen=True)
class ParsedFile:
    """The parsed ``lines`` of a file. Malformed lines populate only ``line_text``, which is null otherwise."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The typed rows that match the schema."""
        return self.lines.filter(col(_UNPARSED).isNull()).drop(_UNPARSED)

    def require_well_formed(self) -> None:
        """Raise ``DataQualityError`` with the offending text if any line is malformed."""
        for line in self.rejected().take(1):
            raise DataQualityError(f"Malformed line {line[_UNPARSED]!r}")

    def rejected(
        self, validator: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return malformed lines and the rows ``validator`` rejects, each with a ``reason``, in a single scan.

        ``validator`` must reject all-null rows, since malformed lines have null in every data column.
        """
        is_malformed = col(_UNPARSED).isNotNull()
        rejected_df = (
            validator(self.lines)
            if validator
            else self.lines.filter(is_malformed).withColumn("reason", lit(None))
        )
        return rejected_df.withColumn(
            "reason", when(is_malformed, "malformed_line").otherwise(col("reason"))
        )


@dataclass(frozen=True)
class CsvFormat:
    """The source CSV format of one input table.

    ``header`` lists the source column names in schema order. They may appear in any order in the file,
    and extra columns pass through as strings. Without a ``header``, all columns are mapped by position;
    with ``first_by_position``, only the first one is.
    """

    table: str
    separator: str
    header: tuple[str, ...] = ()
    first_by_position: bool = False

    def read(
        self, spark: SparkSession, path: str, multi_line: bool = False
    ) -> ParsedFile:
        """Read a file, or a directory of files with the same header.

        ``multi_line`` allows line breaks inside quoted fields, but makes the files non-splittable.
        """
        # Spark only validates the columns a query uses. Read them all as strings with column pruning
        # disabled and cast afterwards, so that all jobs agree on which lines are malformed.
        options = {
            **READ_OPTIONS,
            "sep": self.separator,
            "multiLine": multi_line,
            "columnPruning": False,
        }
        schema = StructType.fromDDL(SCHEMAS[self.table])
        source_columns = (
            spark.read.options(**options).csv(path).columns
            if self.header
            else schema.names
        )
        required_columns = (
            [*source_columns[:1], *self.header[1:]]
            if self.first_by_position
            else self.header or source_columns
        )
        if missing_columns := [
            name for name in required_columns if name not in source_columns
        ]:
            raise DataQualityError(
                f"{path} lacks the columns {', '.join(missing_columns)}"
            )

        string_fields = {
            name: StructField(name, StringType())
            for name in [*source_columns, _UNPARSED]
        }
        reader = spark.read.schema(StructType(list(string_fields.values()))).options(
            **options
        )
        raw_df = reader.csv(
            path, columnNameOfCorruptRecord=_UNPARSED, enforceSchema=not self.header
        )
        fields = dict(zip(required_columns, schema)) | {
            name: string_fields[name]
            for name in source_columns
            if name not in required_columns
        }
        return ParsedFile(self._typed(raw_df, fields))

    def write(
        self,
        df: DataFrame,
        path: str,
        rows_per_file: int = ROWS_PER_FILE,
        compression: str = "none",
    ) -> int:
        """Export the table in this format."""
        return write_csv(
            df,
            path,
            dict(zip(df.columns, self.header)),
            self.separator,
            rows_per_file,
            compression,
        )

    def _typed(self, raw_df: DataFrame, fields: dict[str, StructField]) -> DataFrame:
        cast_values = {
            name: named(name).try_cast(field.dataType) for name, field in fields.items()
        }
        has_cast_error = any_of(
            (named(name) != "") & value.isNull() for name, value in cast_values.items()
        )
        reconstructed_line = array_join(
            array(*map(named, raw_df.columns[:-1])), self.separator, ""
        )
        flagged_df = with_column_evaluated_once(
            raw_df,
            "fault",
            coalesce(_UNPARSED, when(has_cast_error, reconstructed_line)),
        )
        output_columns = [
            when(col("fault").isNull(), value).alias(fields[name].name)
            for name, value in cast_values.items()
        ]
        return flagged_df.select(*output_columns, col("fault").alias(_UNPARSED))


# Separators and header names used by the upstream sources.
FORMATS = {
    csv_format.table: csv_format
    for csv_format in (
        CsvFormat("daily_cases", ","),
        CsvFormat("case_revisions", ","),
        CsvFormat("province_codes", ",", ("code", "province")),
        CsvFormat(
            "provinces", ";", ("id provincia", "provincia", "id auto", "autonomia")
        ),
        CsvFormat("province_census", ";", ("Provincias", "Sexo", "Periodo", "Total")),
        CsvFormat(
            "province_flux",
            ",",
            (
                "date",
                "province origin",
                "province id origin",
                "province destination",
                "province id destination",
                "flux",
            ),
            first_by_position=True,
        ),
        CsvFormat(
            "municipal_cases",
            ";",
            (
                "Fecha",
                "Codigo",
                "Municipio",
                "Activos",
                "Curados",
                "Casos",
                "Fallecidos",
            ),
        ),
        CsvFormat(
            "municipal_census", ";", ("Codigo", "Municio", "Metrica", "Ano", "Total")
        ),
    )
}
