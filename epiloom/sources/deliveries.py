"""Parse delivered CSV files line by line so that a malformed line never fails the whole file.

The input is a table of ``file_name``, ``line_no`` and ``line_text``. Lines are not grouped by file;
only each file's header is joined in, so a large file can be parsed by multiple tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    size,
    try_element_at,
    when,
    zip_with,
)

from epiloom.functions.columns import all_of, any_of, first_matching_label
from epiloom.functions.dates import iso_date
from epiloom.functions.delimited import split_fields
from epiloom.functions.frames import with_column_evaluated_once
from epiloom.functions.numbers import strict_decimal, strict_integer
from epiloom.sources.tables import CASE_COUNTS

OK = "ok"
LINE_KEY = ["file_name", "line_no"]
REJECTED_SCHEMA = "file_name string, line_no bigint, status string, line_text string"

_PARSERS: dict[str, Callable[[str], Column]] = {
    "string": col,
    "date": iso_date,
    "bigint": strict_integer,
    "double": strict_decimal,
}


def _format_key_value(label: Column, cell: Column) -> Column:
    return concat(label, lit("="), cell)


@dataclass(frozen=True)
class Field:
    """A typed column and its source in the file: a header name or a 1-based position."""

    name: str
    type: str
    source: str | int


@dataclass(frozen=True)
class DeliveryFormat:
    """The file format of one feed, whose files land in the directory named ``kind``."""

    kind: str
    separator: str
    fields: tuple[Field, ...]
    keeps_extras: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema of the valid rows."""
        columns = [
            "file_name string",
            "line_no bigint",
            *(f"{field.name} {field.type}" for field in self.fields),
        ]
        return ", ".join(columns + ["extras array<string>"] * self.keeps_extras)

    def lines(self, landed: DataFrame) -> DataFrame:
        """Filter the landed lines to files in this format's directory."""
        return landed.filter(col("file_name").startswith(f"{self.kind}/"))

    def parse(
        self,
        landed: DataFrame,
        format_extra: Callable[[Column, Column], Column] = _format_key_value,
    ) -> DataFrame:
        """Return each non-empty data line with its ``status``, typed values (null if invalid) and ``line_text``.

        ``format_extra`` builds an ``extras`` entry from the header name and raw value of an undeclared column.
        """
        lines = self.lines(landed).withColumn(
            "text", regexp_replace("line_text", r"\r\z", "")
        )
        data_df = lines.filter((col("line_no") > 1) & (col("text") != ""))
        if self._labels:
            data_df = data_df.join(self._headers(lines), "file_name", "left")
        data_df = with_column_evaluated_once(
            data_df, "cells", split_fields("text", self.separator)
        )
        data_df = data_df.withColumns(
            {f"{field.name}_text": self._cell(field) for field in self.fields}
        )
        data_df = data_df.withColumns(
            {
                field.name: _PARSERS[field.type](f"{field.name}_text")
                for field in self.fields
            }
        )
        values = {field.name: col(field.name) for field in self.fields}
        if self.keeps_extras:
            values["extras"] = self._extras(format_extra)
        output_columns = [
            when(col("status") == OK, value).alias(name)
            for name, value in values.items()
        ]
        return with_column_evaluated_once(data_df, "status", self._status()).select(
            *LINE_KEY, "status", *output_columns, "line_text"
        )

    @property
    def _labels(self) -> list[str]:
        return [field.source for field in self.fields if isinstance(field.source, str)]

    def _headers(self, lines: DataFrame) -> DataFrame:
        """Return the headers that contain all required columns, with the ``positions`` of those columns."""
        header = split_fields(regexp_replace("text", r"\A\uFEFF", ""), self.separator)
        headers = with_column_evaluated_once(
            lines.filter(col("line_no") == 1), "header", header
        )
        positions = [
            array_position("header", label).cast("int") for label in self._labels
        ]
        valid_headers = headers.filter(all_of(position > 0 for position in positions))
        return valid_headers.select(
            "file_name", "header", array(*positions).alias("positions")
        )

    def _cell(self, field: Field) -> Column:
        by_name = isinstance(field.source, str)
        position = (
            col("positions")[self._labels.index(field.source)]
            if by_name
            else lit(field.source)
        )
        return nullif(try_element_at("cells", position), lit(""))

    def _status(self) -> Column:
        error_conditions = (
            {"bad_header": col("header").isNull()} if self._labels else {}
        )
        expected_field_count = size("header") if self._labels else lit(len(self.fields))
        error_conditions["bad_shape"] = col("cells").isNull() | (
            size("cells") != expected_field_count
        )
        if date_columns := [
            field.name for field in self.fields if field.type == "date"
        ]:
            error_conditions["bad_date"] = any_of(
                col(name).isNull() for name in date_columns
            )
        numeric_columns = [
            field.name for field in self.fields if field.type in ("bigint", "double")
        ]
        error_conditions["bad_number"] = any_of(
            col(f"{name}_text").isNotNull() & col(name).isNull()
            for name in numeric_columns
        )
        return first_matching_label(error_conditions, OK)

    @staticmethod
    def _extras(format_extra: Callable[[Column, Column], Column]) -> Column:
        pairs = zip_with("header", "cells", format_extra)
        return F.filter(pairs, lambda _, index: ~array_contains("positions", index + 1))


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed.filter(col("status") == OK).drop("status", "line_text")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their status and raw text."""
    return parsed.filter(col("status") != OK).select(*LINE_KEY, "status", "line_text")


CASES = DeliveryFormat(
    "cases",
    ",",
    (
        Field("code", "string", 1),
        Field("date", "date", 2),
        *(
            Field(name, "bigint", position)
            for position, name in enumerate(CASE_COUNTS, start=3)
        ),
    ),
)
FLUX = DeliveryFormat(
    "flux",
    ",",
    (
        Field("date", "date", 1),
        Field("origin", "string", "province origin"),
        Field("origin_id", "bigint", "province id origin"),
        Field("destination", "string", "province destination"),
        Field("destination_id", "bigint", "province id destination"),
        Field("flux", "double", "flux"),
    ),
)
MUNICIPAL = DeliveryFormat(
    "municipal",
    ";",
    (
        *(
            Field(label.lower(), "string", label)
            for label in ("Fecha", "Codigo", "Municipio")
        ),
        *(
            Field(label.lower(), "bigint", label)
            for label in ("Activos", "Curados", "Casos", "Fallecidos")
        ),
    ),
    keeps_extras=True,
)
DELIVERIES = (CASES, FLUX, MUNICIPAL)
