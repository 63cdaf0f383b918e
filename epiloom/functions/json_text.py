"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

from epiloom.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse ``fields``, such as ``"name: string"``, returning null unless ``text`` is exactly one JSON object.

    Spark ignores trailing content after the first value, so the text is parsed as the first of two array elements.
    """
    items = from_json(
        concat(lit("["), text, lit(",{}]")),
        f"array<struct<{fields}>>",
        _STRICT_JSON_OPTIONS,
    )
    return get(
        transform(array(items), lambda parsed: when(size(parsed) == 2, parsed[0])), 0
    )
