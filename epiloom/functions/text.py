"""Helpers for fuzzy matching of place names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    transform,
    trim,
    xxhash64,
)
from pyspark.sql.types import StringType

from epiloom.functions.columns import ColumnOrName, as_column


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip its accents and surrounding spaces."""
    decomposed = arrow_udf(_decompose_unicode, StringType())(name)
    return trim(lower(regexp_replace(decomposed, r"\p{M}", "")))


def deletion_keys(text: ColumnOrName) -> Column:
    """Hash the text and each of its single-character deletions. Strings one edit apart share a key."""
    text = as_column(text)
    positions = sequence(lit(1), length(text) + 1)
    keys = transform(
        positions, lambda position: xxhash64(overlay(text, lit(""), position, 1))
    )
    return array_distinct(keys)


def _decompose_unicode(texts: pa.Array) -> pa.Array:
    """Apply canonical Unicode decomposition (NFD), for which Spark has no built-in function."""
    return pc.utf8_normalize(texts, "NFD")
