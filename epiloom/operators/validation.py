"""Data quality checks that validate raw tables before a build and report the failing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    least,
    lit,
    struct,
    try_add,
    when,
    xxhash64,
)

from epiloom.functions.columns import any_of
from epiloom.functions.dates import parse_day_first_date, iso_date
from epiloom.functions.numbers import is_finite, sum_or_zero
from epiloom.sources.tables import CASE_COUNTS
from epiloom.workspace import materialize


@dataclass(frozen=True)
class AuditResult:
    """Validation results for one table.

    ``failures`` contains the table's columns, the violated ``rule``, and the number of input rows that
    each record represents (``copies``). A row that violates several rules appears once per rule.
    """

    table: str
    rows: DataFrame
    rules: Sequence[str]
    failures: DataFrame

    def report(self) -> DataFrame:
        """Return the number of checked and failed rows per rule, including rules with no failures."""
        failure_counts = [
            sum_or_zero(when(col("rule") == rule, col("copies"))).alias(rule)
            for rule in self.rules
        ]
        n_checked = self.rows.agg(F.count("*")).scalar()
        by_rule = self.failures.agg(*failure_counts).unpivot(
            [], list(self.rules), "rule", "n_failed"
        )
        return by_rule.select(
            lit(self.table).alias("table_name"),
            "rule",
            n_checked.alias("n_checked"),
            "n_failed",
        )


def audit_cases(cases: DataFrame, codes: DataFrame) -> AuditResult:
    """Validate the daily case feed."""
    total, *components = counts = [col(name) for name in CASE_COUNTS]
    has_null_count = any_of(count.isNull() for count in counts)
    rules = {
        "unknown_code": col("code_listed").isNull(),
        "bad_case_date": iso_date("case_date").isNull(),
        "null_count": has_null_count,
        "negative_count": least(*counts) < 0,
        "total_mismatch": ~has_null_count
        & ~total.eqNullSafe(reduce(try_add, components)),
    }
    return _apply_rules("daily_cases", cases, rules, code=codes.select("code"))


def audit_trips(feed: DataFrame, provinces: DataFrame) -> AuditResult:
    """Validate the trip feed."""
    rules = {
        "null_trip_date": col("trip_date").isNull(),
        "unknown_endpoint": col("province_origin_listed").isNull()
        | col("province_destination_listed").isNull(),
        "bad_flux": col("flux").isNull() | (col("flux") < 0) | ~is_finite("flux"),
    }
    valid_names = provinces.select("province")
    audit = _apply_rules(
        "province_flux",
        feed,
        rules,
        province_origin=valid_names,
        province_destination=valid_names,
    )
    duplicates = find_duplicate_rows(
        feed, ["trip_date", "province_origin", "province_destination"]
    )
    failures = audit.failures.unionByName(
        duplicates.withColumn("rule", lit("repeated_trip"))
    )
    return replace(audit, rules=[*rules, "repeated_trip"], failures=failures)


def audit_snapshots(snapshots: DataFrame, municipalities: DataFrame) -> AuditResult:
    """Validate the municipal snapshots."""
    rules = {
        "unknown_municipality": col("codigo_listed").isNull(),
        "bad_fecha": parse_day_first_date("fecha").isNull(),
    }
    return _apply_rules(
        "municipal_cases", snapshots, rules, codigo=municipalities.select("codigo")
    )


def find_duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return all but one row per non-null key, with identical rows collapsed and counted in ``copies``.

    Only key hashes are shuffled to find candidate duplicates, which are then compared exactly. Both
    steps use aggregations because ``row_number`` would sort all rows of a skewed key in one task.
    """
    hashed = df.dropna(subset=keys).withColumn("key_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter(col("count") > 1)
    )
    candidates = hashed.join(duplicate_hashes, "key_hash", "left_semi")
    distinct_rows = materialize(
        candidates.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    non_key_values = struct(*(name for name in df.columns if name not in keys))
    retained = distinct_rows.groupBy(*keys).agg(F.max(non_key_values).alias("kept"))
    n_duplicates = col("copies") - (non_key_values == col("kept")).cast("long")
    return (
        distinct_rows.join(retained, keys)
        .select(*df.columns, n_duplicates.alias("copies"))
        .filter(col("copies") > 0)
    )


def _apply_rules(
    table: str, df: DataFrame, rules: Mapping[str, Column], **allowed_values: DataFrame
) -> AuditResult:
    """Flag each named column's matches in ``allowed_values`` as ``<column>_listed``, then apply row-level rules."""
    flagged = df
    for name, values in allowed_values.items():
        flagged = flagged.join(
            values.distinct().toDF(name).withColumn(f"{name}_listed", lit(True)),
            name,
            "left",
        )
    failed_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    failures = flagged.filter(any_of(rules.values())).select(
        *df.columns,
        explode(failed_rules).alias("rule"),
        lit(1).cast("long").alias("copies"),
    )
    return AuditResult(table, df, list(rules), failures)
