"""Tests for the mobility matrix, its wide formats and the coverage report."""

import csv
from datetime import date

import pytest
from epiloom.operators import coverage, matrix
from epiloom.plans import steps

DAY = date(2020, 10, 1)
B = 'B, "La"'


@pytest.fixture(scope="module")
def trips(frame):
    """Return deduplicated trips where C has no intra-province trip and D has no case data."""
    flows = [
        ("Á", "Á", 100),
        (B, B, 200),
        (B, B, 150),
        (B, "Á", 5),
        ("C", "Á", None),
        ("Á", B, 7),
        ("D", B, 4),
        ("Á", "C", 9),
    ]
    return matrix.deduplicate_trips(
        frame("province_flux", *((DAY, a, None, b, None, flux) for a, b, flux in flows))
    )


def test_matrix_is_sorted_in_code_point_order(spark, data_dir):
    keys = [
        (row.province, row.date, row.origin)
        for row in steps.sorted_matrix_rows(spark, data_dir).collect()
    ]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("counts", "labels"),
    [
        ([3, 3, 2], ["a: 3 ", "b: 3 ", "c: 2 *"]),
        ([1, 2, 3, 4], ["a: 1 *", "b: 2 *", "c: 3 *", "d: 4 *"]),
    ],
)
def test_coverage_flags_counts_that_differ_from_exact_median(frame, counts, labels):
    report = coverage.build_coverage_report(
        frame("province string, n_rows bigint", *zip("abcd", counts))
    )
    assert sorted(row.label for row in report.collect()) == labels
