"""Tests for the province panel and weekly means, using small hand-calculated examples."""

import logging
import math
from datetime import date

import pytest

from epiloom.errors import DataQualityError
from epiloom.operators import cases, census, dashboard
from epiloom.operators.panel import build_province_panel
from epiloom.plans.inputs import Inputs

AREA_SCHEMA = "province_id bigint, province string, region_id bigint, region string, population bigint"


@pytest.fixture(scope="module")
def codes(frame):
    return frame("code string, province_id bigint", ("NA", 31), ("NC", 31))


@pytest.fixture(scope="module")
def panel(frame, codes):
    reports = [
        ("NA", 2, 0),
        ("NA", 3, 0),
        ("NA", 4, 1),
        ("NC", 4, 1),
        ("NA", 5, 1),
        ("NA", 6, None),
        ("NA", 7, 0),
    ]
    reports += [("NA", 8, 2), ("NA", 23, 10)]
    feed = frame(
        "daily_cases",
        *(
            (code, f"2020-03-{day:02d}", 99, pcr, 0, 0, 0, 0)
            for code, day, pcr in reports
        ),
    )
    return build_province_panel(
        cases.aggregate_daily_pcr(cases.parse_case_dates(feed), codes),
        frame(AREA_SCHEMA, (31, "N", 15, "R", 200_000)),
    )


def test_cumulative_cases_growth_and_incidence(panel):
    rows = panel.orderBy("date").collect()
    assert [row.cases_acc for row in rows] == [0, 0, 2, 3, 3, 3, 5, 15]
    assert [row.cases_inc for row in rows] == [
        0,
        0,
        math.inf,
        50,
        0,
        0,
        66.66666666666667,
        200,
    ]
    assert [row.incidence_7 for row in rows] == [0, 0, 0, 0, 0, 0, 2, 7]
    assert {row.incidence_14 for row in rows} == {0}


def test_weeks_without_reports_have_null_metrics(panel):
    weeks = [
        tuple(row)[2:]
        for row in dashboard.aggregate_region_weekly(panel)
        .orderBy("week_end")
        .collect()
    ]
    assert weeks == [
        (date(2020, 3, 8), 5 / 7, 16 / 7, math.inf, 2 / 7, 0),
        (date(2020, 3, 15), *[None] * 5),
        (date(2020, 3, 22), *[None] * 5),
        (date(2020, 3, 29), 10, 15, 200, 7, 0),
    ]


def test_region_series_selects_metric_by_label(panel):
    weekly = dashboard.aggregate_region_weekly(panel)
    series = dashboard.region_series(weekly, ["cases new (pcr)"]).first()
    assert [point.value for point in series.points] == [5 / 7, None, None, 10]
    with pytest.raises(ValueError, match="Unknown metric 'Casos'"):
        dashboard.region_series(weekly, ["Casos"])


@pytest.mark.parametrize(
    ("code", "day", "message"),
    [
        ("ZZ", "2020-03-02", "Unknown province code 'ZZ'"),
        (None, "2020-03-02", "Unknown province code None"),
        ("NA", "02/03/2020", "Bad case date '02/03/2020'"),
    ],
)
def test_strict_mode_reports_invalid_value(frame, codes, code, day, message):
    valid_row = ("NC", "2020-03-02", 1, 1, 0, 0, 0, 0)
    cases.require_valid_cases(frame("daily_cases", valid_row), codes)
    with pytest.raises(DataQualityError, match=message):
        cases.require_valid_cases(
            frame("daily_cases", valid_row, (code, day, *valid_row[2:])), codes
        )


def test_province_population_for_selected_year(frame):
    raw = frame(
        "province_census",
        ("Total", "Total", 2019, "1.434.567"),
        ("02 A", "Total", 2019, "1.234.567"),
        ("31 N", "Total", 2019, "200.000"),
        ("31 N (provisional)", "Total", 2019, "199.999"),
        ("31 N", "Mujeres", 2019, "301.000"),
        ("31 N", "Total", 2018, "199.000"),
        ("05 B", "Total", 2019, ".."),
        ("C", "Total", 2019, "5"),
    )
    assert dict(census.get_province_population(raw).collect()) == {
        2: 1_234_567,
        31: 200_000,
    }
    assert dict(census.get_province_population(raw, 2018).collect()) == {31: 199_000}
    unparseable = census.get_unparseable_totals(raw).select("provincias", "reason")
    assert dict(unparseable.collect()) == {"05 B": "bad_total", "C": "bad_province_id"}


def test_panel_is_independent_of_row_order_and_partitioning(spark, data_dir):
    inputs = Inputs.read(spark, data_dir)
    shuffled = Inputs(lambda name: inputs.table(name).repartition(7))
    assert sorted(shuffled.panel.collect()) == sorted(inputs.panel.collect())
