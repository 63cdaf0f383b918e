"""Tests for column expressions, compared with plain Python reference results."""

import csv
import io
import math
import re
import unicodedata
from datetime import date, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from epiloom.functions import dates, globe, numbers, text
from epiloom.operators.ranking import compute_rank_counts

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a helper that evaluates an expression over a list of values in column ``x``."""
    return lambda column, data_type, values: [
        row[0] for row in frame(f"x {data_type}", *zip(values)).select(column).collect()
    ]


def parse_date_or_none(pattern: str, date_str: str) -> date | None:
    match = re.fullmatch(pattern, date_str, re.ASCII)
    try:
        return match and date(
            **{part: int(digits) for part, digits in match.groupdict().items()}
        )
    except ValueError:
        return None


@few_examples
@given(
    st.lists(
        st.from_regex(r" ?[0-9]{3,4}-[01]?[0-9]-[0-3]?[0-9][ T\n]?", fullmatch=True),
        min_size=30,
    )
)
@example(
    [
        "2020-02-29",
        "2021-02-29",
        "1900-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "",
    ]
)
def test_parses_only_valid_dates_in_exact_format(evaluate, date_strings):
    expected = [
        parse_date_or_none(r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", value)
        for value in date_strings
    ]
    assert evaluate(dates.iso_date("x"), "string", date_strings) == expected
    day_first = ["/".join(reversed(value.split("-"))) for value in date_strings]
    assert evaluate(dates.parse_day_first_date("x"), "string", day_first) == expected


def test_week_ends_on_sunday(evaluate):
    days = [date(2020, 12, 27) + timedelta(n) for n in range(9)]
    assert evaluate(dates.week_end("x"), "date", days) == [days[0]] + [days[7]] * 7 + [
        date(2021, 1, 10)
    ]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            numbers.leading_id,
            {
                "02 X": 2,
                " \t7\tY": 7,
                "15": 15,
                "3\u00a0Z": 3,
                "2X": None,
                "Total": None,
                "1" * 19: None,
            },
        ),
        (
            numbers.grouped_integer,
            {
                "1.234.567": 1234567,
                "0": 0,
                "..": None,
                "": None,
                "-1": None,
                "1 ": None,
                None: None,
            },
        ),
        (
            numbers.strict_integer,
            {
                "-07": -7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "+1": None,
                "1.0": None,
            },
        ),
        (
            numbers.strict_decimal,
            {"-1.50": -1.5, "2": 2.0, ".5": None, "1.": None, "1e3": None, "NaN": None},
        ),
    ],
)
def test_numbers_are_parsed_strictly(evaluate, parse, cases):
    assert evaluate(parse("x"), "string", list(cases)) == list(cases.values())


def test_division_by_zero_preserves_sign(evaluate):
    assert evaluate(numbers.signed_ratio("x", lit(0)), "bigint", [3, -3, 0, None]) == [
        math.inf,
        -math.inf,
        None,
        None,
    ]


def test_incidence_divides_first_and_rounds_half_to_even(evaluate):
    assert evaluate(
        numbers.rounded_incidence("x", lit(200_000)), "bigint", [1, 5, 15, -5, None]
    ) == [0, 2, 7, -2, 0]


def test_normalize_name_strips_accents_lowercases_and_trims(evaluate):
    names = [" ÁVILA ", unicodedata.normalize("NFD", "Coruña"), "a\tb\t", None]
    assert evaluate(text.normalize_name("x"), "string", names) == [
        "avila",
        "coruna",
        "a\tb\t",
        None,
    ]


def test_great_circle_distances_and_tile_coordinates(evaluate):
    distances = evaluate(
        globe.great_circle_km(lit(0), lit(0), lit(0), "x"), "double", [0.0, 90.0, 180.0]
    )
    assert distances == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi])
    assert evaluate(globe.tile_x("x", lit(6)), "double", [-200.0, 0.0, 180.0]) == [
        0,
        32,
        63,
    ]
    assert evaluate(globe.tile_y("x", lit(6)), "double", [90.0, 0.0, -90.0]) == [
        0,
        32,
        63,
    ]


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False) | st.sampled_from([1.0, 1.0001, 1.0002, -1.0]),
        min_size=30,
    )
)
def test_rank_counts_are_exact(frame, values):
    df = frame("g int, v double", *((1, value) for value in [*values, None]), (2, 0.5))
    for row in compute_rank_counts(df, ["g"], "v").filter("g = 1").collect():
        assert row.n_below == sum(value < row.v for value in values)
        assert row.n_above == sum(value > row.v for value in values)
