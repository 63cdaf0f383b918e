"""Tests for municipal rates, the placeholder row and map layers."""

import math
from datetime import date

import pytest

from epiloom.operators import dashboard, municipal


@pytest.fixture(scope="module")
def municipalities(frame):
    census = frame(
        "municipal_census",
        ("39014", "Town", "Total", 2019, 1000),
        ("01001", "Empty", "Total", 2019, 0),
    )
    return municipal.select_municipalities(census)


def test_rates_and_placeholder(frame, municipalities):
    snapshots = frame(
        "municipal_cases",
        ("08/03/2020", "39014", "TOWN", 1, 3, 5, 1),
        ("09/02/2020", "01001", "EMPTY", 0, 0, 2, 0),
        ("01/01/2020", "1001", "LOST ZERO", 0, 0, 2, 0),
    )
    rates = municipal.add_placeholder(
        municipal.municipal_rates(snapshots, municipalities)
    )
    assert [tuple(row) for row in rates.orderBy("codigo").collect()] == [
        ("09/02/2020", "01001", 0, 0, 2, 0, "Empty", 0, math.inf, math.inf),
        ("09/02/2020", "39000", 0, 0, 0, 0, "Comunidad Campoo-Cabuerniga", 0, 0, 0),
        ("08/03/2020", "39014", 1, 3, 5, 1, "Town", 1000, 0.005, 500),
    ]

    features = [(i, code, None) for i, code in enumerate(["39014", "39000", "01001"])]
    layer = dashboard.build_map_layers(
        rates,
        frame("feature_id bigint, code string, geometry_json string", *features),
        ["Curados"],
    )
    layer_values = {
        row.codigo: (row.snapshot_date, row.metric_value) for row in layer.collect()
    }
    assert layer_values == {
        "39014": (date(2020, 3, 8), 3),
        "39000": (date(2020, 3, 8), 0),
    }


def test_placeholder_is_added_to_empty_input(frame, municipalities):
    empty_rates = municipal.municipal_rates(frame("municipal_cases"), municipalities)
    (row,) = municipal.add_placeholder(
        empty_rates, municipal.Placeholder("00000", "Lake")
    ).collect()
    assert (row.fecha, row.codigo, row.municipality) == (None, "00000", "Lake")
