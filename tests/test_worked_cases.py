"""Tests of jobs on small synthetic tables against hand-computed results, covering ties, gaps and nulls."""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from epiloom.models.reproduction import serial_interval
from epiloom.plans.catalog import JOBS, STEPS
from tests.odd_rows import make_polygon, make_square_ring
from tests.small_country import (
    cases,
    day,
    day_number,
    make_cases_for_incidences,
    make_province_tables,
    make_revision,
    make_snapshot,
    trips,
    write_tables,
)

INF = math.inf
FROM_MONDAY = f"date >= '{day(0)}'"


class Case(NamedTuple):
    """Input ``tables`` and ``expected`` rows after applying ``where`` and selecting ``columns``; dates are day offsets."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    where: str = "true"
    columns: tuple[str, ...] = ("*",)


def feature(feature_id: int, code: str, *rings: list) -> tuple:
    return feature_id, f'{{"COD_INE": "{code}"}}', make_polygon(*rings)


# Municipalities 1-4 are adjacent in a row and 3 has zero population; 5 touches 1 only at a corner; 6 has no geometry.
MUNICIPAL_TABLES = {
    "municipal_census": [
        (f"0100{n}", "Town", "Total", 2019, population)
        for n, population in enumerate([1000, 3000, 0, 1000, 1000, 4000], 1)
    ],
    "municipal_cases": [
        make_snapshot(f"0100{n}", 0, count)
        for n, count in enumerate([6, 18, 9, 3, 0, 0], 1)
    ],
    "municipal_boundaries": [
        *(feature(n, f"0100{n}", make_square_ring(n, 0)) for n in (1, 2, 3, 4)),
        feature(5, "01005", make_square_ring(0, 1)),
        feature(6, "01002", make_square_ring(2, 0)[::-1]),
    ],
}
REVISION_TABLES = {
    "daily_cases": [
        *cases("A", {0: 4, 1: None, 7: 1}),
        *cases("A", {0: 6}),
        *cases("B", {-8: 50}),
    ],
    "case_revisions": [
        make_revision(2, 7, "A", 0, 99),
        make_revision(3, 7, "A", 0, 12),
        make_revision(3, 7, "A", 0, 12),
        make_revision(1, 9, "A", 0, 12),
        make_revision(4, 14, "A", 0, 77, withdrawn=True),
        make_revision(5, 14, "B", 6, 3),
        make_revision(6, 7, "B", 8, None),
    ],
}
HIGH_AND_LOW_INCIDENCE_CASES = [
    *make_cases_for_incidences("A", {0: 400, 1: 100}),
    *make_cases_for_incidences("B", {0: 100, 1: 0}),
    *make_cases_for_incidences("C", {1: 50}),
]

CASES = {
    "census_trends": Case(
        {
            "province_census": [
                ("01 A", "Total", 2017, "1.000"),
                ("01 A", "Total", 2017, "900"),
                ("01 A", "Hombres", 2017, "400"),
                ("01 A", "Mujeres", 2017, "600"),
                ("01 A", "Total", 2018, "1.500"),
                ("01 A", "Mujeres", 2018, ".."),
                ("01 A", "Total", 2020, "0"),
                ("01 A", "Hombres", 2020, "1"),
                ("01 A", "Mujeres", 2020, "1"),
                ("Total", "Total", 2017, "5"),
            ]
        },
        [
            (1, 2017, 1000, 400, 600, 0.6, None, True),
            (1, 2018, 1500, None, None, None, 1.5, None),
            (1, 2020, 0, 1, 1, None, None, False),
        ],
    ),
    "cases_by_technique": Case(
        {
            "daily_cases": [
                ("D", str(day(0)), 0, None),
                ("D", str(day(2)), 5, 3),
                ("D", str(day(2)), 3, -1),
                ("D", str(day(3)), 4, 1),
            ]
        },
        [
            (4, 0, "pcr", 0, 0, 0, None),
            (4, 2, "pcr", 2, 2, INF, 0.25),
            (4, 3, "pcr", 1, 3, 50, 0.25),
        ],
        "technique = 'pcr'",
    ),
    "calendar_incidence": Case(
        {"daily_cases": cases("A", {0: 5, 7: 2, 14: 1})},
        [
            (1, 5, False, 0, 0, 0, 1),
            (1, 6, False, 0, 5, 0, 1),
            (1, 7, True, 2, 2, 0, 2),
            (1, 13, False, 0, 2, 7, 2),
            (1, 14, True, 1, 1, 3, 2),
        ],
        f"datediff(date, '{day(0)}') IN (5, 6, 7, 13, 14, 15)",
    ),
    "hierarchy_incidence": Case(
        {
            "daily_cases": [
                *cases("A", {0: 6, 14: 3}),
                *cases("B", {13: 2}),
                *cases("C", {0: 3}),
                *cases("D", {0: 99}),
            ]
        },
        [
            ("region", 1, 0, 1, 200_000, 6, 6, 3),
            ("region", 1, 13, 1, 200_000, 2, 8, 4),
            ("region", 1, 14, 1, 200_000, 3, 5, 2.5),
            ("region", 2, 0, 1, 100_000, 3, 3, 3),
            ("country", 0, 0, 2, 300_000, 9, 9, 3),
            ("country", 0, 13, 1, 300_000, 2, 11, 11 / 3),
            ("country", 0, 14, 1, 300_000, 3, 5, 5 / 3),
        ],
    ),
    "alert_level_spells": Case(
        {
            "daily_cases": make_cases_for_incidences(
                "A", {0: 24, 1: 25, 9: 49, 10: 250, 11: -3}
            )
        },
        [
            (1, -100, 0, 0, 14, 24, None, False),
            (1, 1, 9, 1, 2, 49, 0, False),
            (1, 10, 10, 4, 1, 250, 1, False),
            (1, 11, 11, 0, 1, -3, 4, True),
        ],
    ),
    "daily_incidence_rank": Case(
        {
            "daily_cases": [
                *make_cases_for_incidences("A", {0: 9, 7: 1}),
                *make_cases_for_incidences("B", {0: 5, 7: 8}),
                *make_cases_for_incidences("C", {0: 9, 8: 2}),
            ]
        },
        [
            (1, 0, 9, 1, 1, None),
            (2, 0, 5, 3, 2, None),
            (3, 0, 9, 1, 1, None),
            (1, 7, 1, 2, 2, -1),
            (2, 7, 8, 1, 1, 2),
            (3, 8, 2, 1, 1, None),
        ],
        FROM_MONDAY,
    ),
    "doubling_time": Case(
        {
            "daily_cases": [
                *cases("A", {n: 1 if n < 7 else 4 for n in [*range(14), 15]}),
                *cases("B", {n: 2 if n < 7 else 1 for n in range(14)}),
                *cases("C", dict.fromkeys(range(14), 0)),
            ]
        },
        [
            (1, 13, 28, 7, 4, 3.5, "rising"),
            (2, 13, 7, 14, 0.5, -7, "falling"),
            (3, 13, 0, 0, None, None, "flat"),
        ],
    ),
    "wave_peaks": Case(
        {
            "daily_cases": [
                *make_cases_for_incidences(
                    "A", {0: 300, 1: 300, 21: 200, 30: 40, 35: 40, 50: 100, 72: 120}
                ),
                *make_cases_for_incidences("B", {0: 99}),
            ]
        },
        [
            (1, 1, 0, 300, None, None),
            (1, 2, 50, 100, 30, 40),
            (1, 3, 72, 120, None, None),
        ],
    ),
    "case_spikes": Case(
        {
            "daily_cases": [
                *cases("A", {n: 2 + 4 * (n % 2) for n in range(14)} | {17: 25}),
                *cases("B", dict.fromkeys(range(14), 3) | {14: 13, 15: -8}),
                *cases("C", {0: 0, 1: 999}),
            ]
        },
        [(1, 17, 25, 4, 2, 10.5, 3), (2, 15, -8, 3, 0, -11, 0)],
    ),
    "growth_rate_fit": Case(
        {
            "daily_cases": [
                *cases("A", {n: 2**n - 1 for n in range(12) if n != 4}),
                *cases("B", dict.fromkeys(range(10), -5)),
                *cases("C", dict.fromkeys(range(9), 1)),
            ]
        },
        [(1, 13, 11, 2, 2**13, 2**20), (2, 13, 10, 1, 1, 1)],
    ),
    "matrix_row_loss": Case(
        {
            "daily_cases": [
                *cases("A", dict.fromkeys(range(4), 1)),
                *cases("B", {0: 1}),
            ],
            "province_flux": trips(
                (0, "AA", None),
                (0, "BA", -1),
                (0, "AB", 1),
                (1, "AA", 1),
                (1, "BA", 1),
                (2, "AA", 1),
                (2, [None, "A"], 1),
            ),
        },
        [
            ("B", 0, False, True, True, "no_internal_trip"),
            ("A", 1, True, True, False, "no_origin_incidence"),
            ("A", 2, True, False, False, "no_inbound_trip"),
            ("A", 3, False, False, False, "no_internal_trip"),
        ],
    ),
    "reporting_gaps": Case(
        {
            "daily_cases": [
                *cases("A", {0: 1, 3: None, 4: 0, 9: 1}),
                *cases("D", {2: 1}),
                *cases("?", {20: 1}),
            ]
        },
        [
            (1, 1, 2, 2, "inner"),
            (1, 5, 8, 4, "inner"),
            (2, 0, 9, 10, "never"),
            (3, 0, 9, 10, "never"),
            (4, 0, 1, 2, "leading"),
            (4, 3, 9, 7, "trailing"),
        ],
    ),
    "resolve_trip_names": Case(
        make_province_tables({"Ávila": 1, "Lugo": 1, "Luga": 1})
        | {
            "province_flux": [
                (None, " AVILA", None, "Lugo", 3),
                (None, "Avla", 99, "Avla", None),
                (None, "Lug", 2, "Lug", 3),
                (None, "avila", 2, None, 1),
            ]
        },
        [
            (" AVILA", 1, "folded", 1, "Ávila"),
            ("Avla", 2, "edit", 1, "Ávila"),
            ("Lug", 2, "none", None, None),
            ("avila", 1, "id", 2, "Lugo"),
        ],
    ),
    "municipal_province_check": Case(
        {
            "municipal_census": [
                (code, "Town", "Total", 2019, 1)
                for code in ("01001", "01002", "77001", "001")
            ],
            "municipal_cases": [
                make_snapshot("01001", 0, 1),
                make_snapshot("01001", 40, 5),
                make_snapshot("01002", 40, 7),
                make_snapshot("77001", 40, 2),
                make_snapshot("001", 40, 2),
            ],
            "daily_cases": cases("A", {1: 4, 2: 6, 41: 50}),
        },
        [
            (1, 0, 1, 1, None, None, None),
            (1, 40, 2, 12, 2, 10, 2),
            (77, 40, 1, 2, None, None, None),
        ],
    ),
    "revision_impact": Case(
        {
            "daily_cases": [
                *make_cases_for_incidences("A", {0: 10, 1: 15}),
                *cases("B", {0: 1, 1: 2}),
            ],
            "case_revisions": [
                make_revision(1, 7, "A", 0, 12),
                make_revision(2, 7, "B", 0, 1, True),
                make_revision(3, 7, "C", 5, None),
            ],
        },
        [
            (1, 0, "changed", 10, 12, 10, 12),
            (1, 1, "changed", 5, 5, 15, 17),
            (2, 0, "removed", 1, None, 0, None),
            (3, 5, "added", None, 0, None, 0),
        ],
    ),
    "case_version_history": Case(
        REVISION_TABLES,
        [
            ("A", 0, 1, 3, False, 12, 7, 14),
            ("A", 0, 2, 4, True, None, 14, None),
            ("B", 6, 1, 5, False, 3, 14, None),
            ("B", 8, 1, 6, False, None, 7, None),
        ],
    ),
    "cases_as_published": Case(
        REVISION_TABLES,
        [
            (7, "A", 12, 0),
            (9, "A", 13, 1),
            (14, "A", 1, 1),
            (7, "B", 0, 3),
            (9, "B", 0, 3),
            (14, "B", 3, 3),
        ],
    ),
    "revision_delay_profile": Case(
        REVISION_TABLES,
        [(-1, 1, 0, 0, 0, 0, 0), (1, 2, 2, 0, 5, 5, 5 / 17), (2, 1, 0, 1, -12, 12, 1)],
    ),
    "municipal_new_cases": Case(
        MUNICIPAL_TABLES
        | {
            "municipal_cases": [
                make_snapshot("01001", 20, 5),
                make_snapshot("01001", 20, 4),
                make_snapshot("01001", 25, None),
                make_snapshot("01001", 30, 3),
                make_snapshot("01003", 0, 1),
                make_snapshot("01003", 2, 4),
                make_snapshot("1001", 0, 1),
            ]
        },
        [
            ("01001", 20, 5, None, None, None),
            ("01001", 30, 3, 10, -2, -20),
            ("01003", 0, 1, None, None, None),
            ("01003", 2, 4, 2, 3, None),
        ],
    ),
    "municipal_neighbours": Case(
        MUNICIPAL_TABLES,
        [
            (f"0100{a}", f"0100{b}", 1)
            for a, b in [(1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (4, 3)]
        ],
    ),
    "smoothed_municipal_rates": Case(
        MUNICIPAL_TABLES,
        [
            ("01001", 1, 600, 24, 4000, 600),
            ("01002", 1, 600, 24, 4000, 600),
            ("01004", 0, 300, 3, 1000, 300),
            ("01005", 0, 0, 0, 1000, 0),
            ("01006", 0, 0, 0, 4000, 0),
        ],
    ),
    "municipal_hotspots": Case(
        MUNICIPAL_TABLES,
        [
            ("01001", 2, 600, (10 / 3) ** 0.5, "none"),
            ("01002", 2, 600, (10 / 3) ** 0.5, "none"),
            ("01004", 1, 300, 0, "none"),
            ("01005", 1, 0, -(1.25**0.5), "none"),
            ("01006", 1, 0, -(1.25**0.5), "none"),
        ],
    ),
    "hotspot_clusters": Case(
        MUNICIPAL_TABLES
        | {
            "municipal_cases": [
                *MUNICIPAL_TABLES["municipal_cases"],
                make_snapshot("01004", 1, 4),
            ]
        },
        [
            ("01001", "01001", 2, 24, 4000),
            ("01002", "01001", 2, 24, 4000),
            ("01004", "01004", 1, 4, 1000),
        ],
    ),
    "municipal_density": Case(
        MUNICIPAL_TABLES
        | {
            "municipal_boundaries": [
                feature(
                    1,
                    "01001",
                    [[0, -1], [4, -1], [4, 1], [0, 1], [0, -1]],
                    make_square_ring(0.5, -0.5),
                ),
                feature(2, "99999", make_square_ring(0, 59.5)[::-1]),
                feature(3, "01002", [[0, 0], [1, 1], [2, 2], [0, 0]]),
            ]
        },
        [
            ("01001", 15 / 7, 0, 7 * 111.195**2, 1000, 1000 / 7 / 111.195**2),
            ("99999", 0.5, 60, 111.195**2 / 2, None, None),
            ("01002", None, None, None, 3000, None),
        ],
    ),
    "province_risk_map": Case(
        {
            "municipal_boundaries": [
                feature(n, f"0{n}001", make_square_ring(n, 0)) for n in (1, 2, 4, 9)
            ],
            "daily_cases": HIGH_AND_LOW_INCIDENCE_CASES,
            "province_flux": trips((0, "AB", 500)),
        },
        [
            (1, 1, 100, 2, None, None),
            (2, 1, 0, 0, 0, 2),
            (4, None, None, None, None, None),
        ],
        columns=(
            "province_id",
            "incidence_date",
            "incidence_14",
            "alert_level",
            "risk_date",
            "risk_100k",
        ),
    ),
    "merge_flux_sources": Case(
        {
            "province_flux": trips(
                (0, "AB", 30), (0, "AB", 10), (1, "AB", -1), (0, "BA", 8)
            ),
            "survey_flux": trips(
                (0, "AB", 10), (1, "AB", 4), (0, "BA", 0), (0, "BB", 5)
            ),
        },
        [
            (0, "A", "B", 30, 10, 30, "main"),
            (1, "A", "B", None, 4, 12, "survey"),
            (0, "B", "A", 8, 0, 8, "main"),
            (0, "B", "B", None, 5, 5, "survey"),
        ],
    ),
    "mobility_balance": Case(
        {
            "province_flux": trips(
                (0, "AA", 30),
                (0, "AB", 10),
                (0, "AB", 2),
                (0, "?A", 0),
                (0, "BA", None),
            )
        },
        [
            ("A", 0, 0, 10, 30, 1, 1, -10, 0.75),
            ("B", 0, 10, 0, 0, 1, 0, 10, None),
            ("?", 0, 0, 0, 0, 0, 1, 0, None),
        ],
    ),
    "mobility_baseline_index": Case(
        {
            "province_flux": trips(
                (0, "AA", 4),
                (0, "AB", 6),
                (21, "AB", 30),
                (28, "AB", 5),
                (29, "AB", 5),
                (27, "BA", 0),
            )
        },
        [
            ("A", 0, 10, 20, 50),
            ("A", 21, 30, 20, 150),
            ("A", 28, 5, 20, 25),
            ("A", 29, 5, None, None),
            ("B", 27, 0, 0, None),
        ],
    ),
    "region_flow_matrix": Case(
        {
            "province_flux": trips(
                (0, "AC", 1),
                (6, "AC", 2),
                (6, "BD", 3),
                (0, "AB", 2),
                (0, "AA", 9),
                (0, "A?", 9),
                (7, "AC", 0),
                (21, "AC", 4),
            )
        },
        [
            (6, 1, 2, 6, 2, 0.75, None),
            (6, 1, 1, 2, 1, 0.25, None),
            (13, 1, 2, 0, 1, None, 6),
            (27, 1, 2, 4, 1, 1, None),
        ],
    ),
    "import_risk": Case(
        {
            "daily_cases": HIGH_AND_LOW_INCIDENCE_CASES,
            "province_flux": trips(
                (0, "AC", 1000),
                (0, "AC", 10),
                (0, "BC", 2000),
                (0, "DC", 500),
                (0, "CA", 700),
                (0, "AA", 900),
                (1, "AB", 0),
                (1, "BD", 50),
                (1, "AD", None),
            ),
        },
        [
            ("C", 0, 2, 3000, 6, 200, None, 6),
            ("B", 1, 1, 0, 0, None, 0, 0),
            ("D", 1, 1, 50, 0, 0, None, None),
        ],
    ),
    "top_risk_origins": Case(
        {
            "daily_cases": HIGH_AND_LOW_INCIDENCE_CASES,
            "province_flux": trips(
                (0, "AD", 200),
                (1, "AD", 200),
                (0, "BD", 2000),
                (1, "CD", 2000),
                (0, "CD", 9000),
                (1, "BA", 50),
            ),
        },
        [
            ("D", 6, 1, "B", 2, 0.5),
            ("D", 6, 2, "A", 1, 0.25),
            ("D", 6, 3, "C", 1, 0.25),
        ],
    ),
    "trips_last_known_incidence": Case(
        {
            "daily_cases": HIGH_AND_LOW_INCIDENCE_CASES,
            "province_flux": trips(
                *((n, "CA", 5) for n in (0, 1, 15, 16)), (1, "CC", 5)
            ),
        },
        [
            (0, "C", "A", 5, None, None, None, None),
            (1, "C", "A", 5, 1, 0, 50, 50),
            (15, "C", "A", 5, 1, 14, 50, 50),
            (16, "C", "A", 5, None, None, None, None),
        ],
    ),
    "risk_case_lag_correlation": Case(
        {
            "daily_cases": [
                *make_cases_for_incidences("A", {0: 100, 1: 200, 2: 300}),
                *cases("B", {0: 4, 1: 4, 2: 4, 7: 1, 8: 3, 9: 2, 14: 1, 16: 2}),
            ],
            "province_flux": trips(*((n, "AB", 1000) for n in range(4))),
        },
        [(2, 0, 3, None), (2, 7, 3, 0.5), (2, 14, 2, None)],
    ),
    "mobility_around_alerts": Case(
        {
            "daily_cases": [
                *make_cases_for_incidences("A", {0: 250, 1: 300, 2: 249, 10: 260}),
                *make_cases_for_incidences("B", {0: 900}),
            ],
            "province_flux": trips(
                (-15, "AB", 99),
                (-14, "AB", 6),
                (-14, "AC", 4),
                (0, "AB", 8),
                (1, "AA", 99),
                (14, "AB", 2),
            ),
        },
        [
            (1, 0, 1, 10, 1, 2, 0.2),
            (1, 10, 1, 8, 1, 2, 0.25),
            (2, 0, 0, None, 0, None, None),
        ],
    ),
    "earliest_exposure": Case(
        {
            "daily_cases": [
                *make_cases_for_incidences("A", {0: 499, 1: 500}),
                *make_cases_for_incidences("B", {9: 600}),
                *make_cases_for_incidences("C", {6: 700}),
            ],
            "province_flux": trips(
                (1, "AD", 900),
                (2, "AD", 499),
                (3, "AD", 500),
                (3, "DB", 900),
                (5, "DB", 900),
                (6, "BC", 900),
                (4, "A?", 900),
            ),
        },
        [
            ("A", 1, 1, False),
            ("D", 3, None, True),
            ("B", 5, 9, True),
            ("C", 6, 6, False),
        ],
    ),
    "multi_hop_risk": Case(
        {
            "daily_cases": HIGH_AND_LOW_INCIDENCE_CASES,
            "province_flux": trips(
                (0, "AB", 5),
                (0, "BA", 7),
                (0, "CA", 99),
                (1, "AB", 1),
                (1, "BC", 3),
                (1, "AC", 1),
                (1, "CA", 0),
            ),
        },
        [
            (1, 0, 400, 250, 296.875),
            (2, 0, 100, 250, 203.125),
            (1, 1, 100, 100, 100),
            (2, 1, 0, 50, 50),
            (3, 1, 50, 37.5, 56.25),
        ],
        FROM_MONDAY,
    ),
    "calibrate_survey_flux": Case(
        {
            "province_flux": trips(
                (0, "AC", 10),
                (0, "AD", 20),
                (0, "BC", 30),
                (0, "BD", 40),
                (0, "AA", 5),
                (0, "AB", 5),
                (7, "AC", 9),
            ),
            "survey_flux": trips(
                (0, "AC", 1),
                (0, "AD", 2),
                (0, "BC", 3),
                (0, "BD", 6),
                (0, "AA", 5),
                (0, "AB", 0),
                (7, "AC", 2),
                (7, "BC", 2),
            ),
        },
        [
            (0, "A", "C", 1, 10, 12),
            (0, "A", "D", 2, 20, 18),
            (0, "B", "C", 3, 30, 28),
            (0, "B", "D", 6, 40, 42),
            (7, "A", "C", 2, 9, 9),
        ],
    ),
    # Constant case counts give R = 1. A daily growth factor g gives R = 1 / sum(weight / g^lag) (Euler-Lotka equation).
    "reproduction_number": Case(
        {
            "daily_cases": [
                *cases("A", dict.fromkeys(range(21), 10**7)),
                *cases("B", {n: round(1e7 * 1.1**n) for n in range(21)}),
                *cases("C", dict.fromkeys(range(21), 0)),
            ]
        },
        [
            (1, 20, 1),
            (
                2,
                20,
                1
                / sum(
                    weight / 1.1**lag for lag, weight in enumerate(serial_interval(), 1)
                ),
            ),
        ],
        columns=("province_id", "date", "r"),
    ),
    "cases_under_main_code": Case(
        {"daily_cases": [("NC", "NC"), ("NA", "x"), ("nc", None), (None, None)]},
        [("NA", "NC"), ("NA", "x"), ("nc", None), (None, None)],
        columns=("code", "case_date"),
    ),
    "display_labels": Case(
        MUNICIPAL_TABLES, [("title", "Covid Cases in Cantabria (05/10/2020)")]
    ),
}


def roughly(value):
    return (
        pytest.approx(value, rel=1e-6, abs=1e-9)
        if type(value) in (int, float)
        else value
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a result future per selected case. Cases run concurrently because query planning dominates small jobs."""

    def run_case(name: str, input_dir) -> list[tuple]:
        result_df = (JOBS | STEPS)[name](
            spark, write_tables(input_dir, **CASES[name].tables)
        )
        rows = (
            result_df.filter(CASES[name].where).select(*CASES[name].columns).collect()
        )
        return [tuple(map(day_number, row)) for row in rows]

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(results, name):
    actual = results[name].result()
    expected = CASES[name].expected
    assert len(actual) == len(expected), actual
    assert [
        row for row in expected if tuple(map(roughly, row)) not in actual
    ] == [], actual
