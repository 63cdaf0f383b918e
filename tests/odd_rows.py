"""Edge-case rows allowed by the input schemas. All data, including the corrupt text, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_ID_OFFSET = 2**40
# The "wide" and "astral" names sort differently by code point than by UTF-16 code unit.
NAMES = [
    ' Lead, "quoted"; back\\slash ',
    "Line\nbreak `tick`.dot",
    "～ wide",
    "\U0001d400 astral",
    "Unpeopled",
]
DAYS = [date(2020, 10, 1) + timedelta(n) for n in [*range(20), *range(45, 75)]]
BAD_DATES = [
    "2020-10-5",
    " 2020-10-05",
    "2020-10-05 ",
    "2020-10-05\n",
    "2020-10-05T00",
    "2021-02-29",
    "２０２０-10-05",
]


def make_square_ring(lon: float, lat: float, side: float = 1) -> list[list[float]]:
    """Return a closed square ring with its south-west corner at (``lon``, ``lat``)."""
    return [
        [lon, lat],
        [lon + side, lat],
        [lon + side, lat + side],
        [lon, lat + side],
        [lon, lat],
    ]


def make_polygon(*rings: list) -> str:
    """Serialize the rings as a GeoJSON Polygon."""
    return json.dumps({"type": "Polygon", "coordinates": rings})


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir`` with the edge-case rows appended."""
    for name, rows in _make_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    return {
        "provinces": [
            (LARGE_ID_OFFSET + i, name, -7 if i < 3 else 0, f'Odd "region" {i % 2}')
            for i, name in enumerate(NAMES)
        ],
        "province_codes": [
            *((f"odd{i}", name) for i, name in enumerate(NAMES)),
            ("null", NAMES[0]),
            ("gone", "Gone"),
        ],
        "province_census": [
            *(
                (f"\t{LARGE_ID_OFFSET + i}\tOdd", "Total", 2019, "40.000")
                for i in range(4)
            ),
            (f"{LARGE_ID_OFFSET + 4}", "Total", 2019, "0"),
            (f"{LARGE_ID_OFFSET} Odd", "Total", 2019, " 90.000"),
            (f"{LARGE_ID_OFFSET}x Odd", "Total", 2019, "90.000"),
            (f"{LARGE_ID_OFFSET} Odd", "Total", 2019, "1" * 19),
            (f"{LARGE_ID_OFFSET} Odd", "Total", 2018, "0"),
            (f"{LARGE_ID_OFFSET} Odd", "Mujeres", 2016, "7"),
        ],
        "daily_cases": _cases(),
        "case_revisions": _make_revisions(),
        "province_flux": _trips(
            [700.0, 0.0, None, math.nan, math.inf, -5.0, 1234.5, 30_000.0, 512.25]
        ),
        "survey_flux": _trips([0.0, 10.0, math.nan, 25.0]),
        "province_locations": [
            (LARGE_ID_OFFSET, "a", 90.0, 180.0),
            (LARGE_ID_OFFSET + 1, "b", -45.0, -179.5),
            (LARGE_ID_OFFSET + 2, "c", math.nan, 1.0),
            (LARGE_ID_OFFSET + 3, "d", None, 1.0),
        ],
        "municipal_census": [
            (f"900{i:03d}", f' Town; "{i}"\n', "Total", 2019, total)
            for i, total in enumerate([100, 0, None, -5, 50, 10])
        ]
        + [
            ("39000", "Comunidad Campoo-Cabuerniga", "Total", 2019, 0),
            ("A1", "", "Total", 2019, 9),
        ],
        "municipal_cases": _make_snapshots(),
        "municipal_boundaries": _make_boundaries(),
        "landed_lines": _make_lines(),
    }


def _cases() -> list[tuple]:
    counts = [0, 0, 3, -3, -2, 2, 1, None, 5, 0, 400, 1, 1, 9, 30, 31, 28]
    rows = [
        (
            f"odd{i}",
            day.isoformat(),
            n % 3,
            counts[(n + 2 * i) % len(counts)],
            None,
            1,
            0,
            -1,
        )
        for i in range(len(NAMES))
        for n, day in enumerate(DAYS)
    ]
    bad_key_rows = [("odd0", text, 1, 1, 0, 0, 0, 0) for text in BAD_DATES]
    bad_key_rows += [
        (code, "2020-10-09", 1, 1, 0, 0, 0, 0)
        for code in ("null", "gone", "", None, "ODD0")
    ]
    return rows + rows[8:12] + bad_key_rows + [(None,) * 8]


def _make_revisions() -> list[tuple]:
    early = datetime(2020, 10, 15, 23, 59, 59)
    late = datetime(2020, 12, 3)
    revisions = [
        (early, "odd0", "2020-10-09", 4, 4, 0, 0, 0, 0, False),
        (early, "odd0", "2020-10-09", 9, 9, 0, 0, 0, 0, True),
        (late, "odd0", "2020-10-09", 1, 1, 0, 0, 0, 0, True),
        (late, "odd1", "2020-10-05", None, None, 0, 0, 0, 0, False),
        (early, "odd1", "2020-10-05", 0, 0, 0, 0, 0, 0, True),
        (early, "odd2", "2020-10-01", 0, 0, 0, 0, 0, 0, True),
        (early, "odd2", "2020-10-30", 6, 6, 0, 0, 0, 0, False),
        (late, None, "2020-10-05", 1, 1, 0, 0, 0, 0, False),
        (datetime(2021, 3, 1), "odd3", BAD_DATES[0], 1, 1, 0, 0, 0, 0, False),
    ]
    rows_with_ids = [
        (LARGE_ID_OFFSET + i, *revision) for i, revision in enumerate(revisions)
    ]
    return rows_with_ids + rows_with_ids[:2]


def _trips(fluxes: list[float | None]) -> list[tuple]:
    pairs = [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (2, 3),
        (3, 2),
        (4, 0),
        (1, 4),
        (0, 2),
    ]
    rows = [
        (
            day,
            NAMES[origin],
            LARGE_ID_OFFSET + origin,
            NAMES[destination],
            None,
            fluxes[(n + k) % len(fluxes)],
        )
        for n, day in enumerate(DAYS + [date(2020, 10, 25), date(2020, 11, 10)])
        for k, (origin, destination) in enumerate(pairs)
    ]
    misspelled = [
        ("UNPEOPLED ", None),
        ("Unpéopled", LARGE_ID_OFFSET),
        ("Unpéopled", LARGE_ID_OFFSET + 1),
        ("unpeople", 77777),
        ("", None),
    ]
    misspelled_rows = [
        (DAYS[0], name, origin_id, NAMES[0], LARGE_ID_OFFSET, 1.0)
        for name, origin_id in misspelled
    ]
    return (
        rows
        + rows[:20]
        + [(*row[:5], 8.0) for row in rows[10:40]]
        + misspelled_rows
        + [(None,) * 6] * 2
    )


def _make_snapshots() -> list[tuple]:
    codes = [f"900{i:03d}" for i in range(6)] + ["39000", "A1"]
    reports = [
        ("01/02/2020", 1, 0),
        ("30/10/2020", None, 7),
        ("30/10/2020", 0, 7),
        ("26/01/2021", 2, -1),
    ]
    rows = [
        (report_date, code, None, active, 1, cases, None)
        for code in codes
        for report_date, active, cases in reports
    ]
    return rows + [
        (report_date, "900000", "x", 1, 1, 99, 1)
        for report_date in ("1/03/2021", "01/03/2021 ", "29/02/2021", "", None)
    ]


def _make_boundaries() -> list[tuple]:
    ring = make_square_ring(20, 50)
    invalid_geometries = [
        make_polygon(ring) + " x",
        make_polygon(ring)[:-1],
        make_polygon(ring).replace('"', "'"),
        make_polygon(ring[:-1]),
        make_polygon([ring[0], ring[1], ring[0]]),
        make_polygon([[*position, 0] for position in ring]),
        make_polygon([[str(lon), lat] for lon, lat in ring]),
        make_polygon([ring[0], [1, None], *ring[2:]]),
        make_polygon(ring, []),
        make_polygon(ring, None),
        make_polygon(),
        json.dumps({"type": "MultiPolygon", "coordinates": [[ring], []]}),
        json.dumps({"type": "MultiPolygon", "coordinates": [ring]}),
        json.dumps({"type": "Polygon", "coordinates": json.dumps([ring])}),
        json.dumps([{"type": "Polygon", "coordinates": [ring]}]),
        "",
    ]
    features = [
        (
            '{"COD_INE": "900000"}',
            make_polygon(make_square_ring(20, 50, 3), make_square_ring(21, 51)[::-1]),
        ),
        ('{"COD_INE": "900001", "NOMBRE": 5}', make_polygon(make_square_ring(21, 51))),
        ('{"COD_INE": "900004"}', make_polygon(make_square_ring(23, 53))),
        ('{"COD_INE": "900005"}', make_polygon(make_square_ring(23, 50, 3))),
        ('{"COD_INE": "901000"}', make_polygon(make_square_ring(-0.0, 88))),
        ('{"COD_INE": "901000"}', make_polygon(make_square_ring(0, 88))),
        (
            '{"COD_INE": "A1"}',
            json.dumps(
                {
                    "coordinates": [
                        [make_square_ring(-1, 88)],
                        [make_square_ring(179.5, 0)],
                    ],
                    "type": "MultiPolygon",
                }
            ),
        ),
        *(
            (text, make_polygon(ring))
            for text in (
                '{"COD_INE": 900002}',
                '{"COD_INE": "9"} x',
                '["9"]',
                '{"COD_INE": "9"',
            )
        ),
        *(
            ('{"COD_INE": "900002", "NOMBRE": "\\u00d1 \\"x\\""}', text)
            for text in invalid_geometries
        ),
    ]
    return [(LARGE_ID_OFFSET + i, *feature) for i, feature in enumerate(features)]


def _make_lines() -> list[tuple]:
    flux_header = 'day,flux,"province origin",province id origin,flux,province destination,province id destination'
    files = {
        "cases/odd.csv": [
            "",
            'odd0,2020-10-02,1,1,,"",0,0\r',
            "\r",
            " ",
            '"odd""1",2020-12-20,1,1,0,0,0,0',
            '"odd1,2020-12-20,1,1,0,0,0,0',
            "odd1,2020-10-30,007,-0,0,0,0,0",
            "odd1,,1,1,0,0,0,0",
            "odd1,2020-12-20,+1,1,0,0,0,0",
            ",2020-12-20,,,,,,",
            "odd1,2020-12-20,9223372036854775808,1,0,0,0,0",
            "odd1,2020-12-20,-9223372036854775808,1,0,0,0,0",
            "odd1,2020-12-20,1,1,0,0,0,0,",
            "odd1,2020-12-20,1,1,0,0,0,0\r\r",
            "odd4,2020-12-20,1,1,0,0,0,0",
        ],
        "flux/odd.csv": [
            f"\ufeff{flux_header}\r",
            '2021-01-27,1.5,"a, ""b""",1,x,,',
            "2021-01-27,1e3,a,1,x,b,2",
            "2021-01-27,.5,a,1,x,b,2",
            "2021-01-27,-2,a,1.0,x,b,2",
            "2021-01-27,,a,1,x,b",
            flux_header,
        ],
        "flux/unclosed.csv": [f'{flux_header},"note', "2021-01-27,1,a,1,x,b,2,n"],
        "municipal/odd.csv": [
            'Casos;Note;"Fecha";Codigo;Municipio;Activos;Curados;Casos;Fallecidos;',
            '1;"a;b";x;007;;;2;y;3;',
            "1.0;;;;;;;;;",
        ],
        "Cases/stray.csv": ["a", "b"],
    }
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return rows + [("municipal/headless.csv", 2, "1;2;3;4;5;6;7")]
