"""Test that executed plans use skew joins for the hot key, on synthetic data where every trip involves one hub."""

import random
import re

import pytest
from epiloom.plans.inputs import Inputs
from epiloom.streaming.trips import ImportPressure
from tests.executed_plans import capture_final_plans
from tests.odd_rows import make_polygon, make_square_ring
from tests.small_country import (
    cases,
    make_province_tables,
    make_snapshot,
    trips,
    write_tables,
)

N_PROVINCES = 3000


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session with automatic broadcast joins disabled and a 1 KB skewed partition threshold."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "4",
        "files.maxPartitionBytes": "16k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def hub_dir(spark, tmp_path_factory) -> str:
    rng, (hub, *spokes) = random.Random(0), (f"P{n}" for n in range(N_PROVINCES))
    edges = [
        (hub, hub),
        *((hub, name) for name in spokes),
        *((name, hub) for name in spokes),
    ]
    flows = trips(*((0, edge, rng.uniform(1, 99)) for edge in edges))
    municipal_codes = [f"01{n:03}" for n in range(900)]
    return write_tables(
        tmp_path_factory.mktemp("hub"),
        **make_province_tables(dict.fromkeys([hub, *spokes], 1)),
        daily_cases=[row for name in [hub, *spokes] for row in cases(name, {0: 1})],
        province_flux=flows,
        survey_flux=flows,
        municipal_census=[
            (code, "Town", "Total", 2019, 10**9 if n == 0 else 10)
            for n, code in enumerate(municipal_codes)
        ],
        municipal_cases=[make_snapshot(code, 0, 5) for code in municipal_codes],
        municipal_boundaries=[
            (n, f'{{"COD_INE": "{code}"}}', make_polygon(make_square_ring(0, 0)))
            for n, code in enumerate(municipal_codes)
        ],
    )


def get_skew_join_keys(plans: list[str]) -> list[str]:
    keys = re.findall(r"Join\(skew=true\) \[([^\]]*), route#", "\n".join(plans))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_import_pressure_batch_uses_skew_join(large_scale, hub_dir, tmp_path):
    inputs = Inputs.read(large_scale, hub_dir)
    job = ImportPressure(str(tmp_path), inputs.codes, inputs.areas)

    def run_batch():
        job.apply(
            job.combine(inputs.table("province_flux"), inputs.table("daily_cases")),
            "first",
        )
        return job.read()

    assert "origin, week_end" in get_skew_join_keys(
        capture_final_plans(large_scale, run_batch)
    )
