"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from epiloom.plans.catalog import JOBS
from epiloom.plans.inputs import Inputs


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_panel_prunes_columns_and_sorts_once(spark, data_dir, plan_of):
    plan = plan_of(Inputs.read(spark, data_dir).panel)
    assert "struct<code:string,case_date:string,pcr:bigint>" in plan
    assert plan.count("- Sort [") == 1 and "SortMergeJoin" not in plan


def test_trip_filters_are_pushed_down(spark, data_dir, plan_of):
    trips = Inputs.read(spark, data_dir).trips
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(trips, "formatted"))
    assert (
        "IsNotNull(trip_date)" in pushed_filters
        and "GreaterThanOrEqual(flux,0.0)" in pushed_filters
    )
    plan = plan_of(trips)
    assert "province_id_origin" not in plan
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_top_origins_apply_window_group_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(JOBS["top_risk_origins"](spark, data_dir)),
    )
