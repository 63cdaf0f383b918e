"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from epiloom.operators import link_sketches, travel
from epiloom.plans import mobility
from epiloom.plans.inputs import Inputs


def test_active_link_estimates_are_within_error_bounds(
    spark, data_dir, stated, tmp_path
):
    links_by_week = defaultdict(list)
    for day, origin, destination, flux in (
        row.values() for row in stated("trips_between_places")
    ):
        if None not in (day, origin, destination, flux) and 0 < flux < math.inf:
            links_by_week[day + timedelta(6 - day.weekday())].append(
                (origin, destination)
            )

    def expected_count(start, end):
        links = {
            link
            for week, rows in links_by_week.items()
            if start <= week <= end
            for link in rows
        }
        return pytest.approx(len(links), rel=0.05, abs=2)

    result = mobility.approx_active_links(spark, data_dir, str(tmp_path)).collect()
    assert {row.week_end: row.n_rows for row in result} == {
        week: len(rows) for week, rows in links_by_week.items()
    }
    for week, _, *estimates in result:
        assert estimates == [
            expected_count(start, week)
            for start in (week, week - timedelta(21), min(links_by_week))
        ]
    week_range = sorted(links_by_week)[2], sorted(links_by_week)[9]
    assert link_sketches.estimate_links_between(
        spark.read.parquet(f"{tmp_path}/link_sketches"), *week_range
    ).first()[0] == expected_count(*week_range)


def test_flow_sample_is_unbiased_and_deterministic(spark, data_dir, stated):
    result = mobility.sample_flow_map(spark, data_dir).collect()
    sampled = {tuple(row)[:3]: row.weighted_flux for row in result}
    groups = defaultdict(list)
    for row in stated("clean_trips"):
        key, probability = tuple(row.values())[:3], (
            0 if row["internal"] else min(1, row["flux"] / 20_000)
        )
        assert (
            sampled[key] == pytest.approx(row["flux"] / probability)
            if key in sampled
            else probability < 1
        )
        for group in (None, row["date"], row["destination"]):
            groups[group].append((probability, key in sampled))
    for trials in groups.values():
        variance = sum(probability * (1 - probability) for probability, _ in trials)
        assert (
            abs(sum(is_sampled - probability for probability, is_sampled in trials))
            <= 7 * math.sqrt(variance) + 7
        )
    assert sorted(
        travel.sample_flows(Inputs.read(spark, data_dir).trips.repartition(5)).collect()
    ) == sorted(result)
