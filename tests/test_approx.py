"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from aviolake import jobs
from aviolake.operators import cleaning
from aviolake.sources.tables import read_state_vectors


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_distinct_aircraft_estimate(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = {(r["day"], r["origin_country"]): (r["aircraft"], r["sightings"])
             for r in jobs.distinct_aircraft_daily(spark, folder).collect()}
    approx = {(r["day"], r["origin_country"]): (r["aircraft_approx"], r["sightings"])
              for r in jobs.distinct_aircraft_daily_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, (n, sightings) in exact.items():
        estimate, approx_sightings = approx[key]
        assert approx_sightings == sightings
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(estimate - n) <= allowed, (key, n, estimate)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_velocity_quantiles_are_actual_values_near_the_exact_rank(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    silver = cleaning.clean_states(read_state_vectors(spark, folder)).where("velocity IS NOT NULL")
    values: dict[str, list[float]] = {}
    for r in silver.select("origin_country", "velocity").collect():
        values.setdefault(r["origin_country"], []).append(r["velocity"])
    result = {r["origin_country"]: r for r in jobs.velocity_quantiles_approx(spark, folder).collect()}
    assert result.keys() == values.keys()
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        row = result[country]
        assert row["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[col]]
            assert ranks, (country, col, row[col])
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (country, col)
