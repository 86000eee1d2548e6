"""The physical plans keep the properties the engine relies on at scale."""

from __future__ import annotations

import datetime as dt

from aviolake import jobs, session
from aviolake.operators import cleaning, views
from aviolake.sources.tables import read_state_vectors, read_window_metrics

AS_OF = dt.datetime(2026, 7, 30, 23, 50)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_time_filter_and_columns_reach_the_scan(spark, sf001, capsys):
    session.prepare(spark)
    plan = _plan(views.rolling_24h_activity(read_window_metrics(spark, sf001), AS_OF), capsys)
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "max_velocity" not in read_schema and "on_ground_count" not in read_schema


def test_dedup_limits_groups_before_the_shuffle(spark, sf001, capsys):
    session.prepare(spark)
    plan = _plan(cleaning.clean_states(read_state_vectors(spark, sf001)), capsys)
    tree = plan.split("\n\n")[0]
    below_exchange = tree[tree.index("Exchange"):]
    assert "WindowGroupLimit" in below_exchange  # a group limit runs on the map side, before the shuffle
    assert "Partial" in plan


def test_no_nested_loop_or_cartesian_joins(spark, sf001, capsys):
    session.prepare(spark)
    for frame in (jobs.country_lookup(spark, sf001), jobs.headline_kpis(spark, sf001),
                  jobs.unmatched_search_terms(spark, sf001)):
        plan = _plan(frame, capsys)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
