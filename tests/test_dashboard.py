"""The dashboard's datasets, stored in one run, agree with the single reports. All countries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from aviolake.operators import reports, views
from aviolake.plans.dashboard import dashboard_build
from tests.builders import ts, window_metrics

AS_OF = dt.datetime(2026, 7, 30, 23, 50)


def test_stored_datasets_equal_the_single_reports(spark, scratch):
    load = ts("2026-07-30 23:40:00")
    rows = [(ts(f"2026-07-30 {i:02d}:00:00"), f"C{i:02d}", 5 + i % 4, 100.0 + i, 120.0 + i, None if i % 5 else 900.0, i % 3, load) for i in range(14)]
    rows += [(ts("2026-07-29 23:55:00"), "Hestria", 2, None, None, None, 0, load), (*rows[3][:2], 40, *rows[3][3:])]
    staging = window_metrics(spark, rows)
    built = {r.dataset: r for r in dashboard_build(spark, staging, AS_OF, f"{scratch}/site/").collect()}
    today, rolling = views.today_summary(staging, AS_OF), views.rolling_24h_activity(staging, AS_OF)
    index = reports.country_index(today, rolling)
    expected = {
        "headline_kpis": reports.headline_kpis(today, rolling),
        "top_volume_with_speed": reports.top_volume_with_speed(today),
        "top_countries_24h": reports.top_countries_24h(rolling),
        "country_index": index.select(*reports.INDEX_COLUMNS),
        "country_list": reports.country_list(index),
    }
    assert set(built) == {*expected, "country_index_json"}
    for name, report in expected.items():
        stored = spark.read.parquet(built[name].path)
        assert stored.columns == report.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect()))
        assert built[name].rows == stored.count()
    exported = [json.loads(r.json) for r in spark.read.json(built["country_index_json"].path).collect()]
    assert {c["origin_country"]: c.get("total_flights_today") for c in exported} == {r.origin_country: r.total_flights_today for r in index.collect()}


def test_an_empty_staging_table_still_has_headline_figures(spark, scratch):
    built = {r.dataset: r.rows for r in dashboard_build(spark, window_metrics(spark, []), AS_OF, scratch).collect()}
    assert built == dict.fromkeys(built, 0) | {"headline_kpis": 1}
