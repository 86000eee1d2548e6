"""Daily and trailing-24-hour views, dashboard reports and the country index."""

from __future__ import annotations

import datetime as dt
import json

from aviolake.operators import reports, views
from tests.builders import ts, window_metrics

AS_OF = dt.datetime(2026, 7, 30, 23, 50)
L = ts("2026-07-30 23:40:00")


def _wm(spark):
    return window_metrics(spark, [
        (ts("2026-07-30 01:00:00"), "Corvania", 1, 100.0, 110.0, 1000.0, 0, L),
        (ts("2026-07-30 02:00:00"), "Corvania", 9, 200.0, 260.0, 2000.0, 1, L),
        (ts("2026-07-30 02:00:00"), "Pell", 4, 150.0, 160.0, None, 2, L),
        (ts("2026-07-30 03:00:00"), "Veldra", 4, None, None, None, 0, L),
        (ts("2026-07-30 04:00:00"), "Ostra", 4, 300.0, 310.0, 500.0, 0, L),
        (ts("2026-07-30 05:00:00"), "Ilvaris", 4, 120.0, 130.0, 900.0, 0, L),
        (ts("2026-07-30 06:00:00"), "Sarrow", 4, 125.0, 135.0, 900.0, 0, L),
        (ts("2026-07-29 23:50:00"), "Hestria", 2, 99.0, 99.0, 99.0, 0, ts("2026-07-29 23:55:00")),  # exactly 24 h old
        (ts("2026-07-31 00:05:00"), "Nuvaro", 3, 88.0, 88.0, 88.0, 0, ts("2026-07-31 00:06:00")),  # after as_of
        (ts("2026-07-29 23:49:59"), "Tarnow", 7, 77.0, 77.0, 77.0, 0, L),  # just too old
    ])


def test_daily_summary_means_are_unweighted_and_ranks_leave_gaps(spark):
    today = {r["origin_country"]: r for r in views.today_summary(_wm(spark), AS_OF).collect()}
    corvania = today["Corvania"]
    assert corvania["total_flights"] == 10 and corvania["avg_velocity"] == 150.0
    assert corvania["peak_velocity"] == 260.0 and corvania["total_on_ground"] == 1 and corvania["rank_by_volume"] == 1
    assert today["Pell"]["avg_altitude"] is None
    assert today["Veldra"]["avg_velocity"] is None and today["Veldra"]["peak_velocity"] is None
    assert {today[c]["rank_by_volume"] for c in ("Pell", "Veldra", "Ostra", "Ilvaris", "Sarrow")} == {2}


def test_rolling_window_bounds(spark):
    rolling = {r["origin_country"]: r for r in views.rolling_24h_activity(_wm(spark), AS_OF).collect()}
    assert "Hestria" in rolling and "Nuvaro" in rolling and "Tarnow" not in rolling
    assert rolling["Nuvaro"]["last_loaded_at"] == ts("2026-07-31 00:06:00")
    total = views.total_flights_24h(_wm(spark), AS_OF).first()["total_flights"]
    assert total == 10 + 4 + 4 + 4 + 4 + 4 + 2 + 3


def test_top_lists_and_ties(spark):
    today = views.today_summary(_wm(spark), AS_OF)
    top = [r["origin_country"] for r in reports.top_countries_today(today).collect()]
    assert top == ["Corvania", "Ilvaris", "Ostra", "Pell", "Sarrow"]
    with_ties = {r["origin_country"] for r in reports.top_countries_with_ties(today).collect()}
    assert with_ties == {"Corvania", "Ilvaris", "Ostra", "Pell", "Sarrow", "Veldra"}
    fastest = [r["origin_country"] for r in reports.fastest_countries_today(today).collect()]
    assert fastest == ["Ostra", "Corvania", "Pell", "Sarrow", "Ilvaris"]  # 150 vs 150: by name


def test_busiest_list_is_not_the_fastest_list(spark):
    rows = [(ts("2026-07-30 01:00:00"), f"C{i:02d}", 100 - i, 100.0, 100.0, 1.0, 0, L) for i in range(10)]
    rows.append((ts("2026-07-30 01:00:00"), "Zephyr", 1, 999.0, 999.0, 1.0, 0, L))
    today = views.today_summary(window_metrics(spark, rows), AS_OF)
    busiest = {r["origin_country"] for r in reports.top_volume_with_speed(today).collect()}
    fastest = {r["origin_country"] for r in reports.fastest_countries_today(today).collect()}
    assert "Zephyr" not in busiest and "Zephyr" in fastest


def test_headline_kpis_on_empty_input(spark):
    empty = window_metrics(spark, [])
    row = reports.headline_kpis(views.today_summary(empty, AS_OF), views.rolling_24h_activity(empty, AS_OF)).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, 0, 0, None)
    assert views.total_flights_24h(empty, AS_OF).first()["total_flights"] is None
    assert views.active_countries_24h(empty, AS_OF).first()["countries"] == 0
    fresh = views.load_freshness(empty, AS_OF).first()
    assert fresh["last_loaded_at"] is None and fresh["minutes_since_load"] is None and fresh["is_stale"] is True


def test_freshness_minutes(spark):
    fresh = views.load_freshness(_wm(spark), AS_OF).first()
    assert fresh["last_loaded_at"] == ts("2026-07-31 00:06:00")
    assert fresh["minutes_since_load"] == -16 and fresh["is_stale"] is False


def test_index_keeps_both_sides_and_every_country(spark):
    wm = _wm(spark)
    index = reports.country_index(views.today_summary(wm, AS_OF), views.rolling_24h_activity(wm, AS_OF))
    rows = {r["origin_country"]: r for r in index.collect()}
    assert rows["Nuvaro"]["total_flights_today"] is None and rows["Nuvaro"]["flights_last_24h"] == 3
    assert rows["Corvania"]["rank_today"] == 1 and rows["Corvania"]["flights_last_24h"] == 10
    listing = {r["origin_country"]: (r["position"], r["country_count"]) for r in reports.country_list(index).collect()}
    assert listing["Corvania"] == (1, len(rows)) and listing["Veldra"][0] == len(rows)
    exported = {r["origin_country"]: json.loads(r["json"]) for r in reports.country_index_json(index).collect()}
    assert set(exported["Nuvaro"]) == {"origin_country", "flights_last_24h", "avg_velocity_last_24h", "last_loaded_at"}
    assert exported["Nuvaro"]["last_loaded_at"] == "2026-07-31 00:06:00"
    assert "avg_velocity_today" not in exported["Veldra"]


def test_daily_trend_counts_repeated_keys(spark):
    wm = window_metrics(spark, [
        (ts("2026-07-30 01:00:00"), "Corvania", 1, 1.0, 1.0, 1.0, 0, L),
        (ts("2026-07-30 01:00:00"), "Corvania", 2, 1.0, 1.0, 1.0, 0, L),
        (ts("2026-07-29 01:00:00"), "Corvania", 5, 1.0, 1.0, 1.0, 0, L),
    ])
    trend = [(r["flight_date"], r["total_flights"]) for r in views.daily_trend(wm).collect()]
    assert trend == [(dt.date(2026, 7, 29), 5), (dt.date(2026, 7, 30), 3)]
