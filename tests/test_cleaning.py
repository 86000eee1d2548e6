"""Silver cleaning, the funnel, the quarantine and gold on hand-built snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aviolake import jobs
from aviolake.operators import cleaning, gold, quality
from tests.builders import BASE_FILE, BASE_TIME, state_vectors, vector, write_table

T = BASE_TIME


def _snapshot():
    """An invented poll of eleven reports: six good ones, and one for every reason to drop a report."""
    return [
        vector(0, "70aa01", "Ostmere", velocity="400.2", baro="7000.0"),  # too fast
        vector(1, "70aa02", "Corvania", velocity="120.0", baro="3000.0"),
        vector(2, "70aa03", None, velocity="150.0", baro="2500.0"),  # no country
        vector(3, "70aa02", "Corvania", velocity="120.0", baro="3000.0"),  # the same report again
        vector(4, "70aa04", "Corvania", velocity="60.5", baro="0", on_ground="true", callsign=None),
        vector(5, "70aa05", "Veltland", velocity="88.0", baro="1500.5", time_position=str(T - 1205)),  # old position
        vector(6, "70aa06", "Veltland", velocity="90.0", baro="1500.0"),
        vector(7, "70aa07", "Veltland", velocity="91.0", baro="1600.0"),
        vector(8, "70aa08", "Ostmere", velocity=None, baro=None),  # no signal
        vector(9, "70aa09", "Ostmere", velocity="210.25", baro="8000.0"),
        vector(10, "70aa0a", "Corvania", velocity="100.0", baro="1000.0"),
    ]


def test_only_good_reports_become_silver(spark):
    silver = cleaning.clean_states(state_vectors(spark, _snapshot()))
    rows = {r["icao24"]: r for r in silver.collect()}
    assert sorted(rows) == ["70aa02", "70aa04", "70aa06", "70aa07", "70aa09", "70aa0a"]
    ground = rows["70aa04"]
    assert ground["on_ground"] is True and ground["callsign"] is None and ground["velocity"] == 60.5
    kept = rows["70aa02"]
    assert kept["longitude"] == 10.5 and kept["latitude"] == 50.25 and kept["time_position"] == T - 10


def test_funnel_counts_each_rule_once(spark):
    funnel = cleaning.cleaning_funnel(state_vectors(spark, _snapshot())).first().asDict()
    dropped = {k: v for k, v in funnel.items() if k.startswith("dropped_")}
    assert set(dropped.values()) == {1} and len(dropped) == 5
    assert (funnel["raw_rows"], funnel["kept_rows"]) == (11, 6)


def test_gold_of_the_snapshot(spark):
    sv = state_vectors(spark, _snapshot())
    annotated = cleaning.annotate_archive(sv)
    silver = cleaning.silver_rows(annotated, ["snapshot_time", "file_name"])
    verdicts = quality.gate(quality.violations_from_stats(cleaning.snapshot_stats(annotated, ["file_name"]), ["file_name"]), ["file_name"])
    out = {r["origin_country"]: r for r in gold.window_aggregates(silver, verdicts).collect()}
    assert {c: r["total_flights"] for c, r in out.items()} == {"Corvania": 3, "Veltland": 2, "Ostmere": 1}
    busiest = out["Corvania"]
    assert (busiest["on_ground_count"], busiest["avg_velocity"], busiest["max_velocity"]) == (1, 93.5, 120.0)
    assert busiest["avg_altitude"] == 1333.3  # 4000 / 3
    assert out["Veltland"]["avg_velocity"] == 90.5
    assert {r["window_start"] for r in out.values()} == {dt.datetime(2026, 7, 13, 11, 55)}


def test_newest_report_wins_even_when_it_is_bad(spark):
    rows = [
        vector(0, "aaa001", velocity="200.0", last_contact=str(T - 100)),
        vector(1, "aaa001", velocity="999.0", last_contact=str(T - 1)),  # newest, too fast
        vector(2, "bbb002", velocity="210.0", last_contact=str(T - 50)),
        vector(3, "bbb002", velocity="220.0", last_contact=str(T - 20)),  # newest, kept
        vector(4, "ccc003", velocity="230.0", last_contact=str(T - 20)),
        vector(5, "ccc003", velocity="240.0", last_contact=str(T - 20)),  # tie: smaller pos wins
        vector(6, "ddd004", velocity="250.0", last_contact="N/A"),
        vector(7, "ddd004", velocity="260.0", last_contact=str(T - 900)),  # a number beats no number
    ]
    silver = {r["icao24"]: r["velocity"] for r in cleaning.clean_states(state_vectors(spark, rows)).collect()}
    assert silver == {"bbb002": 220.0, "ccc003": 230.0, "ddd004": 260.0}


def test_one_aircraft_in_two_snapshots_counts_in_each(spark):
    other = "flights_20260713123000_f00.json"
    rows = [vector(0, "aaa001"), vector(0, "aaa001", file_name=other, snapshot_time=T + 1800)]
    silver = cleaning.clean_states(state_vectors(spark, rows))
    assert silver.count() == 2


def test_boundaries_and_missing_values(spark):
    rows = [
        vector(0, "v350", velocity="350"),
        vector(1, "v35001", velocity="350.01"),
        vector(2, "lag900", last_contact=str(T), time_position=str(T - 900)),
        vector(3, "lag901", last_contact=str(T), time_position=str(T - 901)),
        vector(4, "high", baro="20000"),
        vector(5, "novel", velocity=None, baro="5000"),
        vector(6, "text", velocity="N/A", baro="unknown"),  # present but unparseable: kept as nulls
        vector(7, "neg", velocity="-3.5"),
        vector(8, "nanv", velocity="NaN", baro="100"),
        vector(9, "notp", time_position=None),
    ]
    rows[9]["time_position"] = None
    silver = {r["icao24"]: r for r in cleaning.clean_states(state_vectors(spark, rows)).collect()}
    assert set(silver) == {"v350", "lag900", "high", "novel", "text", "neg", "nanv", "notp"}
    assert silver["text"]["velocity"] is None and silver["text"]["baro_altitude"] is None
    assert silver["nanv"]["velocity"] is None
    assert silver["neg"]["velocity"] == -3.5
    assert silver["notp"]["time_position"] is None


def test_country_and_callsign_text(spark):
    rows = [
        vector(0, "none", country="None"),
        vector(1, "blank", country="   "),
        vector(2, "tabbed", country="\tCorvania\n"),
        vector(3, "nbsp", country=" Corvania "),
        vector(4, "upper", country="CORVANIA"),
        vector(5, "calls", callsign="  "),
        vector(6, "nonetext", callsign="None"),
    ]
    silver = {r["icao24"]: r for r in cleaning.clean_states(state_vectors(spark, rows)).collect()}
    assert "none" not in silver and "blank" not in silver
    assert silver["tabbed"]["origin_country"] == "Corvania"
    assert silver["nbsp"]["origin_country"] == "Corvania"
    assert silver["upper"]["origin_country"] == "CORVANIA"
    assert silver["calls"]["callsign"] is None and silver["nonetext"]["callsign"] is None


def test_on_ground_text(spark):
    rows = [vector(0, "t", on_ground="TRUE"), vector(1, "f", on_ground="false"),
            vector(2, "n", on_ground=None), vector(3, "x", on_ground="yes")]
    silver = {r["icao24"]: r["on_ground"] for r in cleaning.clean_states(state_vectors(spark, rows)).collect()}
    assert silver == {"t": True, "f": False, "n": False, "x": False}


def test_null_ids_form_one_group(spark):
    rows = [vector(0, None, last_contact=str(T - 9)), vector(1, None, last_contact=str(T - 3))]
    silver = cleaning.clean_states(state_vectors(spark, rows)).collect()
    assert len(silver) == 1 and silver[0]["icao24"] is None


def test_windows_are_floored_to_five_minutes(spark):
    base = 1783944000
    rows = [
        vector(0, "w299", time_position=str(base + 299), last_contact=str(base + 300)),
        vector(1, "w300", time_position=str(base + 300), last_contact=str(base + 300)),
        vector(2, "noalt", time_position=str(base + 300), last_contact=str(base + 300), baro=None),
    ]
    sv = state_vectors(spark, rows)
    annotated = cleaning.annotate_archive(sv)
    silver = cleaning.silver_rows(annotated, ["snapshot_time", "file_name"])
    verdicts = quality.gate(quality.violations_from_stats(cleaning.snapshot_stats(annotated, ["file_name"]), ["file_name"]), ["file_name"])
    out = {r["window_start"]: r for r in gold.window_aggregates(silver, verdicts).collect()}
    first, second = dt.datetime(2026, 7, 13, 12, 0), dt.datetime(2026, 7, 13, 12, 5)
    assert out[first]["total_flights"] == 1 and out[second]["total_flights"] == 2
    assert out[second]["avg_altitude"] == 1000.0


def test_all_altitudes_unknown_give_null_mean(spark):
    rows = [vector(0, "x1", baro=None), vector(1, "x2", baro="unknown")]
    sv = state_vectors(spark, rows)
    annotated = cleaning.annotate_archive(sv)
    silver = cleaning.silver_rows(annotated, ["snapshot_time", "file_name"])
    verdicts = quality.gate(quality.violations_from_stats(cleaning.snapshot_stats(annotated, ["file_name"]), ["file_name"]), ["file_name"])
    row = gold.window_aggregates(silver, verdicts).first()
    assert row["avg_altitude"] is None and row["avg_velocity"] == 200.0


def test_rejected_states_match_funnel_and_keep_copies(spark, scratch):
    rows = _snapshot() + [vector(11, "70aa09", "Ostmere", velocity="210.25", baro="8000.0", last_contact=str(T - 5))]
    rows.append(dict(rows[1]))  # a stored copy of a kept row
    write_table(state_vectors(spark, rows), scratch, "state_vectors")
    rejected = jobs.rejected_states(spark, scratch)
    reasons = {r["reason"]: r["n"] for r in rejected.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    funnel = jobs.cleaning_funnel(spark, scratch).first()
    assert reasons == {
        "duplicate": funnel["dropped_duplicate"], "no_signal": 1, "no_country": 1, "overspeed": 1, "stale": 1,
    }
    assert funnel["dropped_duplicate"] == 3
    assert rejected.count() + funnel["kept_rows"] == len(rows)


def test_country_text_variants_cover_every_row(spark):
    rows = [vector(0, "a", country=" Corvania"), vector(1, "b", country=" Corvania"), vector(2, "c", country=None)]
    variants = {r["raw_country"]: (r["clean_country"], r["rows"])
                for r in cleaning.country_text_variants(state_vectors(spark, rows)).collect()}
    assert variants == {" Corvania": ("Corvania", 2), None: (None, 1)}


def test_dedup_latest_counts_distinct_positions(spark):
    rows = [vector(0, "aaa001", last_contact=str(T - 9)), vector(1, "aaa001", last_contact=str(T - 3))]
    rows.append(dict(rows[1]))
    out = cleaning.dedup_latest(state_vectors(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0]["pos"], out[0]["last_contact"], out[0]["reports"]) == (1, str(T - 3), 2)


def test_snapshot_time_falls_back_to_file_stamp(spark):
    rows = [vector(0, "aaa001", snapshot_time=None)]
    row = cleaning.clean_states(state_vectors(spark, rows)).first()
    assert BASE_FILE.startswith("flights_20260713120000")
    assert row["snapshot_time"] == 1783944000
