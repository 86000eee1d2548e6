"""Loads that follow one another into one warehouse, and archives with junk in them. All reports are made up."""

from __future__ import annotations

import datetime as dt
import uuid


from aviolake import schemas, session
from aviolake.functions import parse_double, parse_int
from aviolake.operators import cleaning
from aviolake.plans import batch
from aviolake.plans.warehouse import Warehouse
from aviolake.sources import poll_json
from aviolake.sources.tables import read_state_vectors
from tests.builders import BASE_TIME, state_vectors, vector, write_table

LOAD = dt.datetime(2026, 7, 14, 6, 0)
NOON, LATER = "flights_20260713120000_f00.json", "flights_20260713123000_f00.json"


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, session.new_run_folder(spark, "test"), session.new_namespace_prefix()).setup()


def _poll(spark, name, shift, *more):
    rows = [vector(i, f"ab000{i}", file_name=name, snapshot_time=BASE_TIME + shift) for i in range(3)]
    return state_vectors(spark, rows + list(more))


def test_a_second_poll_of_a_day_keeps_the_first(spark):
    wh = _warehouse(spark)
    first, second = _poll(spark, NOON, 0), _poll(spark, LATER, 1800)
    for archive in (first, second, first):
        batch.load_archive(wh, archive, LOAD)
    counts = {r["file_name"]: r["count"] for r in wh.read_silver().groupBy("file_name").count().collect()}
    assert counts == {NOON: 3, LATER: 3}


def _labelled(spark, scratch, archive):
    """The archive's labelled reports, read from a stored table so that its rows have an identity."""
    folder = f"{scratch}/{uuid.uuid4().hex}"
    write_table(archive, folder, "state_vectors")
    return cleaning.labelled_states(read_state_vectors(spark, folder, with_row_identity=True))


def test_quarantine_keeps_other_files(spark, scratch):
    wh = _warehouse(spark)
    for name in (NOON, LATER, NOON):
        fast = vector(9, "ab0009", velocity="400.0", file_name=name)
        archive = _poll(spark, name, 0, fast)
        wh.write_reports(_labelled(spark, scratch, archive), archive)
    rejected = wh.read_quarantine().collect()
    assert sorted((r["file_name"], r["pos"], r["velocity"], r["reason"]) for r in rejected) == [
        (NOON, 9, "400.0", "overspeed"), (LATER, 9, "400.0", "overspeed")]
    assert wh.read_silver().count() == 6


def test_a_reload_replaces_reports_that_turned_bad(spark, scratch):
    wh = _warehouse(spark)
    for velocity, kept in (("200.0", 1), ("400.0", 0), ("200.0", 1)):
        archive = state_vectors(spark, [vector(0, "ab0001", velocity=velocity, file_name=NOON)])
        silver, violations, rows = batch.stage_archive(wh, archive)
        assert (silver.count(), rows.count(), violations.first()["min_rows"]) == (kept, kept, 1 - kept)
        assert wh.read_silver().count() == kept


def _landed(spark, file_id, name, *aircraft):
    values = ", ".join(
        f'["{a}", "TST1", "Corvania", {BASE_TIME}, {BASE_TIME}, 1.0, 2.0, 900.0, false, 200.0, 0, 0, null, 0, "1", false, 0]'
        for a in aircraft
    )
    row = (file_id, name, dt.datetime(2026, 7, 13, 12, file_id), f'{{"time": {BASE_TIME}, "states": [{values}]}}')
    return spark.createDataFrame([row], schemas.POLL_FILES)


def test_files_that_share_a_name_are_loaded_side_by_side(spark):
    wh = _warehouse(spark)
    for file_id, aircraft in ((1, ["a1", "a2"]), (2, ["b1"]), (1, ["a1"])):  # the first file is loaded again, shorter
        batch.load_landed(wh, _landed(spark, file_id, NOON, *aircraft), LOAD)
    assert sorted(r["icao24"] for r in wh.read_silver().collect()) == ["a1", "b1"]
    audited = {(r["file_id"], r["check_name"]) for r in wh.read_audit().collect()}
    assert len(audited) == 10 and wh.read_audit().count() == 10
    batch.load_landed(wh, _landed(spark, 2, NOON), LOAD)  # now without any report
    assert [r["icao24"] for r in wh.read_silver().collect()] == ["a1"]


def test_a_file_around_midnight_and_without_times_keeps_its_flights(spark):
    wh = _warehouse(spark)
    odd = [
        vector(7, "cd0001", file_name=NOON, snapshot_time=BASE_TIME - 86400),
        vector(8, "cd0002", file_name=NOON, snapshot_time=None),
    ]
    _, _, rows = batch.stage_archive(wh, _poll(spark, NOON, 0, *odd))
    assert sum(r["total_flights"] for r in rows.collect()) == 5


def test_one_junk_altitude_stops_nothing(spark):
    wh = _warehouse(spark)
    junk = vector(5, "ef0001", "Ostmere", baro="1e300", file_name=NOON)
    _, _, rows = batch.stage_archive(wh, _poll(spark, NOON, 0, junk))
    altitudes = {r["origin_country"]: r["avg_altitude"] for r in rows.collect()}
    assert altitudes == {"Corvania": 1000.0, "Ostmere": 1e300}


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 1.5e3 ", "-.5", "12d", "12f", "0x1p3", "NaN", "Infinity", "", "2147483647", "2147483648", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_double("t").alias("d"), parse_int("t").alias("i")).collect()
    assert [r["d"] for r in rows] == [12.0, 1500.0, -0.5, None, None, None, None, None, None, 2147483647.0, 2147483648.0, None]
    assert [r["i"] for r in rows][-3:] == [2147483647, None, None]


def test_only_one_complete_object_is_a_poll(spark):
    vectors = "[" + ",".join(["1"] * 17) + "]"
    good = '{"time": 1783944000, "states": [' + vectors + "]}"
    bodies = {
        good: "ok",
        good + " rest": "invalid_json",
        good + "," + good: "invalid_json",
        good.replace('"', "'"): "invalid_json",
        good[:-3]: "invalid_json",
        "": "invalid_json",
        "[1]": "invalid_json",
        '{"time": 1, "states": "err"}': "no_states",
        '{"time": 1, "states": null}': "no_states",
        '{"error": "busy"}': "no_states",
    }
    landed = dt.datetime(2026, 7, 13, 12)
    files = spark.createDataFrame([(i, NOON, landed, b) for i, b in enumerate(bodies)], "file_id long, file_name string, landed_at timestamp_ntz, body string")
    status = {r["file_id"]: r["status"] for r in poll_json.parse_poll_files(files).collect()}
    assert [status[i] for i in range(len(bodies))] == list(bodies.values())


def test_silver_of_a_clean_archive_is_unchanged_by_storing(spark):
    wh, archive = _warehouse(spark), _poll(spark, NOON, 0)
    wh.write_silver(cleaning.clean_states(archive), archive)
    assert sorted(wh.read_silver().collect()) == sorted(cleaning.clean_states(archive).collect())
