"""Poll-file parsing and decoding, checked on crafted bodies and against a plain-Python decoder."""

from __future__ import annotations

import calendar
import datetime as dt
import fnmatch
import json
import math
import re

import pytest

from aviolake import schemas
from aviolake.operators import landed
from aviolake.sources import poll_json
from aviolake.sources.tables import read_poll_files

L = dt.datetime(2026, 7, 25, 8, 0, 54)


def _vec(icao="abc123", country="Corvania", velocity=200.5, width=17):
    v = [icao, "TST1    ", country, 1784966345, 1784966357, -12.5, 37.25, 1000.0, False, velocity,
         90.0, 1.5, None, 1010.0, "1200", False, 0, "extra"]
    return v[:width]


def _files(spark, rows):
    return spark.createDataFrame([(i, n, L, b) for i, (n, b) in enumerate(rows)], schemas.POLL_FILES)


# Bodies are made up for the test, including deliberately broken ones.
CASES = [
    ("flights_20260725080054_f00.json", json.dumps({"time": 1784966441, "states": [_vec(), _vec("def456")]}), "ok"),
    ("flights_20260725080055_f00.json", "", "invalid_json"),
    ("flights_20260725080056_f00.json", '{"time": 1784966441, "states": [["abc"', "invalid_json"),
    ("flights_20260725080057_f00.json", '{"error": "upstream rate limit", "status": 429}', "no_states"),
    ("flights_20260725080058_f00.json", '{"time": 1784966441, "states": null}', "no_states"),
    ("flights_20260725080059_f00.json", '{"time": 1784966441, "states": []}', "no_states"),
    ("flights_20260725080100_f00.json", json.dumps({"time": 1784966441, "states": [_vec(width=18)]}), "bad_width"),
    ("flights_20260725080101_f00.json", json.dumps({"time": 1784966441, "states": [_vec(), _vec("short1", width=14)]}), "ok"),
    ("flights_20260725080102_f00.json", json.dumps({"states": [_vec()]}, indent=2), "ok"),
    ("flights_20260725080103_f00.json.part", json.dumps({"time": 1, "states": [_vec()]}), None),
    ("poll_20260725080104_f00.json", json.dumps({"time": 1, "states": [_vec()]}), None),
    ("flights_20260725080105_f00.JSON", json.dumps({"time": 1, "states": [_vec()]}), None),
]


def test_statuses_and_snapshot_times(spark):
    parsed = {r["file_name"]: r for r in poll_json.parse_poll_files(_files(spark, [(n, b) for n, b, _ in CASES])).collect()}
    expected = {n: s for n, _, s in CASES if s is not None}
    assert {n: r["status"] for n, r in parsed.items()} == expected
    assert parsed[CASES[0][0]]["n_states"] == 2 and parsed[CASES[0][0]]["max_width"] == 17
    assert parsed[CASES[6][0]]["max_width"] == 18
    assert parsed[CASES[5][0]]["n_states"] == 0 and parsed[CASES[5][0]]["max_width"] is None
    assert parsed[CASES[1][0]]["snapshot_time"] == calendar.timegm((2026, 7, 25, 8, 0, 55))
    assert parsed[CASES[8][0]]["snapshot_time"] == calendar.timegm((2026, 7, 25, 8, 1, 2))
    assert parsed[CASES[0][0]]["snapshot_time"] == 1784966441


def test_short_vectors_are_padded_and_typed(spark):
    decoded = poll_json.decode_landed_states(_files(spark, [(n, b) for n, b, _ in CASES]))
    rows = {(r["file_name"], r["icao24"]): r for r in decoded.collect()}
    short = rows[("flights_20260725080101_f00.json", "short1")]
    assert short["geo_altitude"] == 1010.0 and short["squawk"] is None and short["spi"] is None
    full = rows[("flights_20260725080054_f00.json", "abc123")]
    assert (full["time_position"], full["velocity"], full["on_ground"], full["position_source"]) == (1784966345, 200.5, False, 0)
    assert full["callsign"] == "TST1    "


def test_landed_cleaning_treats_text_as_present(spark):
    no_signal = _vec("nosig", velocity=None)
    no_signal[7] = None  # barometric altitude
    text_only = _vec("textv", velocity="N/A")
    text_only[7] = "unknown"
    body = json.dumps({"time": 1784966441, "states": [no_signal, text_only, _vec("fine")]})
    silver = {r["icao24"]: r for r in landed.clean_landed_files(_files(spark, [("flights_20260725080054_f00.json", body)])).collect()}
    assert set(silver) == {"textv", "fine"}
    assert silver["textv"]["velocity"] is None and silver["textv"]["baro_altitude"] is None


# -- a plain-Python decoder to compare with ---------------------------------


def _stamp(name):
    m = re.search(r"flights_([0-9]{14})", name)
    if not m:
        return None
    return calendar.timegm(dt.datetime.strptime(m.group(1), "%Y%m%d%H%M%S").timetuple())


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) or math.isinf(x) else x


def _flag(v):
    if v is True or (isinstance(v, str) and v.lower() == "true"):
        return True
    if v is False or (isinstance(v, str) and v.lower() == "false"):
        return False
    return None


def _python_parse(name, body):
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    valid = isinstance(obj, dict)
    states = obj.get("states") if valid else None
    n = len(states) if isinstance(states, list) else 0
    width = max(len(v) for v in states) if n else None
    status = "invalid_json" if not valid else "no_states" if n == 0 else "bad_width" if width != 17 else "ok"
    t = obj.get("time") if valid else None
    snap = t if isinstance(t, int) and not isinstance(t, bool) else _stamp(name)
    return status, snap, n, width, states


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_spark_decoder_matches_python_decoder(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    files = read_poll_files(spark, folder)
    expected_status, expected_rows = {}, set()
    for f in files.collect():
        if not fnmatch.fnmatchcase(f["file_name"], "flights_*.json"):
            continue
        status, snap, n, width, states = _python_parse(f["file_name"], f["body"])
        expected_status[f["file_id"]] = (snap, status, n, width)
        if status != "ok":
            continue
        for pos, v in enumerate(states):
            v = list(v) + [None] * (17 - len(v))
            tp, lc = _number(v[3]), _number(v[4])
            expected_rows.add((f["file_id"], pos, v[0], v[2], None if tp is None else int(tp),
                               None if lc is None else int(lc), _number(v[9]), _number(v[7]), _flag(v[8])))
    got_status = {r["file_id"]: (r["snapshot_time"], r["status"], r["n_states"], r["max_width"])
                  for r in poll_json.parse_poll_files(files).collect()}
    assert got_status == expected_status
    got_rows = {(r["file_id"], r["pos"], r["icao24"], r["origin_country"], r["time_position"], r["last_contact"],
                 r["velocity"], r["baro_altitude"], r["on_ground"])
                for r in poll_json.decode_landed_states(files).collect()}
    assert got_rows == expected_rows


# Unicode White_Space, the characters cleaning strips from both ends of text.
_WS_CLASS = "[\\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WHITE = re.compile(f"^{_WS_CLASS}+|{_WS_CLASS}+$")


def _clean_text(v):
    if v is None:
        return None
    s = _WHITE.sub("", str(v))
    return None if s in ("", "None") else s


def _python_landed(files):
    """Per usable file: its silver rows and its profile, computed row by row in Python."""
    silver, profile = {}, {}
    for f in files:
        if not fnmatch.fnmatchcase(f["file_name"], "flights_*.json"):
            continue
        status, snap, n, width, states = _python_parse(f["file_name"], f["body"])
        rows = []
        if status == "ok":
            newest = {}
            for pos, v in enumerate(states):
                v = list(v) + [None] * (17 - len(v))
                lc = _number(v[4])
                key = (lc is None, -(lc or 0.0), pos)
                if v[0] not in newest or key < newest[v[0]][0]:
                    newest[v[0]] = (key, v)
            for _, v in newest.values():
                velocity, tp, lc = _number(v[9]), _number(v[3]), _number(v[4])
                country = _clean_text(v[2])
                if v[9] is None and v[7] is None:
                    continue
                if country is None or (velocity is not None and velocity > 350):
                    continue
                if lc is not None and tp is not None and lc - tp > 900:
                    continue
                rows.append((v[0], country, None if tp is None else int(tp), velocity))
        silver[f["file_id"]] = rows
        ids = [r[0] for r in rows]
        passed = (len(rows) > 0 and len(set(ids)) == len(ids) and None not in ids
                  and not any(r[3] is not None and r[3] < 0 for r in rows))
        windows = {(r[2] - r[2] % 300, r[1]) for r in rows if r[2] is not None}
        profile[f["file_id"]] = (n, n == 0, len(rows), len({r[1] for r in rows}), len(windows) if passed else 0)
    return silver, profile


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_landed_silver_and_profile_match_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    files = read_poll_files(spark, folder)
    expected_silver, expected_profile = _python_landed(files.collect())
    got_silver = {}
    for r in landed.clean_landed_files(files).collect():
        got_silver.setdefault(r["file_id"], []).append((r["icao24"], r["origin_country"], r["time_position"], r["velocity"]))
    assert {k: sorted(v, key=str) for k, v in got_silver.items()} == \
        {k: sorted(v, key=str) for k, v in expected_silver.items() if v}
    got_profile = {r["file_id"]: (r["states_received"], r["is_empty"], r["silver_rows"], r["silver_countries"], r["gold_rows"])
                   for r in landed.snapshot_profile(files).collect()}
    assert got_profile == expected_profile
