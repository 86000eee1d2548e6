"""Flights built up from arriving files equal those of one pass over all files, in any order of arrival."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aviolake import session
from aviolake.operators import landed
from aviolake.operators.traffic import flight_tracks
from aviolake.plans.warehouse import Warehouse
from aviolake.schemas import SILVER
from aviolake.sources.tables import read_poll_files
from aviolake.streaming import replay
from aviolake.streaming.flights import FlightTables
from tests.builders import BASE_TIME


def _with_airborne(silver):
    """The expected rows, with the last fix of each aircraft looked up in plain Python."""
    rows, last = silver.collect(), {}
    for r in rows:
        if r["time_position"] is not None:
            last[r["icao24"]] = max(last.get(r["icao24"], 0), r["time_position"])
    newest = max((r["snapshot_time"] or 0 for r in rows), default=0)
    flights = flight_tracks(silver, "file_id").collect()
    return sorted((*r[:6], round(r[6], 6), last[r["icao24"]] == r["end_time"] and r["end_time"] + 2700 >= newest) for r in flights)


def _rounded(df):
    return sorted((*r[:6], round(r[6], 6), r[7]) for r in df.collect())


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_streamed_flights_equal_one_pass(spark, request, table):
    folder = request.getfixturevalue(table)
    want = _with_airborne(landed.clean_landed_files(read_poll_files(spark, folder)))
    assert want and _rounded(replay.stream_flight_tracks(spark, folder)) == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_late_fixes_extend_join_and_split_flights(spark, seed):
    """Made-up fixes over three days arrive in random order, some groups twice."""
    pick = random.Random(seed)
    fixes = []
    for aircraft in range(6):
        t = BASE_TIME + pick.randint(0, 3000)
        for _ in range(60):
            t += pick.choice((600, 1800, 2700, 2701, 9000, 300))
            fixes.append((t + 30, f"f{aircraft}", f"a{aircraft}", None, "Corvania", t, pick.uniform(0, 9), pick.uniform(0, 9), 100.0, pick.random() < 0.15, 1.0))
    silver = spark.createDataFrame(fixes, SILVER).withColumn("file_id", F.lit(1).cast("bigint")).collect()
    pick.shuffle(silver)
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_folder(spark, "test"), session.new_namespace_prefix()).setup()
    tables = FlightTables(wh)
    schema = f"{SILVER.simpleString()[7:-1]},file_id:bigint".replace(":", " ")
    assert tables.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3):  # the third group is tried twice
        tables.add(spark.createDataFrame(silver[batch_id * 90 : batch_id * 90 + 90], schema), batch_id)
    assert _rounded(tables.read()) == _with_airborne(spark.createDataFrame(silver, schema))
