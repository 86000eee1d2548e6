"""Bronze landing and retention, CSV interchange and warehouse loads, through real tables."""

from __future__ import annotations

import datetime as dt
import os

from aviolake import schemas, session
from aviolake.operators import cleaning
from aviolake.plans import batch
from aviolake.plans.warehouse import Warehouse, view_sql
from aviolake.sources import csv_export
from aviolake.sources.tables import read_state_vectors, read_window_metrics

NOW = dt.datetime(2026, 1, 10, 0, 0)


def _warehouse(spark, scratch):
    session.prepare(spark)
    return Warehouse(spark, os.path.join(scratch, "wh"), session.new_namespace_prefix("test")).setup()


def _files(spark, rows):
    return spark.createDataFrame(rows, schemas.POLL_FILES)


def _retention_files(spark):
    return _files(spark, [
        (1, "flights_20260105000000_f00.json", NOW - dt.timedelta(days=5), "{}"),
        (2, "flights_20260109120000_f00.json", NOW - dt.timedelta(hours=12), "{}"),
        (3, "other_20251231000000.json", NOW - dt.timedelta(days=10), "{}"),
        (4, "flights_20260108000000_f00.json", NOW - dt.timedelta(days=2), "{}"),  # exactly two days: kept
        (5, "flights_20260107230000_f00.json", NOW - dt.timedelta(days=2, seconds=1), ""),
    ])


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    rows = [
        (1783944000, "f1", "abc123", 'A,"B"\tC', "Côte d'Ambrel", 1783943990, 1.5, -2.25, None, True, 200.0),
        (1783944000, "f1", "abc124", "NA", "None", None, None, None, 1000.0, False, None),
        (1784030400, "f2", "abc125", "", "null", 1784030390, 0.0, 0.0, 0.0, False, 0.0),
        (1784030400, "f2", None, None, "line\nbreak", 1784030390, 0.0, 0.0, 0.0, False, 0.0),
    ]
    silver = spark.createDataFrame(rows, schemas.SILVER)
    path = os.path.join(scratch, "silver_csv")
    back = csv_export.silver_csv_export(spark, silver, path)
    got = sorted((tuple(r)[:-1] for r in back.collect()), key=str)
    assert got == sorted(rows, key=str)
    dates = {r["run_date"] for r in back.collect()}
    assert dates == {dt.date(2026, 7, 13), dt.date(2026, 7, 14)}
    # A rerun for one date replaces that date only.
    rerun = spark.createDataFrame([rows[0]], schemas.SILVER)
    csv_export.export_csv(csv_export.with_run_date(rerun), path)
    after = csv_export.read_silver_csv(spark, path).collect()
    assert len(after) == 3
    assert sum(1 for r in after if r["run_date"] == dt.date(2026, 7, 13)) == 1


def test_batch_load_is_idempotent(spark, scratch, sf001):
    wh = _warehouse(spark, scratch)
    wh.seed_staging(read_window_metrics(spark, sf001))
    load_time = dt.datetime(2026, 7, 31, 1, 0)
    sv = read_state_vectors(spark, sf001)
    first = sorted(map(tuple, batch.batch_load(wh, sv, load_time).collect()), key=str)
    second = sorted(map(tuple, batch.batch_load(wh, sv, load_time).collect()), key=str)
    assert first == second
    audit = wh.read_audit()
    assert audit.count() == 5 * sv.select("file_name").distinct().count()  # the rerun audits nothing twice
    assert wh.read_silver().count() == cleaning.clean_states(sv).count()


def test_views_answer_analyst_sql(spark, scratch, sf001):
    wh = _warehouse(spark, scratch)
    wh.seed_staging(read_window_metrics(spark, sf001))
    out = view_sql(spark, f"SELECT FLIGHT_DATE, SUM(TOTAL_FLIGHTS) AS TOTAL FROM {wh.daily_view} GROUP BY FLIGHT_DATE")
    assert out.columns == ["flight_date", "total"]
    expected = read_window_metrics(spark, sf001).groupBy().sum("total_flights").first()[0]
    assert sum(r["total"] for r in out.collect()) == expected
    wh.setup()  # a second setup changes nothing
    assert wh.read_staging().count() == read_window_metrics(spark, sf001).count()


def test_bucketed_archive_dedups_without_a_shuffle(spark, scratch, sf001):
    wh = _warehouse(spark, scratch)
    sv = read_state_vectors(spark, sf001)
    wh.store_archive(sv, buckets=8)
    wh.store_archive(sv, buckets=8)  # files already stored are skipped
    archive = wh.read_archive()
    assert archive.count() == sv.count()
    silver = cleaning.clean_states(archive)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert sorted(map(tuple, silver.collect()), key=str) == sorted(map(tuple, cleaning.clean_states(sv).collect()), key=str)


def test_setup_reattaches_stored_partitions(spark, scratch, sf001):
    wh = _warehouse(spark, scratch)
    wh.seed_staging(read_window_metrics(spark, sf001))
    before = wh.read_staging().count()
    spark.sql(f"DROP TABLE {wh.staging}")  # the catalog forgets the table, as a new session would
    wh.setup()
    assert wh.read_staging().count() == before
