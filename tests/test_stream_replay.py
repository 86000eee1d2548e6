"""Replayed streams end where the batch jobs end."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from aviolake import jobs, session
from aviolake.operators import landed
from aviolake.plans import batch
from aviolake.plans.warehouse import Warehouse
from aviolake.sources import reference_sql
from aviolake.sources.tables import read_poll_files, read_window_metrics
from aviolake.streaming import loads, replay


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_landing_equals_the_input(spark):
    got = _rows(replay.stream_land_poll_files(spark, _folder()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW poll_files AS SELECT * FROM read_parquet('{_folder()}/poll_files.parquet')")
    want = sorted(con.execute(reference_sql.LAND_POLL_FILES_SQL).fetchall(), key=str)
    assert got == want


def test_stream_load_equals_one_batch(spark):
    streamed = _rows(replay.stream_load(spark, _folder()))
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_folder(spark, "check_batch"), session.new_namespace_prefix()).setup()
    wh.seed_staging(read_window_metrics(spark, _folder()))
    batch.load_landed(wh, read_poll_files(spark, _folder()), jobs.MONTH_END_LOAD)
    assert streamed == _rows(wh.read_staging())


def test_stream_reports_equal_batch_reports(spark):
    files = read_poll_files(spark, _folder())
    assert _rows(replay.stream_quality_report(spark, _folder())) == _rows(landed.landed_quality_report(files).select(*loads.QUALITY_COLUMNS))
    assert _rows(replay.stream_snapshot_profile(spark, _folder())) == _rows(landed.snapshot_profile(files))


def test_files_without_a_landing_time_are_streamed(spark, scratch):
    files = read_poll_files(spark, _folder()).limit(6)
    unknown = files.limit(1).withColumn("landed_at", F.lit(None).cast(files.schema["landed_at"].dataType))
    files = spark.createDataFrame(files.unionByName(unknown).collect(), files.schema)

    def copy(inbox, checkpoint):
        arrived = spark.readStream.schema(files.schema).parquet(inbox)
        return arrived.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(f"{scratch}/out", "parquet")

    replay.replay(files, scratch, copy)
    assert _rows(spark.read.schema(files.schema).parquet(f"{scratch}/out")) == _rows(files)
