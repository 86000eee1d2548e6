"""Replay a table of landed poll files as arrivals of a stream that stops and restarts.

The files up to the middle landing time are written to an inbox and streamed;
then the later ones arrive and the stream resumes from its checkpoint. Both
parts are written in parallel, and only the landing time in the middle is
brought to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aviolake import jobs, session
from aviolake.functions import timestamp_to_epoch
from aviolake.plans.warehouse import Warehouse
from aviolake.sources import bronze as bronze_io
from aviolake.sources.tables import read_poll_files, read_window_metrics
from aviolake.streaming import flights, loads


def replay(files: DataFrame, root: str, start_stream: Callable[[str, str], StreamingQuery]) -> None:
    """Run ``start_stream(inbox, checkpoint)`` to its end for the earlier half of ``files``, then again for the rest."""
    landed = timestamp_to_epoch("landed_at")
    middle = files.agg(F.percentile_approx(landed, 0.5)).first()[0] or 0
    later = F.coalesce(landed > middle, F.lit(True))  # files without a landing time arrive with the later ones
    for part in (files.where(~later), files.where(later)):
        part.write.mode("append").parquet(f"{root}/inbox")
        loads.run_to_end(start_stream(f"{root}/inbox", f"{root}/checkpoint"))


def stream_land_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    jobs._ready(spark)
    wh = Warehouse(spark, session.new_run_folder(spark, "stream_land"), session.new_namespace_prefix()).setup()
    replay(
        read_poll_files(spark, folder), session.new_run_folder(spark, "stream"),
        lambda inbox, ckpt: loads.stream_land_poll_files(spark, inbox, wh.bronze, ckpt),
    )
    return bronze_io.read_bronze(spark, wh.bronze)


def stream_load(spark: SparkSession, folder: str) -> DataFrame:
    jobs._ready(spark)
    wh = Warehouse(spark, session.new_run_folder(spark, "stream_load"), session.new_namespace_prefix()).setup()
    wh.seed_staging(read_window_metrics(spark, folder))
    replay(
        read_poll_files(spark, folder), session.new_run_folder(spark, "stream"),
        lambda inbox, ckpt: loads.stream_load(spark, inbox, wh, ckpt, jobs.MONTH_END_LOAD),
    )
    return wh.read_staging()


def stream_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    jobs._ready(spark)
    wh = Warehouse(spark, session.new_run_folder(spark, "stream_quality"), session.new_namespace_prefix()).setup()
    replay(
        read_poll_files(spark, folder), session.new_run_folder(spark, "stream"),
        lambda inbox, ckpt: loads.stream_quality_report(spark, inbox, wh, ckpt),
    )
    return wh.read_audit().select(*loads.QUALITY_COLUMNS)


def stream_snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    jobs._ready(spark)
    out = f"{session.new_run_folder(spark, 'stream_profile')}/profile"
    replay(
        read_poll_files(spark, folder), session.new_run_folder(spark, "stream"),
        lambda inbox, ckpt: loads.stream_snapshot_profile(spark, inbox, out, ckpt),
    )
    return loads.read_batches(spark, out, loads.PROFILE_SCHEMA)


def stream_live_positions(spark: SparkSession, folder: str) -> DataFrame:
    jobs._ready(spark)
    out = f"{session.new_run_folder(spark, 'stream_positions')}/positions"
    replay(
        read_poll_files(spark, folder), session.new_run_folder(spark, "stream"),
        lambda inbox, ckpt: loads.stream_live_positions(spark, inbox, out, ckpt),
    )
    return loads.read_positions(spark, out)


def stream_flight_tracks(spark: SparkSession, folder: str) -> DataFrame:
    jobs._ready(spark)
    wh = Warehouse(spark, session.new_run_folder(spark, "stream_flights"), session.new_namespace_prefix()).setup()
    tables = flights.FlightTables(wh)
    replay(
        read_poll_files(spark, folder), session.new_run_folder(spark, "stream"),
        lambda inbox, ckpt: flights.stream_flight_tracks(spark, inbox, tables, ckpt),
    )
    return tables.read()
