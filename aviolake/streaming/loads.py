"""Continuous loads of landed poll files with Structured Streaming.

The source is a folder into which landed poll-file records
(``file_id, file_name, landed_at, body``) arrive as Parquet files; Spark's
file source picks up new files oldest first and records its progress in the
checkpoint. Each micro-batch runs the same batch operators as the scheduled
load inside ``foreachBatch``; there is no streaming state, because every
snapshot is cleaned, gated and aggregated on its own.

Every micro-batch write is idempotent, so a batch replayed after a failure
or a restart changes nothing:

* bronze landing skips file ids already landed;
* a micro-batch keeps the load time of its first try, and audit rows already
  stored under that time are not added again;
* per-file profiles are written to a folder named after the batch id, replaced
  on replay;
* the staging upsert with the same files and load time gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aviolake import schemas
from aviolake.operators import landed
from aviolake.plans import batch
from aviolake.plans.warehouse import Warehouse
from aviolake.sources import bronze as bronze_io


def poll_file_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll-file records as a stream, with an explicit schema."""
    reader = spark.readStream.schema(schemas.POLL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def start_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def _stream_key(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _in_landing_order(batch_df: DataFrame) -> DataFrame:
    return batch_df.select(*schemas.POLL_FILES.fieldNames())


def stream_land_poll_files(spark: SparkSession, inbox: str, bronze_table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Land arriving poll files in the bronze table, each file id once."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        bronze_io.land_poll_files(batch_df.sparkSession, bronze_table, _in_landing_order(batch_df))

    return start_stream(poll_file_stream(spark, inbox, max_files_per_trigger), handle, checkpoint, available_now)


def stream_load(spark: SparkSession, inbox: str, warehouse: Warehouse, checkpoint: str,
                load_time: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Parse, clean, gate, aggregate and upsert each micro-batch of arriving files.

    Rows are stamped with the time their micro-batch first began, or with
    ``load_time`` when past arrivals are replayed. A stream is known by its
    checkpoint, so a micro-batch that is tried again keeps its time.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        stamp = load_time or warehouse.load_time_of(_stream_key(checkpoint), batch_id, _utc_now())
        batch.load_landed(warehouse, _in_landing_order(batch_df), stamp)

    return start_stream(poll_file_stream(spark, inbox, max_files_per_trigger), handle, checkpoint, available_now)


def stream_quality_report(spark: SparkSession, inbox: str, warehouse: Warehouse, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append the quality rows of each arriving file to the warehouse's audit table, once per file."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        stamp = warehouse.load_time_of(_stream_key(checkpoint), batch_id, _utc_now())
        warehouse.append_audit(landed.landed_quality_report(_in_landing_order(batch_df)), stamp)

    return start_stream(poll_file_stream(spark, inbox, max_files_per_trigger), handle, checkpoint, available_now)


def stream_snapshot_profile(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Write the load profile of each arriving file, one folder per micro-batch."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        rows = landed.snapshot_profile(_in_landing_order(batch_df))
        rows.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return start_stream(poll_file_stream(spark, inbox, max_files_per_trigger), handle, checkpoint, available_now)


def newest_positions(rows: DataFrame) -> DataFrame:
    """Per aircraft the row with the latest fix, ties to the greatest file id."""
    values = [c for c in POSITION_COLUMNS if c not in ("icao24", "time_position", "file_id")]
    newest = rows.groupBy("icao24").agg(F.max(F.struct("time_position", "file_id", *values)).alias("p"))
    return newest.select("icao24", "p.*").select(*POSITION_COLUMNS)


def stream_live_positions(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep every aircraft's latest known position current as files arrive.

    Each micro-batch writes the whole table, one row per aircraft, as a new
    version next to the one before and never changes an older one. A
    micro-batch that is replayed after a failure starts from the same version
    again. Late files cannot replace newer fixes.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        silver = landed.clean_landed_files(_in_landing_order(batch_df))
        known = silver.select(*POSITION_COLUMNS).dropna(subset=["icao24", "time_position", "longitude", "latitude"])
        if batch_id > 0:
            known = known.unionByName(batch_df.sparkSession.read.parquet(f"{out}/version={batch_id - 1}"))
        newest_positions(known).write.mode("overwrite").parquet(f"{out}/version={batch_id}")

    return start_stream(poll_file_stream(spark, inbox, max_files_per_trigger), handle, checkpoint, available_now)


def read_positions(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of the position table."""
    versions = spark.read.parquet(out)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).select(*POSITION_COLUMNS)


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows written by a per-batch stream, without the batch folder column."""
    return spark.read.schema(schema).parquet(out).select(*[f.split()[0] for f in schema.split(",")])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to drain its input and stop; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.id} failed: {error}")


POSITION_COLUMNS = [
    "icao24", "time_position", "longitude", "latitude", "baro_altitude", "on_ground", "velocity",
    "callsign", "origin_country", "file_id",
]
QUALITY_COLUMNS = ["file_id", "file_name", "check_order", "check_name", "violations", "passed"]
PROFILE_SCHEMA = (
    "file_id bigint, file_name string, states_received bigint, is_empty boolean, "
    "silver_rows bigint, silver_countries bigint, gold_rows bigint"
)
