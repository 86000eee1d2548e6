"""Batch loads: the scheduled pipeline run over any number of snapshots at once.

clean -> write silver -> quality gate (audited) -> gold of passing
snapshots -> upsert into staging. Every stage is keyed by snapshot, so one
job handles a single new poll or a month of backfill alike. A failing
snapshot is recorded in the audit table and left out; it never stops the
others. Reruns give the same staging rows: silver and staging partitions are
replaced, not appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviolake import session
from aviolake.functions import matches_poll_file_name, snapshot_seconds
from aviolake.operators import cleaning, gold, landed, quality, staging
from aviolake.plans.warehouse import Warehouse
from aviolake.sources import bronze as bronze_io
from aviolake.sources.poll_json import named_poll_files, parse_payloads

ARCHIVE_KEYS = ["file_name"]


def stage_archive(warehouse: Warehouse, state_vectors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write silver for the archived snapshots, then gate and aggregate from the stored silver.

    Returns the stored silver of these snapshots, the quality violations per
    snapshot and the gold rows (with each file's landing time). Reading silver
    back from its table cuts the lineage: gate and gold start from Parquet,
    not from a second run of the dedup.
    """
    # Every stored file is a snapshot, also when none of its rows survive
    # cleaning. The list has one row per file and several steps below read
    # it, so it is computed once and checkpointed to the shared folder.
    session.shared_root(warehouse.spark)
    snapshots = state_vectors.groupBy("file_name").agg(
        F.max(snapshot_seconds("snapshot_time", "file_name")).alias("snapshot_time"),
        F.max("landed_at").alias("landed_at"),
    ).checkpoint()
    warehouse.write_silver(cleaning.clean_states(state_vectors), snapshots)
    silver = warehouse.silver_of(snapshots)
    violations = quality.check_violations(silver, snapshots.select("file_name", "snapshot_time"), ARCHIVE_KEYS)
    verdicts = quality.gate(violations, ARCHIVE_KEYS)
    rows = gold.window_aggregates(silver, verdicts, ARCHIVE_KEYS).join(
        snapshots.select("file_name", "landed_at"), "file_name"
    )
    return silver, violations, rows


def upsert_source(gold_rows: DataFrame) -> DataFrame:
    """One row per staging key: the latest snapshot, then landing, then file name wins."""
    return staging.latest_per_key(gold_rows, ["snapshot_time", "landed_at", "file_name"])


def load_archive(warehouse: Warehouse, state_vectors: DataFrame, load_time: dt.datetime) -> int:
    """Load archived snapshots into staging; returns the number of upserted keys."""
    _, violations, rows = stage_archive(warehouse, state_vectors)
    warehouse.append_audit(quality.report(violations, ARCHIVE_KEYS), load_time)
    return warehouse.upsert(upsert_source(rows), load_time)


def batch_load(warehouse: Warehouse, state_vectors: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Run the whole load over ``state_vectors``; returns the staging table afterwards."""
    warehouse.setup()
    load_archive(warehouse, state_vectors, load_time)
    return warehouse.read_staging()


def load_landed(warehouse: Warehouse, poll_files: DataFrame, load_time: dt.datetime, run_log: str | None = None) -> int:
    """Load raw landed files into staging, one snapshot per file.

    Files that are misnamed, unparseable or fail the gate are audited and
    skipped. Per key, the file with the latest landing time, then the
    greatest id, wins. With ``run_log``, how each file's load ended is written
    to that folder. Returns the number of upserted keys.
    """
    # A load is one batch of files (one replayed day or one micro-batch), so
    # its parsed files and silver are kept for the audit, gate and gold steps
    # instead of being parsed and deduplicated once per step.
    misnamed = poll_files.where(~matches_poll_file_name("file_name")).select(
        *landed.FILE_KEYS, F.lit(None).cast("bigint").alias("snapshot_time"), F.lit(0).alias("check_order"),
        F.lit("file_name").alias("check_name"), F.lit(1).cast("bigint").alias("violations"), F.lit(False).alias("passed"),
    )
    parsed = parse_payloads(named_poll_files(poll_files)).drop("body").persist()
    silver = landed.landed_silver(landed.annotate_landed(parsed)).persist()
    try:
        quality.require_columns(silver)
        verdicts = landed.landed_verdicts(parsed, silver)
        checks = quality.report(verdicts, landed.FILE_KEYS)
        payload = parsed.where(F.col("status") != "ok").select(
            *landed.FILE_KEYS, "snapshot_time", F.lit(0).alias("check_order"), F.lit("payload").alias("check_name"),
            F.lit(1).cast("bigint").alias("violations"), F.lit(False).alias("passed"),
        )
        skipped = payload.unionByName(misnamed)
        warehouse.append_audit(checks.unionByName(skipped), load_time)  # usable and skipped files alike
        warehouse.write_silver(silver, parsed)
        rows = landed.landed_gold(silver, verdicts)
        source = staging.latest_per_key(rows, ["landed_at", "file_id"])
        upserted = warehouse.upsert(source, load_time)
        if run_log:
            landed.run_log(parsed, verdicts, rows).write.mode("overwrite").parquet(run_log)
        return upserted
    finally:
        silver.unpersist()
        parsed.unpersist()


def replay_landed_day(warehouse: Warehouse, day: dt.date, load_time: dt.datetime) -> DataFrame:
    """Replay one landing day from bronze through cleaning, gate, aggregation and upsert."""
    day_files = bronze_io.read_bronze(warehouse.spark, warehouse.bronze).where(
        F.col("land_date") == F.lit(day.isoformat()).cast("date")
    )
    load_landed(warehouse, day_files.drop("land_date"), load_time)
    return warehouse.read_staging()
