"""Silver, quality verdicts and load profiles straight from raw landed files.

Each landed file is its own snapshot, keyed by ``file_id``: two files with
identical bodies are two snapshots. The same dedup and cleaning rules as for
the archive apply; a raw null is a JSON null, while text such as ``N/A`` is
present (so it counts as a signal) but parses to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviolake.functions import window_start
from aviolake.operators import cleaning, gold, quality
from aviolake.sources.poll_json import named_poll_files, parse_payloads, raw_vectors

FILE_KEYS = ["file_id", "file_name"]


def annotate_landed(parsed: DataFrame, every_file: bool = False) -> DataFrame:
    """Chosen report per landed file and aircraft with the rule it fails (``reason``).

    With ``every_file``, a file without usable vectors has one row with a null ``pos``.
    """
    vectors = raw_vectors(parsed, every_file).select(
        *FILE_KEYS, "landed_at", "snapshot_time", "status", "n_states", "pos", "icao24", *cleaning.RAW_FIELDS
    )
    return cleaning.annotate(cleaning.pick_latest(cleaning.typed_vectors(vectors), FILE_KEYS))


def landed_silver(annotated: DataFrame) -> DataFrame:
    """Silver rows of landed files, keyed by file id, carrying the landing time."""
    return cleaning.silver_rows(annotated, ["file_id", "snapshot_time", "file_name", "landed_at"])


def clean_landed_files(poll_files: DataFrame) -> DataFrame:
    """Silver built from raw landed files, one snapshot per file."""
    parsed = parse_payloads(named_poll_files(poll_files))
    return landed_silver(annotate_landed(parsed)).drop("landed_at")


def landed_verdicts(parsed: DataFrame, silver: DataFrame) -> DataFrame:
    """Check violations per usable landed file (files not 'ok' are not listed)."""
    snapshots = parsed.where(F.col("status") == "ok").select(*FILE_KEYS, "snapshot_time")
    return quality.check_violations(silver.drop("snapshot_time"), snapshots, FILE_KEYS)


def landed_gold(silver: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Window aggregates of the landed files that pass the gate, with landing time."""
    passing = gold.passing_only(silver, quality.gate(verdicts, FILE_KEYS), FILE_KEYS)
    return gold.aggregate_windows(passing, FILE_KEYS, carry=["snapshot_time", "landed_at"])


def run_log(parsed: DataFrame, verdicts: DataFrame, gold_rows: DataFrame) -> DataFrame:
    """How the load of each file ended: the step that stopped it and why, its silver rows and merged groups.

    Steps are ``silver`` (the file is unusable), ``quality`` (a check fails)
    and the upsert. Figures of steps that were not reached are null.
    """
    merged = gold_rows.groupBy(*FILE_KEYS).agg(F.count(F.lit(1)).alias("merged"))
    gated = quality.gate(verdicts, FILE_KEYS).drop("snapshot_time")
    usable = F.col("status") == "ok"
    return parsed.select(*FILE_KEYS, "status").join(gated, FILE_KEYS, "left").join(merged, FILE_KEYS, "left").select(
        *FILE_KEYS,
        F.when(~usable, "silver").when(~F.col("passed"), "quality").alias("failed_step"),
        F.when(~usable, F.col("status")).otherwise(F.col("failed_check")).alias("reason"),
        F.when(usable, F.col("silver_rows")).alias("silver_rows"),
        F.when(F.col("passed"), F.coalesce("merged", F.lit(0).cast("bigint"))).alias("merged_rows"),
    )


def snapshot_profile(poll_files: DataFrame) -> DataFrame:
    """The figures the load logs for each ``flights_*.json`` file, as a table.

    Bodies are read and parsed once. Kept reports are counted per file, window
    and country, and those counts again per file, where the gate's checks are
    applied: after cleaning only missing ids and negative velocities can fail it.
    """
    annotated = annotate_landed(parse_payloads(named_poll_files(poll_files)), every_file=True)
    kept = F.col("pos").isNotNull() & F.col("reason").isNull()
    bad = F.col("icao24").isNull() | F.coalesce(F.col("s_velocity") < 0, F.lit(False))
    groups = annotated.groupBy(*FILE_KEYS, window_start("s_time_position").alias("window"), F.col("s_country").alias("country")).agg(
        F.max("n_states").alias("n_states"), F.count_if(kept).alias("rows"), F.count_if(kept & bad).alias("bad")
    )
    holds = F.col("rows") > 0
    files = groups.groupBy(*FILE_KEYS).agg(
        F.max("n_states").cast("bigint").alias("states_received"),
        F.sum("rows").alias("silver_rows"),
        F.count_distinct(F.when(holds, F.col("country"))).alias("silver_countries"),
        F.count_if(holds & F.col("window").isNotNull()).cast("bigint").alias("groups"),
        F.sum("bad").alias("bad"),
    )
    return files.select(
        *FILE_KEYS,
        "states_received",
        (F.col("states_received") == 0).alias("is_empty"),
        "silver_rows",
        "silver_countries",
        F.when(F.col("bad") == 0, F.col("groups")).otherwise(F.lit(0)).cast("bigint").alias("gold_rows"),
    )


def skipped_files(poll_files: DataFrame) -> DataFrame:
    """One audit row per ``flights_*.json`` file that cannot be used (``payload`` check)."""
    parsed = parse_payloads(named_poll_files(poll_files))
    return parsed.where(F.col("status") != "ok").select(
        *FILE_KEYS, "snapshot_time",
        F.lit(0).alias("check_order"), F.lit("payload").alias("check_name"),
        F.lit(1).cast("bigint").alias("violations"), F.lit(False).alias("passed"),
    )


def landed_quality_report(poll_files: DataFrame) -> DataFrame:
    """Audit rows per file: the five checks for usable files, one ``payload`` failure otherwise. Bodies are parsed once."""
    keys = [*FILE_KEYS, "status"]
    annotated = annotate_landed(parse_payloads(named_poll_files(poll_files)), every_file=True)
    reason = F.when(F.col("pos").isNull(), F.lit("no vector")).otherwise(F.col("reason"))
    checks = quality.report(quality.violations_from_stats(cleaning.snapshot_stats(annotated.withColumn("reason", reason), keys), keys), keys)
    usable = F.col("status") == "ok"
    return checks.where(usable | (F.col("check_order") == 1)).select(
        *FILE_KEYS,
        "snapshot_time",
        F.when(usable, F.col("check_order")).otherwise(0).alias("check_order"),
        F.when(usable, F.col("check_name")).otherwise("payload").alias("check_name"),
        F.when(usable, F.col("violations")).otherwise(1).alias("violations"),
        (usable & F.col("passed")).alias("passed"),
    )
