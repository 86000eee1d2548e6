"""Data-quality gate between silver and gold.

Five checks run per snapshot, in this order; the first that fails names the
failure and the snapshot's rows never reach gold. A failing snapshot does not
stop the others: failures become rows of an audit table instead of errors.

All checks of all snapshots are computed by one grouped aggregation over
silver, plus the list of snapshots, so snapshots left with no silver rows
still get a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The checks in the order they are applied.
CHECKS = ["min_rows", "unique_id", "id_not_null", "velocity_non_negative", "country_not_null"]


def violations_from_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Violations per check from per-snapshot figures over the kept rows.

    ``stats`` holds ``snapshot_time``, ``kept_rows``, ``kept_ids`` (distinct
    non-null ids), ``kept_null_ids``, ``kept_negative_velocity`` and
    ``kept_null_country``; missing figures count as zero.
    """
    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    rows = z("kept_rows")
    distinct_ids = z("kept_ids") + F.when(z("kept_null_ids") > 0, 1).otherwise(0)
    return stats.select(
        *keys,
        "snapshot_time",
        rows.alias("silver_rows"),
        F.when(rows == 0, 1).otherwise(0).cast("bigint").alias("min_rows"),
        (rows - distinct_ids).cast("bigint").alias("unique_id"),
        z("kept_null_ids").alias("id_not_null"),
        z("kept_negative_velocity").alias("velocity_non_negative"),
        z("kept_null_country").alias("country_not_null"),
    )


def check_violations(silver: DataFrame, snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot, the number of violations of each check.

    ``snapshots`` lists every snapshot (``keys`` plus ``snapshot_time``);
    ``silver`` holds their kept rows. Duplicate ids count null as one value.
    """
    stats = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_distinct("icao24").alias("kept_ids"),
        F.count_if(F.col("icao24").isNull()).cast("bigint").alias("kept_null_ids"),
        F.count_if(F.col("velocity") < 0).cast("bigint").alias("kept_negative_velocity"),
        F.count_if(F.col("origin_country").isNull()).cast("bigint").alias("kept_null_country"),
    )
    return violations_from_stats(snapshots.join(stats, keys, "left"), keys)


def gate(violations: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot: passed, and the first failing check (null when it passed)."""
    first_failed = F.lit(None).cast("string")
    for name in reversed(CHECKS):
        first_failed = F.when(F.col(name) > 0, F.lit(name)).otherwise(first_failed)
    return violations.select(
        *keys,
        "snapshot_time",
        "silver_rows",
        first_failed.isNull().alias("passed"),
        first_failed.alias("failed_check"),
    )


def report(violations: DataFrame, keys: list[str]) -> DataFrame:
    """One audit row per snapshot and check: its order, violations and verdict."""
    entries = ", ".join(f"{i + 1}, '{name}', {name}" for i, name in enumerate(CHECKS))
    long = violations.select(
        *keys,
        "snapshot_time",
        F.expr(f"stack({len(CHECKS)}, {entries}) AS (check_order, check_name, violations)"),
    )
    return long.select(
        *keys,
        "snapshot_time",
        F.col("check_order").cast("int").alias("check_order"),
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


# Columns the checks read; silver without them cannot be gated.
REQUIRED_COLUMNS = ["icao24", "origin_country", "velocity", "on_ground", "time_position"]

# What a failed check means, for the error raised in strict mode.
FAILURE_MESSAGES = {
    "min_rows": "silver has no rows, expected at least 1",
    "unique_id": "Duplicate icao24 values survived the dedup",
    "id_not_null": "null icao24 values",
    "velocity_non_negative": "negative velocity values",
    "country_not_null": "null origin_country values",
}


def require_columns(silver: DataFrame) -> None:
    """Raise ``ValueError`` when silver lacks a column the checks read."""
    missing = [c for c in REQUIRED_COLUMNS if c not in silver.columns]
    if missing:
        raise ValueError(f"silver is missing required columns: {missing}")


def assert_passed(verdicts: DataFrame, keys: list[str]) -> None:
    """Strict mode: raise ``ValueError`` naming the first failing check of a failed snapshot.

    Only failing snapshots reach the driver, and at most one of them.
    """
    failed = verdicts.where(~F.col("passed")).select(*keys, "failed_check").limit(1).collect()
    if failed:
        row = failed[0]
        where = ", ".join(f"{k}={row[k]}" for k in keys)
        raise ValueError(f"quality check '{row['failed_check']}' failed ({where}): "
                         f"{FAILURE_MESSAGES[row['failed_check']]}")
