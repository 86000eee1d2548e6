"""Gold: five-minute window aggregates per country and snapshot.

Each snapshot is aggregated on its own, so ``total_flights`` counts aircraft
sightings within one poll. Only snapshots that passed the quality gate and
rows with a position time reach gold; a row without one has no window.
The aggregation is a plain ``groupBy`` with partial (map-side) aggregation,
so a busy country is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviolake.functions import mean_half_even, window_start

WINDOW_SECONDS = 300


def aggregate_windows(silver: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Window metrics of every silver row that has a position time.

    Grouped per snapshot (``keys``), window start and exact country text.
    Means skip missing values and are rounded half-to-even (velocity to 2
    decimals, altitude to 1); the maximum is unrounded. ``carry`` names
    per-snapshot columns kept alongside (their maximum).
    """
    carry = carry or []
    timed = silver.where(F.col("time_position").isNotNull()).withColumn(
        "window_start", window_start("time_position", WINDOW_SECONDS)
    )
    return timed.groupBy(*keys, "window_start", "origin_country").agg(
        *[F.max(c).alias(c) for c in carry],
        F.count(F.lit(1)).alias("total_flights"),
        mean_half_even("velocity", 2).alias("avg_velocity"),
        F.max("velocity").alias("max_velocity"),
        mean_half_even("baro_altitude", 1).alias("avg_altitude"),
        F.count_if(F.col("on_ground")).cast("bigint").alias("on_ground_count"),
    )


def passing_only(frame: DataFrame, verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of snapshots the gate passed.

    The verdict table has one row per snapshot; adaptive execution broadcasts
    it when its measured size is small and falls back to a shuffle join when
    it is not.
    """
    passed = verdicts.where(F.col("passed")).select(*keys)
    return frame.join(passed, keys, "left_semi")


def window_aggregates(silver: DataFrame, verdicts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Gold rows of passing snapshots, in the layout of the gold table."""
    keys = keys or ["file_name"]
    gold = aggregate_windows(passing_only(silver, verdicts, keys), keys, carry=["snapshot_time"])
    return gold.select(
        *keys, "snapshot_time", "window_start", "origin_country", "total_flights",
        "avg_velocity", "max_velocity", "avg_altitude", "on_ground_count",
    )


def reconcile(silver: DataFrame, verdicts: DataFrame, gold: DataFrame, keys: list[str]) -> DataFrame:
    """Per passing snapshot: silver rows with and without a time, gold flights, and whether they balance."""
    counts = passing_only(silver, verdicts, keys).groupBy(*keys).agg(
        F.count_if(F.col("time_position").isNotNull()).cast("bigint").alias("silver_timed"),
        F.count_if(F.col("time_position").isNull()).cast("bigint").alias("silver_untimed"),
    )
    flights = gold.groupBy(*keys).agg(F.sum("total_flights").cast("bigint").alias("gold_flights"))
    passed = verdicts.where(F.col("passed")).select(*keys)
    out = passed.join(counts, keys, "left").join(flights, keys, "left")
    timed = F.coalesce(F.col("silver_timed"), F.lit(0).cast("bigint"))
    gold_flights = F.coalesce(F.col("gold_flights"), F.lit(0).cast("bigint"))
    return out.select(
        *keys,
        timed.alias("silver_timed"),
        F.coalesce(F.col("silver_untimed"), F.lit(0).cast("bigint")).alias("silver_untimed"),
        gold_flights.alias("gold_flights"),
        (gold_flights == timed).alias("balanced"),
    )
