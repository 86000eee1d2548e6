"""Set-based operations on the window staging table.

The staging table is keyed on ``(window_start, origin_country)``, but the key
was never enforced, so a key can be stored more than once. The upsert
replaces the measures of every stored row of a matched key (a later load
wins, even with a smaller count) and inserts keys it has not seen; nothing is
ever deleted. It is expressed as a left join plus an anti join and a union,
so one load is one set-based job, however many rows it carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviolake import schemas

KEYS = ["window_start", "origin_country"]
MEASURES = schemas.GOLD_MEASURES


def _ts(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_staging(frame: DataFrame) -> DataFrame:
    """Cast to the staging layout (eight columns, counts as bigint)."""
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STAGING.fields])


def latest_per_key(gold: DataFrame, order: list[str]) -> DataFrame:
    """Reduce gold to one row per staging key: the greatest by ``order`` wins.

    ``order`` names gold columns compared in turn (for example snapshot time,
    then landing time, then file name). This is an aggregation, combined
    map-side, so a key touched by many snapshots costs no more than others.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(m) for m in MEASURES])).alias("w")
    return gold.groupBy(*KEYS).agg(best).select(*KEYS, *[F.col(f"w.{m}").alias(m) for m in MEASURES])


def upsert(target: DataFrame, source: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The staging rows after loading ``source`` (one row per key) at ``load_time``."""
    src = source.select(*KEYS, *[F.col(m).alias(f"s_{m}") for m in MEASURES], F.lit(True).alias("s_hit"))
    hit = F.col("s_hit").isNotNull()
    return as_staging(as_staging(target).join(src, KEYS, "full_outer").select(
        *KEYS,
        *[F.when(hit, F.col(f"s_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        F.when(hit, _ts(load_time)).otherwise(F.col("load_time")).alias("load_time"),
    ))


def upsert_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per source key: insert or update, matched rows, old and new flights, and whether anything changes.

    The target is first reduced to one row per key (row count, and per
    measure its least and greatest value and how many rows know it). That is
    enough to tell exactly whether any stored row differs from the source,
    null equal to null, and it is combined map-side, so a key stored very
    many times never moves as a group.
    """
    target = as_staging(target)
    per_key = target.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("target_rows"),
        *[agg for m in MEASURES for agg in (
            F.min(m).alias(f"lo_{m}"), F.max(m).alias(f"hi_{m}"), F.count(m).alias(f"known_{m}"))],
    )
    joined = source.select(*KEYS, *MEASURES).join(per_key, KEYS, "left")
    rows = F.coalesce(F.col("target_rows"), F.lit(0).cast("bigint"))

    def all_equal(m: str) -> Column:
        v = F.col(m).cast("double")
        same_null = v.isNull() & (F.col(f"known_{m}") == 0)
        same_value = (
            v.isNotNull() & (F.col(f"known_{m}") == F.col("target_rows"))
            & (F.col(f"lo_{m}").cast("double") == v) & (F.col(f"hi_{m}").cast("double") == v)
        )
        return same_null | same_value

    unchanged = F.lit(True)
    for m in MEASURES:
        unchanged = unchanged & all_equal(m)
    return joined.select(
        *KEYS,
        F.when(rows > 0, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        rows.alias("target_rows"),
        F.col("hi_total_flights").cast("bigint").alias("old_total_flights"),
        F.col("total_flights").cast("bigint").alias("new_total_flights"),
        ((rows == 0) | ~F.coalesce(unchanged, F.lit(False))).alias("changed"),
    )


def duplicate_keys(target: DataFrame) -> DataFrame:
    """Keys stored more than once: how often, distinct flight counts, first and last load."""
    return (
        target.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("total_flights").alias("distinct_flights"),
            F.min("load_time").alias("first_load"),
            F.max("load_time").alias("last_load"),
        )
        .where(F.col("row_count") > 1)
    )


def dedup(target: DataFrame) -> DataFrame:
    """One row per key: the most recently loaded, then most flights, then fastest (nulls last)."""
    target = as_staging(target)
    rest = [c for c in schemas.STAGING_COLUMNS if c not in KEYS]
    best = F.max(
        F.struct(
            F.col("load_time").alias("o_load"),
            F.col("total_flights").alias("o_flights"),
            F.col("avg_velocity").isNotNull().alias("o_known"),
            F.col("avg_velocity").alias("o_velocity"),
            *[F.col(c) for c in rest],
        )
    ).alias("w")
    return target.groupBy(*KEYS).agg(best).select(*KEYS, *[F.col(f"w.{c}").alias(c) for c in rest])
