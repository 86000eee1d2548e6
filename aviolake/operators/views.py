"""Analytics over the window staging table: daily summary and trailing 24 hours.

These are the business-facing views. Every staging row counts, including a
key stored twice. Means are unweighted means of the stored window means,
rounded half away from zero. The clock is always an argument (``as_of``),
so results are reproducible; the catalog views bind it to the real clock.

Filters on ``window_start`` are plain range predicates, so they reach the
Parquet scan and prune date partitions of a partitioned staging table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviolake.functions import mean_half_up, timestamp_to_epoch

TRAILING_HOURS = 24
# A load older than this many minutes means the pipeline has stopped loading.
STALE_AFTER_MINUTES = 40


def _ts(value: dt.datetime) -> Column:
    # Through text, so the literal never depends on a time zone.
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _daily_rollup(window_metrics: DataFrame) -> DataFrame:
    return window_metrics.groupBy(
        F.to_date("window_start").alias("flight_date"), "origin_country"
    ).agg(
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        mean_half_up("avg_velocity", 2).alias("avg_velocity"),
        F.max("max_velocity").alias("peak_velocity"),
        mean_half_up("avg_altitude", 1).alias("avg_altitude"),
        F.sum("on_ground_count").cast("bigint").alias("total_on_ground"),
    )


def _with_rank(daily: DataFrame) -> DataFrame:
    # Ranked within a date over that date's countries, after aggregation.
    by_volume = Window.partitionBy("flight_date").orderBy(F.desc("total_flights"))
    return daily.select("*", F.rank().over(by_volume).alias("rank_by_volume"))


def country_daily_summary(window_metrics: DataFrame) -> DataFrame:
    """Per date and country: traffic, mean speed and altitude, peak, ground count, rank."""
    return _with_rank(_daily_rollup(window_metrics))


def today_summary(window_metrics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The daily summary rows of the date of ``as_of``.

    Only that date's staging rows are read: the date filter is applied as a
    range on ``window_start`` before the aggregation, where it prunes files.
    """
    day = dt.datetime.combine(as_of.date(), dt.time())
    same_day = window_metrics.where(
        (F.col("window_start") >= _ts(day)) & (F.col("window_start") < _ts(day + dt.timedelta(days=1)))
    )
    return _with_rank(_daily_rollup(same_day))


def rolling_24h_activity(window_metrics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per country, traffic since ``as_of`` minus 24 hours (inclusive, no upper bound)."""
    since = as_of - dt.timedelta(hours=TRAILING_HOURS)
    recent = window_metrics.where(F.col("window_start") >= _ts(since))
    return recent.groupBy("origin_country").agg(
        F.sum("total_flights").cast("bigint").alias("flights_last_24h"),
        mean_half_up("avg_velocity", 2).alias("avg_velocity_last_24h"),
        F.max("load_time").alias("last_loaded_at"),
    )


def total_flights_24h(window_metrics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: flights in the trailing 24 hours; null when there are none."""
    return rolling_24h_activity(window_metrics, as_of).agg(
        F.sum("flights_last_24h").cast("bigint").alias("total_flights")
    )


def active_countries_24h(window_metrics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: distinct countries with traffic in the trailing 24 hours."""
    return rolling_24h_activity(window_metrics, as_of).agg(
        F.count_distinct("origin_country").alias("countries")
    )


def daily_trend(window_metrics: DataFrame) -> DataFrame:
    """Total flights per date over the whole staging history, ascending."""
    return (
        window_metrics.groupBy(F.to_date("window_start").alias("flight_date"))
        .agg(F.sum("total_flights").cast("bigint").alias("total_flights"))
        .orderBy("flight_date")
    )


def load_freshness(window_metrics: DataFrame, as_of: dt.datetime,
                   stale_after_minutes: int = STALE_AFTER_MINUTES) -> DataFrame:
    """One row: the latest load in the trailing 24 hours, its age in minutes, and staleness."""
    latest = rolling_24h_activity(window_metrics, as_of).agg(
        F.max("last_loaded_at").alias("last_loaded_at")
    )
    age_seconds = timestamp_to_epoch(_ts(as_of)) - timestamp_to_epoch("last_loaded_at")
    minutes = F.when(age_seconds >= 0, F.floor(age_seconds / 60)).otherwise(F.ceil(age_seconds / 60))
    return latest.select(
        "last_loaded_at",
        minutes.cast("bigint").alias("minutes_since_load"),
        (F.col("last_loaded_at").isNull() | (minutes > stale_after_minutes)).alias("is_stale"),
    )


def country_hourly_profile(window_metrics: DataFrame) -> DataFrame:
    """Flights per country and hour of day over the whole history, with the hour's share.

    The share is the hour's flights over the country's flights in all hours.
    The ratio is taken after aggregation, over at most 24 rows per country.
    """
    hourly = window_metrics.groupBy("origin_country", F.hour("window_start").alias("hour")).agg(
        F.sum("total_flights").cast("bigint").alias("flights"),
        F.count(F.lit(1)).alias("windows"),
    )
    per_country = Window.partitionBy("origin_country")
    total = F.sum("flights").over(per_country)
    return hourly.select(
        "origin_country", "hour", "flights", "windows",
        F.when(total > 0, F.col("flights") / total).alias("share"),
    )
