"""What traffic is usual for a country at an hour of the day: windows far from it, and a forecast from it.

Both read the staging table reduced to one row per window and country. A window
without a row for a country still counts: as no flights, if any country has a
row for that time, and not at all if the whole load is missing. These zeros are
counted, not made, so a country costs no more rows than it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviolake.operators import staging

UNUSUAL_SCORE = 5.0
FORECAST_HOURS = 24


def _every_hour(countries: DataFrame, hours: int = 24) -> DataFrame:
    return countries.select("origin_country", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))


def traffic_anomalies(window_metrics: DataFrame, limit: float = UNUSUAL_SCORE) -> DataFrame:
    """Windows whose flights are far from the country's median of that hour, measured in median differences from it.

    A spread below one flight counts as one. A country that vanishes from
    loaded windows is reported with its zeros.
    """
    counts = staging.dedup(window_metrics).select("window_start", "origin_country", "total_flights", F.hour("window_start").alias("hour"))
    windows = counts.select("window_start", "hour").distinct()
    keys = ["origin_country", "hour"]
    present = counts.groupBy(*keys, "total_flights").agg(F.count(F.lit(1)).alias("times"))
    held = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("held"))
    absent = (
        _every_hour(counts.select("origin_country").distinct())
        .join(windows.groupBy("hour").agg(F.count(F.lit(1)).alias("loaded")), "hour")
        .join(held, keys, "left")
        .select(*keys, F.lit(0).cast("bigint").alias("total_flights"), (F.col("loaded") - F.coalesce("held", F.lit(0))).alias("times"))
    )
    values = present.unionByName(absent.where("times > 0"))
    expected = values.groupBy(*keys).agg(F.percentile("total_flights", 0.5, F.col("times")).alias("expected_flights"))
    off = F.abs(F.col("total_flights") - F.col("expected_flights"))
    usual = values.join(expected, keys).groupBy(*keys).agg(
        F.first("expected_flights").alias("expected_flights"), F.percentile(off, 0.5, F.col("times")).alias("spread")
    )

    def score(flights: Column) -> Column:
        return (flights - F.col("expected_flights")) / F.greatest("spread", F.lit(1.0))

    silent = usual.where(F.abs(score(F.lit(0))) > limit).join(windows, "hour").join(
        counts.select("window_start", "origin_country"), ["window_start", "origin_country"], "left_anti"
    )
    columns = ["window_start", "origin_country", "total_flights", "expected_flights", "spread"]
    seen = counts.join(usual, keys).select(*columns)
    every = seen.unionByName(silent.withColumn("total_flights", F.lit(0).cast("bigint")).select(*columns))
    return every.withColumn("score", score(F.col("total_flights"))).where(F.abs("score") > limit)


def traffic_forecast(window_metrics: DataFrame, start: dt.datetime) -> DataFrame:
    """Each country's flights in each of the 24 hours from ``start`` on, forecast from the time before, beside what came.

    The forecast is the mean of two: the country's usual flights in that hour
    of the day, and its share of everyone's. The first knows the country's own
    daily cycle, the second has far more flights to learn the cycle from.
    Hours that no country has a row for are left out of all means.
    """
    begin = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hourly = staging.dedup(window_metrics).groupBy("origin_country", F.date_trunc("hour", "window_start").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum(F.when(F.col("window_start") < begin, F.col("total_flights"))).alias("before"),
        F.sum(F.when(F.col("window_start") >= begin, F.col("total_flights"))).alias("after"),
    )
    past = hourly.where("before is not null").withColumn("hour", F.hour("hour_start"))
    own = past.groupBy("origin_country", "hour").agg(F.sum("before").alias("own"))
    country = past.groupBy("origin_country").agg(F.sum("before").alias("country"))
    everyone = past.groupBy("hour").agg(F.sum("before").alias("everyone"), F.count_distinct("hour_start").alias("loaded"))
    everyone = everyone.withColumn("total", F.sum("everyone").over(Window.partitionBy()))  # 24 rows
    hours = _every_hour(country, FORECAST_HOURS).withColumn("hour_start", F.timestamp_add("HOUR", F.col("hour"), begin))
    usual = (
        hours.withColumn("hour", F.hour("hour_start")).join(country, "origin_country")
        .join(everyone, "hour", "left").join(own, ["origin_country", "hour"], "left")
    )
    share = F.coalesce(F.col("everyone") * F.col("country") / F.nullif(F.col("total"), F.lit(0)), F.lit(0.0))
    forecast = (F.coalesce("own", F.lit(0)) + share) / 2 / F.coalesce("loaded", F.lit(1))
    came = hourly.select("origin_country", "hour_start", F.col("after").alias("actual_flights"))
    return usual.select("origin_country", "hour_start", forecast.alias("forecast_flights")).join(came, ["origin_country", "hour_start"], "left").select(
        "origin_country", "hour_start", "forecast_flights", F.coalesce("actual_flights", F.lit(0)).cast("bigint").alias("actual_flights")
    )
