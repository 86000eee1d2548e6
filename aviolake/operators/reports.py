"""Dashboard reports: headline figures, top lists and the searchable country index.

All inputs are the two analytics views, which hold one row per country, so
every frame here is small. Top lists use ``orderBy(...).limit(n)`` with a
total order, which Spark runs as a per-partition top-k followed by a merge
(``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 10
SHORT_TOP = 5  # length of the short top lists (busiest, fastest)


def top_countries_today(today: DataFrame, n: int = SHORT_TOP) -> DataFrame:
    """The ``n`` best-ranked countries of today, ties by name; never more than ``n``."""
    return today.orderBy("rank_by_volume", "origin_country").limit(n).select(
        "origin_country", "total_flights", "rank_by_volume"
    )


def top_countries_with_ties(today: DataFrame, n: int = SHORT_TOP) -> DataFrame:
    """Today's countries ranked ``n`` or better; ties at the boundary are all kept."""
    return today.where(F.col("rank_by_volume") <= n).select(
        "origin_country", "total_flights", "rank_by_volume"
    )


def fastest_countries_today(today: DataFrame, n: int = SHORT_TOP) -> DataFrame:
    """Today's ``n`` countries with the highest mean velocity; unknown speeds last."""
    return today.orderBy(F.desc_nulls_last("avg_velocity"), "origin_country").limit(n).select(
        "origin_country", "avg_velocity"
    )


def top_volume_with_speed(today: DataFrame, n: int = TOP_N) -> DataFrame:
    """Today's ``n`` busiest countries with their mean velocity (both bar charts)."""
    return today.orderBy(F.desc("total_flights"), "origin_country").limit(n).select(
        "origin_country", "total_flights", "avg_velocity"
    )


def top_countries_24h(rolling: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` busiest countries of the trailing 24 hours, all activity columns."""
    return rolling.orderBy(F.desc("flights_last_24h"), "origin_country").limit(n).select(
        "origin_country", "flights_last_24h", "avg_velocity_last_24h", "last_loaded_at"
    )


def headline_kpis(today: DataFrame, rolling: DataFrame) -> DataFrame:
    """One row, also for empty inputs: flights and countries today, flights in 24 h, last load.

    Both views are stacked with a tag and reduced by one global aggregation,
    which always yields exactly one row.
    """
    stacked = today.select(
        F.lit(True).alias("is_today"), "origin_country", F.col("total_flights").alias("flights"),
        F.lit(None).cast("timestamp_ntz").alias("last_loaded_at"),
    ).unionByName(rolling.select(
        F.lit(False).alias("is_today"), "origin_country", F.col("flights_last_24h").alias("flights"),
        "last_loaded_at",
    ))
    today_only = F.col("is_today")
    return stacked.agg(
        F.coalesce(F.sum(F.when(today_only, F.col("flights"))), F.lit(0)).cast("bigint").alias("flights_today"),
        F.count_distinct(F.when(today_only, F.col("origin_country"))).alias("countries_today"),
        F.coalesce(F.sum(F.when(~today_only, F.col("flights"))), F.lit(0)).cast("bigint").alias("flights_last_24h"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def country_index(today: DataFrame, rolling: DataFrame) -> DataFrame:
    """One row per country found today or in the trailing 24 hours, or both.

    Fields of the side a country is missing from are null. The order the
    search box walks the index in is :func:`index_order_key`.
    """
    t = today.select(
        "origin_country",
        F.col("total_flights").alias("total_flights_today"),
        F.col("avg_velocity").alias("avg_velocity_today"),
        F.col("peak_velocity").alias("peak_velocity_today"),
        F.col("avg_altitude").alias("avg_altitude_today"),
        F.col("total_on_ground").alias("on_ground_today"),
        F.col("rank_by_volume").alias("rank_today"),
    )
    r = rolling.select("origin_country", "flights_last_24h", "avg_velocity_last_24h", "last_loaded_at")
    return t.join(r, "origin_country", "full_outer")


INDEX_COLUMNS = [
    "origin_country", "total_flights_today", "avg_velocity_today", "peak_velocity_today",
    "avg_altitude_today", "on_ground_today", "rank_today", "flights_last_24h",
    "avg_velocity_last_24h", "last_loaded_at",
]


def index_order_key() -> F.Column:
    """Sort key of the search order over :func:`country_index` rows (ascending).

    Today's countries by volume, then countries seen only in the trailing 24
    hours by their volume, ties by name.
    """
    only_recent = F.col("total_flights_today").isNull()
    volume = F.when(only_recent, F.col("flights_last_24h")).otherwise(F.col("total_flights_today"))
    return F.struct(
        only_recent.alias("only_recent"),
        (-F.coalesce(volume, F.lit(0))).alias("neg_volume"),
        F.col("origin_country").alias("name"),
    )


def country_list(index: DataFrame) -> DataFrame:
    """Every indexed country with its 1-based place in code-point order and the country count.

    The index has one row per country, so the un-partitioned window below
    sorts only the list of countries.
    """
    ordered = Window.orderBy("origin_country")
    return index.select(
        "origin_country",
        F.row_number().over(ordered).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("country_count"),
    )


def country_index_json(index: DataFrame) -> DataFrame:
    """Each indexed country as one JSON object; null fields are omitted."""
    fields = [F.col(c) for c in INDEX_COLUMNS if c != "last_loaded_at"]
    loaded = F.date_format("last_loaded_at", "yyyy-MM-dd HH:mm:ss").alias("last_loaded_at")
    return index.select("origin_country", F.to_json(F.struct(*fields, loaded)).alias("json"))


def dashboard_frames(today: DataFrame, rolling: DataFrame) -> dict[str, DataFrame]:
    """All dashboard data, derived from the rows of the two analytics views."""
    index = country_index(today, rolling)
    return {
        "headline_kpis": headline_kpis(today, rolling),
        "top_volume_with_speed": top_volume_with_speed(today),
        "top_countries_24h": top_countries_24h(rolling),
        "country_index": index.select(*INDEX_COLUMNS),
        "country_index_json": country_index_json(index),
        "country_list": country_list(index),
    }
