"""Build small input tables for tests and write them where the jobs read them.

All aircraft, countries and files built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from aviolake import schemas

BASE_FILE = "flights_20260713120000_f00.json"
BASE_TIME = 1783944000  # 2026-07-13 12:00:00 UTC
BASE_LANDED = dt.datetime(2026, 7, 13, 12, 0, 30)


def vector(pos: int, icao24: str | None = "a00001", country: str | None = "Corvania",
           velocity: str | None = "200.0", baro: str | None = "1000.0", last_contact: str | None = None,
           time_position: str | None = None, on_ground: str | None = "false", callsign: str | None = "TST1    ",
           file_name: str = BASE_FILE, snapshot_time: int | None = BASE_TIME,
           landed_at: dt.datetime = BASE_LANDED) -> dict:
    lc = last_contact if last_contact is not None else str(BASE_TIME - 5)
    tp = time_position if time_position is not None else str(BASE_TIME - 10)
    return {
        "file_name": file_name, "landed_at": landed_at, "snapshot_time": snapshot_time, "pos": pos,
        "icao24": icao24, "callsign": callsign, "origin_country": country, "time_position": tp,
        "last_contact": lc, "longitude": "10.5", "latitude": "50.25", "baro_altitude": baro,
        "on_ground": on_ground, "velocity": velocity, "true_track": "90.0", "vertical_rate": "0.0",
        "sensors": None, "geo_altitude": baro, "squawk": "1200", "spi": "false", "position_source": "0",
    }


def state_vectors(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = schemas.STATE_VECTORS.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.STATE_VECTORS)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def window_metrics(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (window_start, country, flights, avg_v, max_v, avg_alt, ground, load_time)."""
    return spark.createDataFrame(rows, schemas.WINDOW_METRICS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
