"""Explicit schemas for every table the engine reads or writes.

Reads never infer a schema: the archive, the landed files and the staging
table are all read with these definitions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _fields(spec: str) -> StructType:
    """A struct from ``"name type, name type, ..."`` using the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# The 17 positional fields of a state vector, in feed order.
STATE_FIELDS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact",
    "longitude", "latitude", "baro_altitude", "on_ground", "velocity",
    "true_track", "vertical_rate", "sensors", "geo_altitude", "squawk",
    "spi", "position_source",
]
STATE_WIDTH = len(STATE_FIELDS)

STATE_VECTORS = _fields(
    "file_name string, landed_at timestamp_ntz, snapshot_time bigint, pos int, "
    + ", ".join(f"{f} string" for f in STATE_FIELDS)
)

POLL_FILES = _fields(
    "file_id bigint, file_name string, landed_at timestamp_ntz, body string"
)

WINDOW_METRICS = _fields(
    "window_start timestamp_ntz, origin_country string, total_flights int, "
    "avg_velocity double, max_velocity double, avg_altitude double, "
    "on_ground_count int, load_time timestamp_ntz"
)

SEARCH_TERMS = _fields("term_id bigint, searched_at timestamp_ntz, term string")

# The payload of one poll: its time and the states as positional text arrays.
# Numbers and booleans arrive as their JSON text, nested lists as raw JSON.
# A body is read as a one-element array, so text after the object is noticed; the vectors are read in a second step.
POLL_PAYLOAD = "array<struct<time: string, states: string>>"
POLL_STATES = "array<array<string>>"

SILVER_COLUMNS = [
    "snapshot_time", "file_name", "icao24", "callsign", "origin_country", "time_position",
    "longitude", "latitude", "baro_altitude", "on_ground", "velocity",
]

SILVER = _fields(
    "snapshot_time bigint, file_name string, icao24 string, callsign string, "
    "origin_country string, time_position bigint, longitude double, latitude double, "
    "baro_altitude double, on_ground boolean, velocity double"
)

GOLD_MEASURES = ["total_flights", "avg_velocity", "max_velocity", "avg_altitude", "on_ground_count"]

GOLD = _fields(
    "file_name string, snapshot_time bigint, window_start timestamp_ntz, origin_country string, "
    "total_flights bigint, avg_velocity double, max_velocity double, avg_altitude double, "
    "on_ground_count bigint"
)

STAGING_COLUMNS = [
    "window_start", "origin_country", "total_flights", "avg_velocity", "max_velocity",
    "avg_altitude", "on_ground_count", "load_time",
]

STAGING = _fields(
    "window_start timestamp_ntz, origin_country string, total_flights bigint, "
    "avg_velocity double, max_velocity double, avg_altitude double, "
    "on_ground_count bigint, load_time timestamp_ntz"
)
