"""Parse raw poll files and decode their state vectors by position.

A poll file's body is one JSON object ``{"time": epoch, "states": [[17
values], ...]}``. Bodies are parsed with ``from_json`` against a fixed
schema (never inferred): ``states`` is read as arrays of text, so numbers and
booleans keep their JSON text, nested lists arrive as raw JSON and JSON null
stays null. Files that cannot be used are classified, never dropped silently.

One body is one row, so parsing is spread over files; a multi-line body is
just text inside its row and needs no special reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviolake import schemas
from aviolake.functions import (
    matches_poll_file_name,
    parse_double,
    parse_flag,
    parse_int,
    parse_long,
    snapshot_seconds,
)

STATUSES = ["invalid_json", "no_states", "bad_width", "ok"]

_TEXT_FIELDS = {"icao24", "callsign", "origin_country", "sensors", "squawk"}
_LONG_FIELDS = {"time_position", "last_contact"}
_FLAG_FIELDS = {"on_ground", "spi"}
_INT_FIELDS = {"position_source"}


def named_poll_files(poll_files: DataFrame) -> DataFrame:
    """Poll files whose whole name matches ``flights_*.json`` (case-sensitive)."""
    return poll_files.where(matches_poll_file_name("file_name"))


def parse_payloads(poll_files: DataFrame) -> DataFrame:
    """Attach the parsed payload and the file's status.

    Adds ``snapshot_time``, ``status``, ``n_states``, ``max_width`` and
    ``states`` (null unless the body parsed).
    """
    # Each parsing step has a select of its own: a column that several later
    # ones read is then computed once, where one big select would repeat it.
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    kept = [c for c in poll_files.columns if c != "body"]
    starts = F.col("body").rlike(r"^\s*\{")
    payload = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), schemas.POLL_PAYLOAD, strict)
    first = F.get("p", F.lit(0))
    is_object = F.coalesce((F.size("p") == 1) & F.col("starts"), F.lit(False))
    opened = poll_files.select(*kept, starts.alias("starts"), payload.alias("p")).select(
        *kept, is_object.alias("is_object"), F.when(is_object, first).alias("first")
    )
    parsed = opened.select(
        *kept,
        "is_object",
        F.col("first.time").try_cast("bigint").alias("payload_time"),
        F.from_json("first.states", schemas.POLL_STATES, strict).alias("states"),
    )
    counted = parsed.select(
        "*",
        F.coalesce(F.size("states"), F.lit(0)).cast("int").alias("n_states"),
        F.array_max(F.transform("states", lambda v: F.size(v))).cast("int").alias("max_width"),
    )
    status = (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("n_states") == 0, F.lit("no_states"))
        .when(~F.coalesce(F.col("max_width") == schemas.STATE_WIDTH, F.lit(False)), F.lit("bad_width"))
        .otherwise(F.lit("ok"))
    )
    return counted.select(
        *kept,
        snapshot_seconds("payload_time", "file_name").alias("snapshot_time"),
        status.alias("status"),
        "n_states",
        "max_width",
        "states",
    )


def parse_poll_files(poll_files: DataFrame) -> DataFrame:
    """One row per ``flights_*.json`` file: snapshot time, status, vector count, widest vector."""
    return parse_payloads(named_poll_files(poll_files)).select(
        "file_id", "file_name", "snapshot_time", "status", "n_states", "max_width"
    )


def raw_vectors(parsed: DataFrame, every_file: bool = False) -> DataFrame:
    """One row per vector of the usable files, every field as its raw JSON text.

    Shorter vectors are padded with nulls (``get`` past the end is null). With
    ``every_file``, a file without usable vectors has one row whose ``pos`` is null.

    Unusable files are dropped by their missing position, after the vectors
    are taken apart: a filter on the status would parse every body once more.
    """
    usable = F.when(F.col("status") == "ok", F.col("states"))
    exploded = parsed.select(*[c for c in parsed.columns if c != "states"], F.posexplode_outer(usable).alias("pos", "v"))
    if not every_file:
        exploded = exploded.where(F.col("pos").isNotNull())
    return exploded.select(
        *[c for c in exploded.columns if c != "v"],
        *[F.get(F.col("v"), i).alias(name) for i, name in enumerate(schemas.STATE_FIELDS)],
    )


def _typed(name: str) -> F.Column:
    if name in _TEXT_FIELDS:
        return F.col(name)
    if name in _LONG_FIELDS:
        return parse_long(name)
    if name in _FLAG_FIELDS:
        return parse_flag(name)
    if name in _INT_FIELDS:
        return parse_int(name)
    return parse_double(name)


def decode_landed_states(poll_files: DataFrame) -> DataFrame:
    """One typed row per state vector of every usable ``flights_*.json`` file."""
    vectors = raw_vectors(parse_payloads(named_poll_files(poll_files)))
    return vectors.select(
        "file_id", "file_name", "snapshot_time", F.col("pos").cast("int").alias("pos"),
        *[_typed(name).alias(name) for name in schemas.STATE_FIELDS],
    )
