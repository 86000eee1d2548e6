"""Where aircraft fly: flights followed across polls, their positions at equal times, close encounters, traffic density.

All read silver, where an aircraft has at most one report per snapshot.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviolake.functions import epoch_to_timestamp

# One and a half poll intervals: two fixes further apart belong to two flights.
MAX_FIX_GAP_S = 2700
EARTH_RADIUS_KM = 6371.0
MARK_SECONDS = 300

# What counts as close: distance over ground, height and time between the position fixes.
CLOSE_KM = 20.0
CLOSE_ALTITUDE_M = 300.0
CLOSE_SECONDS = 60
# Cells six times as wide as that: an aircraft is listed in fewer than two of them on average.
_CELL_KM = 6 * CLOSE_KM
_CELL_M = 6 * CLOSE_ALTITUDE_M


def has_position() -> Column:
    """Whether a silver row has a longitude and a latitude that exist on the globe."""
    known = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    return F.coalesce(known, F.lit(False))


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Haversine distance in kilometres between two positions in degrees."""
    across = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    haversine = across + along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))


def _airborne_fixes(silver: DataFrame, file_order: str) -> DataFrame:
    """Every fix of every flight, with ``flight``, its number within the aircraft, and ``place`` (null if unknown).

    Rows are exchanged once, by aircraft; every window and later grouping by
    aircraft reuse that partitioning. An aircraft has at most one row per poll,
    so the rows of one aircraft grow with the number of polls, never with traffic.
    """
    reports = silver.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull()).select(
        "icao24", "time_position", "snapshot_time", file_order, "origin_country", "on_ground", "baro_altitude",
        F.when(has_position(), F.struct("longitude", "latitude")).alias("place"),
    ).repartition("icao24")
    same_fix = Window.partitionBy("icao24", "time_position").orderBy(
        F.desc_nulls_last("snapshot_time"), F.desc(file_order)
    )
    fixes = reports.withColumn("copy", F.row_number().over(same_fix)).where("copy = 1")

    by_time = Window.partitionBy("icao24").orderBy("time_position")
    follows = ~F.lag("on_ground").over(by_time) & (
        F.col("time_position") - F.lag("time_position").over(by_time) <= MAX_FIX_GAP_S
    )
    return (
        fixes.withColumn("starts", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
        .withColumn("flight", F.sum("starts").over(by_time))
        .where(~F.col("on_ground"))
    )


def flight_tracks(silver: DataFrame, file_order: str = "file_name") -> DataFrame:
    """One row per flight: an aircraft's longest run of airborne fixes without a gap over 45 minutes.

    Reports of an aircraft with the same ``time_position`` are one fix, taken
    from the latest snapshot and then the greatest ``file_order``. A fix on the
    ground ends a flight and belongs to none. Distance is summed between
    successive fixes with a known position.
    """
    earlier = Window.partitionBy("icao24", "flight").orderBy("time_position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    legs = _airborne_fixes(silver, file_order).withColumn("from", F.last("place", ignorenulls=True).over(earlier)).withColumn(
        "km", great_circle_km(F.col("from.longitude"), F.col("from.latitude"),
                              F.col("place.longitude"), F.col("place.latitude"))
    )
    return legs.groupBy("icao24", "flight").agg(
        F.min("time_position").alias("start_time"),
        F.max("time_position").alias("end_time"),
        F.min_by("origin_country", "time_position").alias("origin_country"),
        F.count(F.lit(1)).alias("fixes"),
        F.max("baro_altitude").alias("max_altitude"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"),
    ).drop("flight")


def _on_sphere(lon: Column, lat: Column, scale: float = 1.0) -> dict[str, Column]:
    """A position in degrees as x, y and z on a sphere of radius ``scale``."""
    lon, lat = F.radians(lon), F.radians(lat)
    return {"x": scale * F.cos(lat) * F.cos(lon), "y": scale * F.cos(lat) * F.sin(lon), "z": scale * F.sin(lat)}


def resampled_tracks(silver: DataFrame) -> DataFrame:
    """Every flight's position at each full five minutes from its first known position to its last.

    Between two fixes an aircraft is taken to follow the great circle at even
    speed and to climb evenly; ``gap_seconds`` says how far they are apart.
    Each fix answers for the marks up to the next one, so no search is needed.
    Flights follow each other in time, so all windows share one order of an
    aircraft's fixes, and what both ends of an arc give is worked out once a fix.
    """
    by_time = Window.partitionBy("icao24").orderBy("time_position")
    first_fix = F.last(F.when(F.col("starts") == 1, F.col("time_position")), ignorenulls=True)
    known = _airborne_fixes(silver, "file_name").withColumn("flight_start", first_fix.over(by_time)).where("place is not null")
    after = F.lead(F.struct("flight", "time_position", "place", "baro_altitude")).over(by_time)
    steps = known.withColumn("after", after).withColumn("next", F.when(F.col("after.flight") == F.col("flight"), F.col("after")))
    here, there = (F.col("place.longitude"), F.col("place.latitude")), (F.col("next.place.longitude"), F.col("next.place.latitude"))
    start, stop = _on_sphere(*here), _on_sphere(*there)
    t, end = F.col("time_position"), F.coalesce(F.col("next.time_position") - 1, F.col("time_position"))
    first = t + F.pmod(-t, F.lit(MARK_SECONDS))
    marks = steps.where(first <= end).select(
        "icao24", "time_position", "flight_start", "baro_altitude",
        here[0].alias("longitude"), here[1].alias("latitude"),
        (F.col("next.time_position") - t).alias("gap"),
        (F.col("next.baro_altitude") - F.col("baro_altitude")).alias("climb"),
        (great_circle_km(*here, *there) / EARTH_RADIUS_KM).alias("arc"),
        *[value.alias(f"start_{axis}") for axis, value in start.items()],
        *[value.alias(f"stop_{axis}") for axis, value in stop.items()],
        F.sequence(first, end, F.lit(MARK_SECONDS).cast("bigint")).alias("marks"),
    ).withColumn("mark_time", F.explode("marks"))

    at_fix = F.col("mark_time") == t
    share = (F.col("mark_time") - t) / F.col("gap")
    a, b = F.sin((1 - share) * F.col("arc")), F.sin(share * F.col("arc"))  # weights of both ends along the arc
    placed = marks.withColumns({"share": share, "a": a, "b": b}).withColumns(
        {axis: F.col("a") * F.col(f"start_{axis}") + F.col("b") * F.col(f"stop_{axis}") for axis in "xyz"}
    )
    stays = at_fix | (F.col("arc") < 1e-12)
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    return placed.select(
        "icao24",
        "mark_time",
        "flight_start",
        F.when(stays, F.col("longitude")).otherwise(F.degrees(F.atan2(y, x))).alias("longitude"),
        F.when(stays, F.col("latitude")).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))).alias("latitude"),
        F.when(at_fix, F.col("baro_altitude")).otherwise(F.col("baro_altitude") + F.col("share") * F.col("climb")).alias("baro_altitude"),
        F.when(at_fix, F.lit(0)).otherwise(F.col("gap")).cast("bigint").alias("gap_seconds"),
    )


def close_encounters(silver: DataFrame) -> DataFrame:
    """Pairs of airborne aircraft of one poll within 20 km, 300 m of height and 60 seconds of each other.

    Positions become points in space around the earth's centre, where no two
    aircraft within 20 km differ by more along any axis. Space is cut into
    cells, also by height. Each aircraft is listed in its own cell and in those
    that begin within reach above it, so a pair meets where the higher of the
    two is at home along every axis, and only there does it count. Poles and the
    180th meridian need no special case, and no poll is compared all against all.
    """
    flying = silver.where(
        ~F.col("on_ground") & F.col("icao24").isNotNull() & F.col("time_position").isNotNull() & F.col("baro_altitude").isNotNull() & has_position()
    )
    space = _on_sphere(F.col("longitude"), F.col("latitude"), EARTH_RADIUS_KM)
    axes = {**{axis: (value, _CELL_KM, CLOSE_KM + 0.001) for axis, value in space.items()}, "h": (F.col("baro_altitude"), _CELL_M, CLOSE_ALTITUDE_M)}
    facts = ["file_name", "snapshot_time", "icao24", "time_position", "longitude", "latitude", "baro_altitude"]
    listed = flying.select(*facts, *[v.alias(axis) for axis, (v, _, _) in axes.items()], F.lit(0).alias("home"))
    for bit, (axis, (_, size, reach)) in enumerate(axes.items()):
        own = F.floor(F.col(axis) / size)
        cells = F.sequence(own, F.floor((F.col(axis) + reach) / size))
        listed = listed.select("*", F.explode(cells).alias("cell")).withColumn("home", F.col("home") + F.when(F.col("cell") == own, 1 << bit).otherwise(0))
        listed = listed.withColumn(axis, F.col("cell")).drop("cell")

    def both(column: str) -> tuple[Column, Column]:
        return F.col(f"a.{column}"), F.col(f"b.{column}")

    (id_a, id_b), (height_a, height_b), (time_a, time_b) = both("icao24"), both("baro_altitude"), both("time_position")
    same_cell = reduce(and_, (a == b for a, b in map(both, ["file_name", *axes])))
    pairs = listed.alias("a").join(listed.alias("b"), same_cell).where(
        (F.col("a.home").bitwiseOR(F.col("b.home")) == (1 << len(axes)) - 1)
        & (id_a < id_b)
        & (F.lower(id_a) != F.lower(id_b))
        & (F.abs(height_a - height_b) <= CLOSE_ALTITUDE_M)
        & (F.abs(time_a - time_b) <= CLOSE_SECONDS)
    )
    # Both sides are asked for the same columns, so the listed aircraft are exchanged once for the two.
    snapshot_a, snapshot_b = both("snapshot_time")
    return pairs.select(
        F.col("a.file_name").alias("file_name"),
        F.when(id_a < id_b, snapshot_a).otherwise(snapshot_b).alias("snapshot_time"),
        id_a.alias("aircraft_a"),
        id_b.alias("aircraft_b"),
        great_circle_km(F.col("a.longitude"), F.col("a.latitude"), F.col("b.longitude"), F.col("b.latitude")).alias("distance_km"),
        F.abs(height_a - height_b).alias("altitude_gap_m"),
    ).where(F.col("distance_km") <= CLOSE_KM)


def traffic_density_grid(silver: DataFrame) -> DataFrame:
    """Sightings and distinct aircraft per UTC day and one-degree cell; rows without a position are left out.

    A cell is named by its south-west corner. Longitude 180 is the meridian
    of -180, and the north pole belongs to the cells below it.
    """
    lon_cell = F.floor("longitude").cast("int")
    return silver.where(has_position()).groupBy(
        F.to_date(epoch_to_timestamp("snapshot_time")).alias("day"),
        F.least(F.floor("latitude").cast("int"), F.lit(89)).alias("lat_cell"),
        F.when(lon_cell == 180, -180).otherwise(lon_cell).alias("lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("icao24").alias("aircraft"),
    )
