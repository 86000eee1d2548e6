"""Flights kept current while poll files land, late ones included.

Two tables grow with the stream: the fixes of every micro-batch, by day, and
the flights, by the day they end. New fixes can only change an aircraft's
flights from the one that they continue, split or join onwards, so a
micro-batch reads and rewrites just that part: the last day or two, or the days
since a file that landed late. The result is that of ``flight_tracks`` over all
files, in whatever order and groups they arrive.

A micro-batch that is tried again stores its fixes in the same place and finds
the same flights to rebuild, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aviolake import schemas, session
from aviolake.functions import epoch_to_timestamp
from aviolake.operators import landed
from aviolake.operators.traffic import MAX_FIX_GAP_S, flight_tracks
from aviolake.plans.warehouse import Warehouse
from aviolake.streaming.loads import poll_file_stream, start_stream

_FLIGHT = (
    "icao24 string, start_time bigint, end_time bigint, origin_country string, fixes bigint, max_altitude double, distance_km double"
)
_FIX = (
    "icao24 string, time_position bigint, snapshot_time bigint, file_id bigint, origin_country string, on_ground boolean, "
    "longitude double, latitude double, baro_altitude double"
)


def _names(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(",")]


def _day(seconds: Column | str) -> Column:
    return F.to_date(epoch_to_timestamp(seconds))


class FlightTables:
    """The fixes and flights of a warehouse, created when they are first used."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.flights = f"{warehouse.prefix}_silver.flights"
        self.fixes = f"{warehouse.root}/silver/fixes"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.flights} ({_FLIGHT}, end_day date) USING parquet "
            f"PARTITIONED BY (end_day) LOCATION '{warehouse.root}/silver/flights'"
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.flights)
        return spark.table(self.flights)

    def _fixes(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{_FIX}, batch bigint, day date").parquet(self.fixes)

    def add(self, silver: DataFrame, batch_id: int) -> None:
        """Store the fixes of a micro-batch and rebuild the flights they touch."""
        spark = silver.sparkSession
        session.shared_root(spark)
        silver.select(*_names(_FIX), _day("time_position").alias("day")).write.mode("overwrite").partitionBy("day").parquet(
            f"{self.fixes}/batch={batch_id}"
        )
        timed = self._fixes(spark).where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
        new = timed.where(F.col("batch") == batch_id).groupBy("icao24").agg(F.min("time_position").alias("new"))
        earliest = new.agg(F.min("new")).first()[0]
        if earliest is None:
            return
        # All flights that can change end no earlier than one gap before the first new fix.
        open_since = F.lit(earliest - MAX_FIX_GAP_S)
        touched = self._stored(spark).where(F.col("end_day") >= _day(open_since))
        flown = touched.where(F.col("icao24").isNotNull())
        joined = (F.col("start_time") <= F.col("new")) & (F.col("end_time") >= F.col("new") - MAX_FIX_GAP_S)
        since = new.join(flown.select("icao24", "start_time", "end_time"), "icao24", "left").groupBy("icao24", "new").agg(
            F.max(F.when(joined, F.col("start_time"))).alias("start")
        ).select("icao24", F.coalesce("start", "new").alias("since")).checkpoint()
        first = since.agg(F.min("since")).first()[0]
        again = timed.where(F.col("day") >= _day(F.lit(first))).join(since, "icao24").where("time_position >= since")
        rebuilt = flight_tracks(again, "file_id").withColumn("end_day", _day("end_time"))
        others = flown.join(since, "icao24", "left").where("since is null or start_time < since").drop("since")
        # Every touched day keeps a row without an aircraft, so a day that loses all its flights is rewritten too.
        days = touched.select("end_day").distinct().select(*[F.lit(None).alias(c) for c in _names(_FLIGHT)], "end_day")
        columns = [*_names(_FLIGHT), "end_day"]
        every = rebuilt.select(*columns).unionByName(others.select(*columns)).unionByName(days)
        every.hint("rebalance", "end_day").write.insertInto(self.flights, overwrite=True)

    def read(self) -> DataFrame:
        """All flights, and whether each may still go on: no later fix, and no gap yet to the newest snapshot."""
        fixes = self._fixes(self.spark) if session.existing_paths(self.spark, self.fixes) else self.spark.createDataFrame([], f"{_FIX}, day date")
        newest = fixes.agg(F.max("snapshot_time")).first()[0] or 0
        recent = fixes.where((F.col("day") >= _day(F.lit(newest - MAX_FIX_GAP_S))) & (F.col("time_position") >= newest - MAX_FIX_GAP_S))
        last = recent.groupBy("icao24").agg(F.max("time_position").alias("last"))
        flown = self._stored(self.spark).where(F.col("icao24").isNotNull()).select(*_names(_FLIGHT))
        return flown.join(last, "icao24", "left").select(
            *_names(_FLIGHT), F.coalesce(F.col("last") == F.col("end_time"), F.lit(False)).alias("airborne")
        )


def stream_flight_tracks(spark: SparkSession, inbox: str, tables: FlightTables, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep every aircraft's flights current as files arrive."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        tables.add(landed.clean_landed_files(batch_df.select(*schemas.POLL_FILES.fieldNames())), batch_id)

    return start_stream(poll_file_stream(spark, inbox, max_files_per_trigger), handle, checkpoint, available_now)
