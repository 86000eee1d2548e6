"""The warehouse: catalog namespaces, partitioned tables and analytics views.

Layout under one root folder, every table a Parquet catalog table with an
explicit location so a new session can re-attach it:

* ``<prefix>_bronze.poll_files``          raw poll files, partitioned by landing date
* ``<prefix>_silver.reports``             labelled reports of every loaded file, partitioned by the half hour
  of the file's name: silver rows, and whole rejected reports where a load keeps them
* ``<prefix>_staging.window_metrics``     window metrics, partitioned by window date
* ``<prefix>_audit.quality_report``       quality results, appended per load
* ``<prefix>_archive.state_vectors``      optional: the decoded archive, bucketed by
  file and aircraft so the newest-report dedup reads it without a shuffle
* ``<prefix>_analytics.country_daily_summary`` and ``.rolling_24h_activity`` views

Writes replace whole date partitions (dynamic partition overwrite): a load
reads only the partitions it touches and rewrites only those, so a rerun gives
the same rows and untouched dates are never rewritten. A multi-partition
write is not atomic; a failed load is recovered by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import schemas, session
from aviolake.functions import file_slot
from aviolake.functions.rounding import mean_rounded_sql
from aviolake.operators import staging
from aviolake.operators.cleaning import SILVER, rejected_states

STAGING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING.fields)
SILVER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SILVER.fields)
RAW_DDL = schemas.STATE_VECTORS.simpleString()
# Label of the one row that each loaded file has in the reports table, whatever is left of its reports.
LOADED_FILE = "file"


def _by_partition(frame: DataFrame, column: str) -> DataFrame:
    """Group rows of one table partition into few, well-sized writer tasks.

    The ``rebalance`` hint lets adaptive execution pick the number of writer
    tasks from the data size: a small date goes to one task (one file rather
    than one per upstream task), and a date holding a large share of the rows
    is split over several.
    """
    return frame.hint("rebalance", column)


class Warehouse:
    """Namespaces, tables and views of one deployment, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "flights"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.bronze = f"{prefix}_bronze.poll_files"
        self.reports = f"{prefix}_silver.reports"
        self.staging = f"{prefix}_staging.window_metrics"
        self.audit = f"{prefix}_audit.quality_report"
        self.archive = f"{prefix}_archive.state_vectors"
        self.stream_loads = f"{prefix}_audit.stream_loads"
        self.daily_view = f"{prefix}_analytics.country_daily_summary"
        self.rolling_view = f"{prefix}_analytics.rolling_24h_activity"

    # -- setup ---------------------------------------------------------------

    def setup(self) -> Warehouse:
        """Create missing namespaces, tables and views; re-attach stored partitions."""
        session.prepare(self.spark)
        sql = self.spark.sql
        for ns in ("bronze", "silver", "staging", "audit", "analytics", "archive"):
            sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}_{ns} LOCATION '{self.root}/{ns}'")
        tables = {
            self.bronze: ("file_id bigint, file_name string, landed_at timestamp_ntz, body string, land_date date",
                          "land_date", "bronze/poll_files"),
            self.reports: (f"file_id bigint, {SILVER_DDL}, label string, raw {RAW_DDL}, file_slot string",
                           "file_slot", "silver/reports"),
            self.staging: (f"{STAGING_DDL}, window_date date", "window_date", "staging/window_metrics"),
            self.audit: ("file_id bigint, file_name string, snapshot_time bigint, check_order int, check_name string, "
                         "violations bigint, passed boolean, audited_at timestamp_ntz, audit_date date",
                         "audit_date", "audit/quality_report"),
            self.stream_loads: ("batch_id bigint, load_time timestamp_ntz, stream string", "stream", "audit/stream_loads"),
        }
        for name, (ddl, part, folder) in tables.items():
            attached = self.spark.catalog.tableExists(name)
            sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
                f"PARTITIONED BY ({part}) LOCATION '{self.root}/{folder}'")
            # Partitions written in an earlier session are registered once,
            # when the table is first attached; later setups skip the listing.
            if not attached and session.existing_paths(self.spark, f"{self.root}/{folder}"):
                sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._create_views()
        return self

    def _table(self, name: str) -> DataFrame:
        """A table with the files it has now; a stream writes through a session of its own, which this one does not notice."""
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _create_views(self) -> None:
        velocity = mean_rounded_sql("avg_velocity", 2, half_even=False)
        altitude = mean_rounded_sql("avg_altitude", 1, half_even=False)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.daily_view} AS
            SELECT flight_date, origin_country, total_flights, avg_velocity, peak_velocity,
                   avg_altitude, total_on_ground,
                   RANK() OVER (PARTITION BY flight_date ORDER BY total_flights DESC) AS rank_by_volume
            FROM (
                SELECT window_date AS flight_date, origin_country,
                       CAST(SUM(total_flights) AS BIGINT) AS total_flights,
                       {velocity} AS avg_velocity,
                       MAX(max_velocity) AS peak_velocity,
                       {altitude} AS avg_altitude,
                       CAST(SUM(on_ground_count) AS BIGINT) AS total_on_ground
                FROM {self.staging}
                GROUP BY window_date, origin_country
            )""")
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.rolling_view} AS
            SELECT origin_country,
                   CAST(SUM(total_flights) AS BIGINT) AS flights_last_24h,
                   {velocity} AS avg_velocity_last_24h,
                   MAX(load_time) AS last_loaded_at
            FROM {self.staging}
            WHERE window_start >= localtimestamp() - INTERVAL 24 HOURS
              AND window_date >= to_date(localtimestamp() - INTERVAL 24 HOURS)
            GROUP BY origin_country""")

    # -- archive -------------------------------------------------------------

    def store_archive(self, state_vectors: DataFrame, buckets: int = 64) -> None:
        """Append archived files not stored yet to the bucketed archive table.

        Rows are hashed on ``(file_name, icao24)`` into ``buckets`` buckets and
        sorted within them, which is exactly the grouping of the newest-report
        dedup: reading the table back, Spark runs the dedup without an
        exchange. Bucketing on the aircraft as well as the file keeps a very
        large file spread over many buckets. Files already stored are skipped.
        """
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STATE_VECTORS.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.archive} ({ddl}) USING parquet "
            f"CLUSTERED BY (file_name, icao24) SORTED BY (file_name, icao24) INTO {buckets} BUCKETS "
            f"LOCATION '{self.root}/archive/state_vectors'"
        )
        stored = self._table(self.archive).select("file_name").distinct()
        fresh = state_vectors.join(stored, "file_name", "left_anti").select(*schemas.STATE_VECTORS.fieldNames())
        fresh.write.insertInto(self.archive)

    def read_archive(self) -> DataFrame:
        return self._table(self.archive)

    # -- staging ---------------------------------------------------------------

    def read_staging(self) -> DataFrame:
        return self._table(self.staging).select(*schemas.STAGING_COLUMNS)

    def _write_staging(self, rows: DataFrame) -> None:
        out = staging.as_staging(rows).withColumn("window_date", F.to_date("window_start"))
        _by_partition(out, "window_date").write.insertInto(self.staging, overwrite=True)

    def seed_staging(self, window_metrics: DataFrame) -> None:
        """Load existing window metrics as they are, replacing the dates they cover."""
        self._write_staging(window_metrics)

    def upsert(self, source: DataFrame, load_time: dt.datetime) -> int:
        """Upsert one row per key into staging, rewriting only the dates the source touches.

        Returns the number of source rows.
        """
        source = source.persist()
        try:
            per_date = source.groupBy(F.to_date("window_start").alias("d")).count().collect()
            dates = [r["d"] for r in per_date]
            count = sum(r["count"] for r in per_date)
            if not dates:
                return 0
            touched = self._table(self.staging).where(F.col("window_date").isin(dates))
            merged = staging.upsert(touched.select(*schemas.STAGING_COLUMNS), source, load_time)
            self._write_staging(merged)
            return count
        finally:
            source.unpersist()

    def dedup_staging(self) -> int:
        """Keep one row per key, rewriting only the dates that hold repeated keys."""
        dupes = staging.duplicate_keys(self.read_staging())
        dates = [r[0] for r in dupes.select(F.to_date("window_start")).distinct().collect()]
        if dates:
            touched = self._table(self.staging).where(F.col("window_date").isin(dates))
            self._write_staging(staging.dedup(touched.select(*schemas.STAGING_COLUMNS)))
        return len(dates)

    # -- silver, bronze and audit ------------------------------------------------

    def write_reports(self, labelled: DataFrame, files: DataFrame) -> None:
        """Replace everything stored of ``files`` by their ``labelled`` reports; all other files stay as they are.

        ``labelled`` has the silver columns, ``label`` and, if rejected reports
        are kept, ``raw``. ``files`` lists the loaded files by ``file_name``.
        Landed files also have a ``file_id`` in both: two of them may share a
        name and are then told apart. Without an id, the name is the file.

        Every loaded file gets a row of its own, so a file whose reports all
        turned out bad still replaces its earlier rows. A file always belongs to
        the same partition, the half hour in its own name, so only the slots of
        the loaded files are read and rewritten.
        """
        columns = self._table(self.reports).columns

        def in_layout(frame: DataFrame) -> DataFrame:
            frame = frame.withColumn("file_slot", file_slot("file_name"))
            missing = {c: F.lit(None) for c in columns if c not in frame.columns}
            return frame.withColumns(missing).select(*columns)

        has_id = "file_id" in files.columns
        carried = [c for c in ("file_id", "snapshot_time") if c in files.columns]
        loaded = files.select("file_name", *carried).distinct()
        stored = self._table(self.reports).join(
            loaded.select(file_slot("file_name").alias("file_slot")).distinct(), "file_slot", "left_semi"
        )
        same = stored["file_name"] == loaded["file_name"]
        if has_id:
            same &= stored["file_id"].isNull() | (stored["file_id"] == loaded["file_id"])
        out = in_layout(labelled).unionByName(in_layout(loaded.withColumn("label", F.lit(LOADED_FILE))))
        out = out.unionByName(stored.join(loaded, same, "left_anti").select(*columns))
        _by_partition(out, "file_slot").write.insertInto(self.reports, overwrite=True)

    def write_silver(self, silver: DataFrame, files: DataFrame) -> None:
        """Store the silver rows of ``files``, replacing all that was stored of them."""
        self.write_reports(silver.withColumn("label", F.lit(SILVER)), files)

    def read_silver(self) -> DataFrame:
        return self._table(self.reports).where(F.col("label") == SILVER).select(*schemas.SILVER_COLUMNS)

    def silver_of(self, files: DataFrame) -> DataFrame:
        """The stored silver rows of the files with these names, reading only their partitions."""
        names = files.select("file_name", file_slot("file_name").alias("file_slot")).distinct()
        stored = self._table(self.reports).where(F.col("label") == SILVER)
        return stored.join(names, ["file_slot", "file_name"], "left_semi").select(*schemas.SILVER_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """The stored rejected reports, whole, with the first rule each failed."""
        return rejected_states(self._table(self.reports))

    def load_time_of(self, stream: str, batch_id: int, now: dt.datetime) -> dt.datetime:
        """The load time of a micro-batch: ``now`` the first time it is asked for, the same ever after.

        A micro-batch that is tried again after a failure so writes under the
        time of its first try, and what that try had stored is recognised.
        """
        known = self._table(self.stream_loads).where((F.col("stream") == stream) & (F.col("batch_id") == batch_id))
        first = known.agg(F.min("load_time")).first()[0]
        if first is None:
            first = now
            row = self.spark.createDataFrame([(batch_id, now, stream)], "batch_id bigint, load_time timestamp_ntz, stream string")
            row.write.insertInto(self.stream_loads)
        return first

    def append_audit(self, report: DataFrame, audited_at: dt.datetime) -> None:
        """Append check rows stamped ``audited_at``; rows already audited at that stamp are skipped.

        Replaying a load (a retried micro-batch, a rerun) therefore adds no
        rows; only the audit-date partition of the stamp is read to check.
        """
        stamp = F.lit(audited_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        if "file_id" not in report.columns:
            report = report.withColumn("file_id", F.lit(None).cast("bigint"))
        rows = report.select(
            "file_id", "file_name", "snapshot_time", "check_order", "check_name", "violations", "passed",
            stamp.alias("audited_at"), F.to_date(stamp).alias("audit_date"),
        )
        keys = ["file_id", "file_name", "check_name", "audited_at"]
        done = (
            self._table(self.audit)
            .where(F.col("audit_date") == F.lit(audited_at.date().isoformat()).cast("date"))
            .select(*keys)
        )
        rows.join(done, [rows[k].eqNullSafe(done[k]) for k in keys], "left_anti").write.insertInto(self.audit)

    def read_audit(self) -> DataFrame:
        return self._table(self.audit)


def view_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run analyst SQL and return the result with lower-case column names."""
    result = spark.sql(text)
    return result.toDF(*[c.lower() for c in result.columns])
