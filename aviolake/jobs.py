"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and a folder holding the input tables as
``<name>.parquet`` and returns a DataFrame. The clock-dependent jobs use the
reporting settings of the archived month below (a report clock near the end
of July 2026, the load stamp of the month-end load), so a replay of the
archive is reproducible. Jobs that write tables keep them in a fresh folder
under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.operators import archive, cleaning, gold, landed, quality, reports, search, staging, traffic, usual_traffic, views
from aviolake.plans import batch
from aviolake.plans.dashboard import dashboard_build as build_dashboard
from aviolake.plans.warehouse import Warehouse, view_sql
from aviolake.sources import bronze as bronze_io
from aviolake.sources import csv_export, poll_json
from aviolake.sources.tables import read_poll_files, read_search_terms, read_state_vectors, read_window_metrics

# Reporting settings of the archived month.
REPORT_AS_OF = dt.datetime(2026, 7, 30, 23, 50, 0)
MONTH_END_LOAD = dt.datetime(2026, 7, 31, 1, 0, 0)
RETENTION_NOW = dt.datetime(2026, 7, 31, 0, 0, 0)
FORECAST_START = dt.datetime(2026, 7, 30, 0, 0, 0)
REPLAY_DAY = dt.date(2026, 7, 29)

# Cleaning limits under which quarantined reports are looked at again.
RELAXED_VELOCITY_MS = 500.0
RELAXED_POSITION_AGE_S = 1800

ARCHIVE_KEYS = ["file_name"]


def _ready(spark: SparkSession) -> SparkSession:
    return session.prepare(spark)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, session.new_run_folder(spark, job), session.new_namespace_prefix()).setup()


# -- silver and cleaning -------------------------------------------------------


def clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the archive, written to a silver table keyed by snapshot date and read back."""
    _ready(spark)
    wh = _warehouse(spark, "clean_states")
    archive = read_state_vectors(spark, folder)
    wh.write_silver(cleaning.clean_states(archive), archive.select("file_name"))
    return wh.read_silver()


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return cleaning.dedup_latest(read_state_vectors(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return cleaning.cleaning_funnel(read_state_vectors(spark, folder))


def _labelled(spark: SparkSession, folder: str, job: str) -> Warehouse:
    """A warehouse that holds silver and its quarantine of rejected reports, stored in one pass."""
    _ready(spark)
    wh = _warehouse(spark, job)
    archive = read_state_vectors(spark, folder, with_row_identity=True)
    wh.write_reports(cleaning.labelled_states(archive), archive.select("file_name"))
    return wh


def rejected_states(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected report of the archive with the first rule it failed, from the stored quarantine."""
    return _labelled(spark, folder, "rejected_states").read_quarantine().select(
        "file_name", "pos", "icao24", "origin_country", "velocity", "reason"
    )


def silver_quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined reports that relaxed limits would keep; silver and quarantine stay as they are."""
    rejected = _labelled(spark, folder, "silver_quarantine_replay").read_quarantine()
    return cleaning.replay_quarantine(rejected, RELAXED_VELOCITY_MS, RELAXED_POSITION_AGE_S)


def recover_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The reports without a country that get one from their aircraft's other reports; silver and quarantine stay as they are."""
    wh = _labelled(spark, folder, "recover_countries")
    return cleaning.recover_countries(wh.read_silver(), wh.read_quarantine())


def country_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return cleaning.country_text_variants(read_state_vectors(spark, folder))


# -- quality and gold ----------------------------------------------------------


def _archive_violations(spark: SparkSession, folder: str) -> DataFrame:
    stats = cleaning.snapshot_stats(cleaning.annotate_archive(read_state_vectors(spark, folder)), ARCHIVE_KEYS)
    return quality.violations_from_stats(stats, ARCHIVE_KEYS)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return quality.gate(_archive_violations(spark, folder), ARCHIVE_KEYS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of every check of every snapshot, appended to the audit table and read back."""
    _ready(spark)
    wh = _warehouse(spark, "quality_report")
    wh.append_audit(quality.report(_archive_violations(spark, folder), ARCHIVE_KEYS), MONTH_END_LOAD)
    return wh.read_audit().select(
        "file_name", "snapshot_time", "check_order", "check_name", "violations", "passed"
    )


def _stored_gold(spark: SparkSession, folder: str, job: str) -> tuple[Warehouse, DataFrame]:
    """Write silver to a fresh warehouse and aggregate gold from it; empty silver is an error."""
    wh = _warehouse(spark, job)
    silver, _, rows = batch.stage_archive(wh, read_state_vectors(spark, folder))
    if silver.isEmpty():
        raise ValueError("silver is empty: nothing to aggregate")
    return wh, rows


def window_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of passing snapshots; an archive with no silver rows at all is an error."""
    _ready(spark)
    _, rows = _stored_gold(spark, folder, "window_aggregates")
    return rows.drop("landed_at")


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    silver, violations, rows = batch.stage_archive(_warehouse(spark, "gold_reconciliation"), read_state_vectors(spark, folder))
    return gold.reconcile(silver, quality.gate(violations, ARCHIVE_KEYS), rows, ARCHIVE_KEYS)


# -- landed poll files ---------------------------------------------------------


def parse_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return poll_json.parse_poll_files(read_poll_files(spark, folder))


def decode_landed_states(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return poll_json.decode_landed_states(read_poll_files(spark, folder))


def clean_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from raw landed files; unusable files are recorded in the audit table."""
    _ready(spark)
    files = read_poll_files(spark, folder)
    wh = _warehouse(spark, "clean_landed_files")
    wh.append_audit(landed.skipped_files(files), MONTH_END_LOAD)
    return landed.clean_landed_files(files)


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return landed.snapshot_profile(read_poll_files(spark, folder))


# -- staging table -------------------------------------------------------------


def upsert_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after upserting the archive's gold at the month-end load time."""
    _ready(spark)
    wh, rows = _stored_gold(spark, folder, "upsert_window_metrics")
    wh.seed_staging(read_window_metrics(spark, folder))
    wh.upsert(batch.upsert_source(rows), MONTH_END_LOAD)
    return wh.read_staging()


def upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    _, _, rows = batch.stage_archive(_warehouse(spark, "upsert_changes"), read_state_vectors(spark, folder))
    return staging.upsert_changes(read_window_metrics(spark, folder), batch.upsert_source(rows))


def staging_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return staging.duplicate_keys(read_window_metrics(spark, folder))


def staging_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table repaired in place, rewriting only dates with repeated keys."""
    _ready(spark)
    wh = _warehouse(spark, "staging_dedup")
    wh.seed_staging(read_window_metrics(spark, folder))
    wh.dedup_staging()
    return wh.read_staging()


def batch_load(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    wh = _warehouse(spark, "batch_load")
    wh.seed_staging(read_window_metrics(spark, folder))
    return batch.batch_load(wh, read_state_vectors(spark, folder), MONTH_END_LOAD)


def landed_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file as a run of its own into staging and return the log of the runs."""
    _ready(spark)
    wh = _warehouse(spark, "landed_load_runs")
    wh.seed_staging(read_window_metrics(spark, folder))
    log = f"{wh.root}/run_log"
    batch.load_landed(wh, read_poll_files(spark, folder), MONTH_END_LOAD, run_log=log)
    return spark.read.parquet(log)


def replay_landed_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land every poll file in bronze, then replay one landing day into staging."""
    _ready(spark)
    wh = _warehouse(spark, "replay_landed_day")
    wh.seed_staging(read_window_metrics(spark, folder))
    bronze_io.land_poll_files(spark, wh.bronze, read_poll_files(spark, folder))
    return batch.replay_landed_day(wh, REPLAY_DAY, MONTH_END_LOAD)


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse twice (the second time is a no-op) and list its objects."""
    _ready(spark)
    wh = _warehouse(spark, "warehouse_setup")
    wh.seed_staging(read_window_metrics(spark, folder))
    wh.setup()
    rows = []
    for ns in ("bronze", "silver", "staging", "audit", "analytics"):
        for t in spark.catalog.listTables(f"{wh.prefix}_{ns}"):
            rows.append((ns, t.name, t.tableType))
    staged = wh.read_staging().count()
    return spark.createDataFrame(
        [(*row, staged) for row in rows], "namespace string, name string, kind string, staging_rows bigint"
    )


def analyst_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """An analyst query in upper case against the daily view, answered with lower-case names."""
    _ready(spark)
    wh = _warehouse(spark, "view_sql")
    wh.seed_staging(read_window_metrics(spark, folder))
    return view_sql(
        spark,
        f"SELECT FLIGHT_DATE, SUM(TOTAL_FLIGHTS) AS TOTAL_FLIGHTS, COUNT(*) AS COUNTRIES "
        f"FROM {wh.daily_view} GROUP BY FLIGHT_DATE ORDER BY FLIGHT_DATE",
    )


# -- analytics views and reports -------------------------------------------------


def country_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.country_daily_summary(read_window_metrics(spark, folder))


def rolling_24h_activity(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.rolling_24h_activity(read_window_metrics(spark, folder), REPORT_AS_OF).orderBy(
        F.desc("flights_last_24h"), "origin_country"
    )


def today_summary(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.today_summary(read_window_metrics(spark, folder), REPORT_AS_OF).orderBy(
        F.desc("total_flights"), "origin_country"
    )


def total_flights_24h(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.total_flights_24h(read_window_metrics(spark, folder), REPORT_AS_OF)


def active_countries_24h(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.active_countries_24h(read_window_metrics(spark, folder), REPORT_AS_OF)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.daily_trend(read_window_metrics(spark, folder))


def country_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.country_hourly_profile(read_window_metrics(spark, folder))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return usual_traffic.traffic_anomalies(read_window_metrics(spark, folder))


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return usual_traffic.traffic_forecast(read_window_metrics(spark, folder), FORECAST_START)


def load_freshness(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return views.load_freshness(read_window_metrics(spark, folder), REPORT_AS_OF)


def _today_and_rolling(spark: SparkSession, folder: str):
    wm = read_window_metrics(spark, folder)
    return views.today_summary(wm, REPORT_AS_OF), views.rolling_24h_activity(wm, REPORT_AS_OF)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.headline_kpis(*_today_and_rolling(spark, folder))


def top_countries_today(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.top_countries_today(_today_and_rolling(spark, folder)[0])


def top_countries_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.top_countries_with_ties(_today_and_rolling(spark, folder)[0])


def fastest_countries_today(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.fastest_countries_today(_today_and_rolling(spark, folder)[0])


def top_volume_with_speed(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.top_volume_with_speed(_today_and_rolling(spark, folder)[0])


def top_countries_24h(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.top_countries_24h(_today_and_rolling(spark, folder)[1])


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_index(*_today_and_rolling(spark, folder))


def country_index(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return _index(spark, folder).select(*reports.INDEX_COLUMNS)


def country_list(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return reports.country_list(_index(spark, folder))


def country_index_json(spark: SparkSession, folder: str) -> DataFrame:
    """The index as JSON objects, written as JSON lines and read back."""
    _ready(spark)
    out = f"{session.new_run_folder(spark, 'country_index_json')}/index"
    reports.country_index_json(_index(spark, folder)).write.json(out)
    return spark.read.schema("origin_country string, json string").json(out)


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return search.country_lookup(read_search_terms(spark, folder), _index(spark, folder))


def unmatched_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return search.unmatched_search_terms(read_search_terms(spark, folder), _index(spark, folder))


def dashboard_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store every dashboard dataset; returns one summary row per dataset."""
    _ready(spark)
    out = session.new_run_folder(spark, "dashboard_build")
    return build_dashboard(spark, read_window_metrics(spark, folder), REPORT_AS_OF, out)


# -- archive analytics -------------------------------------------------------------


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.poll_gaps(read_state_vectors(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.late_files(read_state_vectors(spark, folder))


def daily_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.daily_feed_health(read_state_vectors(spark, folder))


def distinct_aircraft_daily(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.distinct_aircraft_daily(read_state_vectors(spark, folder))


def distinct_aircraft_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.distinct_aircraft_daily_approx(read_state_vectors(spark, folder))


def aircraft_dwell(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.aircraft_dwell(read_state_vectors(spark, folder))


def repeated_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.repeated_snapshots(read_state_vectors(spark, folder))


def flight_tracks(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return traffic.flight_tracks(cleaning.clean_states(read_state_vectors(spark, folder)))


def resampled_tracks(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return traffic.resampled_tracks(cleaning.clean_states(read_state_vectors(spark, folder)))


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Stores silver first: both sides of the search then start from Parquet, not from a cleaning of their own."""
    return traffic.close_encounters(clean_states(spark, folder))


def traffic_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return traffic.traffic_density_grid(cleaning.clean_states(read_state_vectors(spark, folder)))


def velocity_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return archive.velocity_quantiles_approx(read_state_vectors(spark, folder))


# -- bronze, retention and CSV interchange -------------------------------------------


def land_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every poll file in bronze twice (the rerun adds nothing) and return bronze."""
    _ready(spark)
    wh = _warehouse(spark, "land_poll_files")
    files = read_poll_files(spark, folder)
    bronze_io.land_poll_files(spark, wh.bronze, files)
    bronze_io.land_poll_files(spark, wh.bronze, files)
    return bronze_io.read_bronze(spark, wh.bronze)


def retention_expired(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return bronze_io.retention_expired(read_poll_files(spark, folder), RETENTION_NOW)


def retention_apply(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    wh = _warehouse(spark, "retention_apply")
    bronze_io.land_poll_files(spark, wh.bronze, read_poll_files(spark, folder))
    return bronze_io.retention_apply(spark, wh.bronze, RETENTION_NOW)


def silver_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    out = f"{session.new_run_folder(spark, 'silver_csv_export')}/silver_csv"
    return csv_export.silver_csv_export(spark, cleaning.clean_states(read_state_vectors(spark, folder)), out)


def gold_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    wh, rows = _stored_gold(spark, folder, "gold_csv_export")
    return csv_export.gold_csv_export(spark, rows.drop("landed_at"), f"{wh.root}/gold_csv")


def csv_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Export silver as CSV, then read the interchange files back with the silver schema."""
    _ready(spark)
    out = f"{session.new_run_folder(spark, 'csv_readback')}/silver_csv"
    silver = cleaning.clean_states(read_state_vectors(spark, folder))
    csv_export.export_csv(csv_export.with_run_date(silver), out)
    return csv_export.read_silver_csv(spark, out)
