"""Every job with reference SQL returns the same rows as the SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from aviolake import jobs
from aviolake.operators import reference_sql as ref
from aviolake.sources import reference_sql as storage_ref
from tests.compare import assert_same_rows, duckdb_rows, rows_of

CASES = {
    "clean_states": (jobs.clean_states, ref.CLEAN_STATES_SQL),
    "dedup_latest": (jobs.dedup_latest, ref.DEDUP_LATEST_SQL),
    "cleaning_funnel": (jobs.cleaning_funnel, ref.CLEANING_FUNNEL_SQL),
    "rejected_states": (jobs.rejected_states, ref.REJECTED_STATES_SQL),
    "country_text_variants": (jobs.country_text_variants, ref.COUNTRY_TEXT_VARIANTS_SQL),
    "quality_gate": (jobs.quality_gate, ref.QUALITY_GATE_SQL),
    "quality_report": (jobs.quality_report, ref.QUALITY_REPORT_SQL),
    "window_aggregates": (jobs.window_aggregates, ref.WINDOW_AGGREGATES_SQL),
    "gold_reconciliation": (jobs.gold_reconciliation, ref.GOLD_RECONCILIATION_SQL),
    "upsert_window_metrics": (jobs.upsert_window_metrics, ref.UPSERT_WINDOW_METRICS_SQL),
    "batch_load": (jobs.batch_load, ref.UPSERT_WINDOW_METRICS_SQL),
    "upsert_changes": (jobs.upsert_changes, ref.UPSERT_CHANGES_SQL),
    "staging_duplicate_keys": (jobs.staging_duplicate_keys, ref.STAGING_DUPLICATE_KEYS_SQL),
    "staging_dedup": (jobs.staging_dedup, ref.STAGING_DEDUP_SQL),
    "country_daily_summary": (jobs.country_daily_summary, ref.COUNTRY_DAILY_SUMMARY_SQL),
    "today_summary": (jobs.today_summary, ref.TODAY_SUMMARY_SQL),
    "rolling_24h_activity": (jobs.rolling_24h_activity, ref.ROLLING_24H_ACTIVITY_SQL),
    "total_flights_24h": (jobs.total_flights_24h, ref.TOTAL_FLIGHTS_24H_SQL),
    "active_countries_24h": (jobs.active_countries_24h, ref.ACTIVE_COUNTRIES_24H_SQL),
    "daily_trend": (jobs.daily_trend, ref.DAILY_TREND_SQL),
    "load_freshness": (jobs.load_freshness, ref.LOAD_FRESHNESS_SQL),
    "headline_kpis": (jobs.headline_kpis, ref.HEADLINE_KPIS_SQL),
    "top_countries_today": (jobs.top_countries_today, ref.TOP_COUNTRIES_TODAY_SQL),
    "top_countries_with_ties": (jobs.top_countries_with_ties, ref.TOP_COUNTRIES_WITH_TIES_SQL),
    "fastest_countries_today": (jobs.fastest_countries_today, ref.FASTEST_COUNTRIES_TODAY_SQL),
    "top_volume_with_speed": (jobs.top_volume_with_speed, ref.TOP_VOLUME_WITH_SPEED_SQL),
    "top_countries_24h": (jobs.top_countries_24h, ref.TOP_COUNTRIES_24H_SQL),
    "country_index": (jobs.country_index, ref.COUNTRY_INDEX_SQL),
    "country_list": (jobs.country_list, ref.COUNTRY_LIST_SQL),
    "country_lookup": (jobs.country_lookup, ref.COUNTRY_LOOKUP_SQL),
    "unmatched_search_terms": (jobs.unmatched_search_terms, ref.UNMATCHED_SEARCH_TERMS_SQL),
    "poll_gaps": (jobs.poll_gaps, ref.POLL_GAPS_SQL),
    "late_files": (jobs.late_files, ref.LATE_FILES_SQL),
    "daily_feed_health": (jobs.daily_feed_health, ref.DAILY_FEED_HEALTH_SQL),
    "distinct_aircraft_daily": (jobs.distinct_aircraft_daily, ref.DISTINCT_AIRCRAFT_DAILY_SQL),
    "country_hourly_profile": (jobs.country_hourly_profile, ref.COUNTRY_HOURLY_PROFILE_SQL),
    "aircraft_dwell": (jobs.aircraft_dwell, ref.AIRCRAFT_DWELL_SQL),
    "land_poll_files": (jobs.land_poll_files, storage_ref.LAND_POLL_FILES_SQL),
    "retention_expired": (jobs.retention_expired, storage_ref.RETENTION_EXPIRED_SQL),
    "retention_apply": (jobs.retention_apply, storage_ref.RETENTION_APPLY_SQL),
    "silver_csv_export": (jobs.silver_csv_export, storage_ref.SILVER_CSV_EXPORT_SQL),
    "csv_readback": (jobs.csv_readback, storage_ref.SILVER_CSV_EXPORT_SQL),
    "gold_csv_export": (jobs.gold_csv_export, storage_ref.GOLD_CSV_EXPORT_SQL),
}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    cols, rows = rows_of(job(spark, folder))
    ref_cols, ref_rows = duckdb_rows(folder, sql)
    assert_same_rows(cols, rows, ref_cols, ref_rows, name)
