"""Reference SQL (DuckDB dialect) stating what the operators return.

Each constant answers one job over the input tables registered as views under
their own names (``state_vectors``, ``window_metrics``, ``search_terms``,
``poll_files``). They are written independently of the Spark code, with
window functions where the Spark code aggregates, and the tests compare the
two. Means use the same exact integer rounding rule as the engine.
"""

from __future__ import annotations

# Reporting settings of the archived month (see aviolake.jobs).
AS_OF = "TIMESTAMP '2026-07-30 23:50:00'"
LOAD_TIME = "TIMESTAMP '2026-07-31 01:00:00'"

# Unicode White_Space at either end of a text.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _num(c: str) -> str:
    d = f"TRY_CAST({c} AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) OR isinf({d}) THEN NULL ELSE {d} END)"


def _clean(c: str) -> str:
    return f"NULLIF(NULLIF(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), ''), 'None')"


def _mean(c: str, decimals: int, half_even: bool) -> str:
    """Mean of non-null values, rounded exactly (integer micro-unit sums)."""
    s = f"SUM(CAST(round(CAST({c} AS DOUBLE) * 1000000) AS HUGEINT))"
    n = f"COUNT({c})"
    d = f"(CAST({n} AS HUGEINT) * {10 ** (6 - decimals)})"
    r = f"((({s}) % {d} + {d}) % {d})"
    q = f"((({s}) - {r}) // {d})"
    tie = f"({q} + ({q} % 2 + 2) % 2)" if half_even else f"(CASE WHEN {s} >= 0 THEN {q} + 1 ELSE {q} END)"
    rounded = f"(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} < {d} THEN {q} ELSE {tie} END)"
    return f"(CASE WHEN {n} > 0 THEN CAST({rounded} AS DOUBLE) / {10 ** decimals} END)"


_SNAP = (
    "COALESCE(snapshot_time, CAST(epoch(TRY_STRPTIME(NULLIF(regexp_extract(file_name, "
    "'flights_([0-9]{14})', 1), ''), '%Y%m%d%H%M%S')) AS BIGINT))"
)

# Every stored row with its resolved snapshot time; the chosen report per
# file and aircraft (rn = 1) with its typed fields and rejection reason.
ANNOTATED = f"""
sv AS (
  SELECT *, {_SNAP} AS snap FROM state_vectors
),
ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY file_name, icao24 ORDER BY {_num('last_contact')} DESC NULLS LAST, pos) AS rn
  FROM sv
),
chosen AS (
  SELECT *,
    {_num('velocity')} AS v_velocity,
    {_num('baro_altitude')} AS v_altitude,
    {_clean('origin_country')} AS v_country,
    {_num('last_contact')} AS v_lc,
    {_num('time_position')} AS v_tp
  FROM ranked WHERE rn = 1
),
annotated AS (
  SELECT *,
    CASE WHEN velocity IS NULL AND baro_altitude IS NULL THEN 'no_signal'
         WHEN v_country IS NULL THEN 'no_country'
         WHEN v_velocity > 350 THEN 'overspeed'
         WHEN v_lc - v_tp > 900 THEN 'stale' END AS reason
  FROM chosen
),
silver AS (
  SELECT snap AS snapshot_time, file_name, icao24, {_clean('callsign')} AS callsign,
    v_country AS origin_country, CAST(trunc(v_tp) AS BIGINT) AS time_position,
    {_num('longitude')} AS longitude, {_num('latitude')} AS latitude, v_altitude AS baro_altitude,
    COALESCE(lower(on_ground) = 'true', false) AS on_ground, v_velocity AS velocity
  FROM annotated WHERE reason IS NULL
),
snaps AS (
  SELECT file_name, MAX(snap) AS snapshot_time FROM sv GROUP BY file_name
),
checks AS (
  SELECT s.file_name, s.snapshot_time,
    COALESCE(c.n, 0) AS silver_rows,
    CASE WHEN COALESCE(c.n, 0) = 0 THEN 1 ELSE 0 END AS min_rows,
    COALESCE(c.n - c.distinct_ids, 0) AS unique_id,
    COALESCE(c.null_ids, 0) AS id_not_null,
    COALESCE(c.neg, 0) AS velocity_non_negative,
    COALESCE(c.no_country, 0) AS country_not_null
  FROM snaps s LEFT JOIN (
    SELECT file_name, COUNT(*) AS n,
      COUNT(DISTINCT icao24) + MAX(CASE WHEN icao24 IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
      COUNT(*) FILTER (WHERE icao24 IS NULL) AS null_ids,
      COUNT(*) FILTER (WHERE velocity < 0) AS neg,
      COUNT(*) FILTER (WHERE origin_country IS NULL) AS no_country
    FROM silver GROUP BY file_name
  ) c ON s.file_name = c.file_name
),
gate AS (
  SELECT file_name, snapshot_time, silver_rows,
    CASE WHEN min_rows > 0 THEN 'min_rows' WHEN unique_id > 0 THEN 'unique_id'
         WHEN id_not_null > 0 THEN 'id_not_null' WHEN velocity_non_negative > 0 THEN 'velocity_non_negative'
         WHEN country_not_null > 0 THEN 'country_not_null' END AS failed_check
  FROM checks
),
gold AS (
  SELECT s.file_name, MAX(s.snapshot_time) AS snapshot_time,
    make_timestamp(CAST(time_position - ((time_position % 300) + 300) % 300 AS BIGINT) * 1000000) AS window_start,
    origin_country,
    CAST(COUNT(*) AS BIGINT) AS total_flights,
    {_mean('velocity', 2, True)} AS avg_velocity,
    MAX(velocity) AS max_velocity,
    {_mean('baro_altitude', 1, True)} AS avg_altitude,
    CAST(COUNT(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground_count
  FROM silver s JOIN gate g ON s.file_name = g.file_name AND g.failed_check IS NULL
  WHERE time_position IS NOT NULL
  GROUP BY s.file_name, 3, origin_country
)"""

CLEAN_STATES_SQL = f"WITH {ANNOTATED} SELECT * FROM silver"

DEDUP_LATEST_SQL = f"""WITH {ANNOTATED}
SELECT r.file_name, r.icao24, r.pos, r.last_contact, g.reports
FROM ranked r JOIN (
  SELECT file_name, icao24, COUNT(DISTINCT pos) AS reports FROM sv GROUP BY file_name, icao24
) g ON r.file_name = g.file_name AND r.icao24 IS NOT DISTINCT FROM g.icao24
WHERE r.rn = 1"""

CLEANING_FUNNEL_SQL = f"""WITH {ANNOTATED}
SELECT s.file_name, s.snapshot_time,
  CAST(r.raw_rows AS BIGINT) AS raw_rows,
  CAST(r.raw_rows - a.chosen AS BIGINT) AS dropped_duplicate,
  a.no_signal AS dropped_no_signal, a.no_country AS dropped_no_country,
  a.overspeed AS dropped_overspeed, a.stale AS dropped_stale, a.kept AS kept_rows
FROM snaps s
JOIN (SELECT file_name, COUNT(*) AS raw_rows FROM sv GROUP BY file_name) r ON s.file_name = r.file_name
JOIN (
  SELECT file_name, COUNT(*) AS chosen,
    COUNT(*) FILTER (WHERE reason = 'no_signal') AS no_signal,
    COUNT(*) FILTER (WHERE reason = 'no_country') AS no_country,
    COUNT(*) FILTER (WHERE reason = 'overspeed') AS overspeed,
    COUNT(*) FILTER (WHERE reason = 'stale') AS stale,
    COUNT(*) FILTER (WHERE reason IS NULL) AS kept
  FROM annotated GROUP BY file_name
) a ON s.file_name = a.file_name"""

REJECTED_STATES_SQL = f"""WITH {ANNOTATED}
SELECT file_name, pos, icao24, origin_country, velocity,
  CASE WHEN rn > 1 THEN 'duplicate' ELSE (
    CASE WHEN velocity IS NULL AND baro_altitude IS NULL THEN 'no_signal'
         WHEN {_clean('origin_country')} IS NULL THEN 'no_country'
         WHEN {_num('velocity')} > 350 THEN 'overspeed'
         WHEN {_num('last_contact')} - {_num('time_position')} > 900 THEN 'stale' END) END AS reason
FROM ranked
WHERE rn > 1 OR velocity IS NULL AND baro_altitude IS NULL OR {_clean('origin_country')} IS NULL
   OR {_num('velocity')} > 350 OR {_num('last_contact')} - {_num('time_position')} > 900"""

COUNTRY_TEXT_VARIANTS_SQL = f"""
SELECT origin_country AS raw_country, {_clean('origin_country')} AS clean_country, COUNT(*) AS rows
FROM state_vectors GROUP BY origin_country"""

QUALITY_GATE_SQL = f"""WITH {ANNOTATED}
SELECT file_name, snapshot_time, CAST(silver_rows AS BIGINT) AS silver_rows,
  failed_check IS NULL AS passed, failed_check
FROM gate"""

QUALITY_REPORT_SQL = f"""WITH {ANNOTATED}
SELECT file_name, snapshot_time, check_order, check_name, CAST(violations AS BIGINT) AS violations,
  violations = 0 AS passed
FROM (
  SELECT file_name, snapshot_time, 1 AS check_order, 'min_rows' AS check_name, min_rows AS violations FROM checks
  UNION ALL SELECT file_name, snapshot_time, 2, 'unique_id', unique_id FROM checks
  UNION ALL SELECT file_name, snapshot_time, 3, 'id_not_null', id_not_null FROM checks
  UNION ALL SELECT file_name, snapshot_time, 4, 'velocity_non_negative', velocity_non_negative FROM checks
  UNION ALL SELECT file_name, snapshot_time, 5, 'country_not_null', country_not_null FROM checks
)"""

WINDOW_AGGREGATES_SQL = f"WITH {ANNOTATED} SELECT * FROM gold"

GOLD_RECONCILIATION_SQL = f"""WITH {ANNOTATED}
SELECT g.file_name,
  CAST(COALESCE(t.timed, 0) AS BIGINT) AS silver_timed,
  CAST(COALESCE(t.untimed, 0) AS BIGINT) AS silver_untimed,
  CAST(COALESCE(f.flights, 0) AS BIGINT) AS gold_flights,
  COALESCE(f.flights, 0) = COALESCE(t.timed, 0) AS balanced
FROM gate g
LEFT JOIN (SELECT file_name, COUNT(time_position) AS timed, COUNT(*) - COUNT(time_position) AS untimed
           FROM silver GROUP BY file_name) t ON g.file_name = t.file_name
LEFT JOIN (SELECT file_name, SUM(total_flights) AS flights FROM gold GROUP BY file_name) f
  ON g.file_name = f.file_name
WHERE g.failed_check IS NULL"""

# Gold reduced to one row per staging key: latest snapshot, then landing, then name.
_SOURCE = f"""
landed AS (SELECT file_name, MAX(landed_at) AS landed_at FROM state_vectors GROUP BY file_name),
source AS (
  SELECT window_start, origin_country, total_flights, avg_velocity, max_velocity, avg_altitude, on_ground_count
  FROM (
    SELECT g.*, ROW_NUMBER() OVER (PARTITION BY window_start, origin_country
      ORDER BY snapshot_time DESC, l.landed_at DESC, g.file_name DESC) AS rk
    FROM gold g JOIN landed l ON g.file_name = l.file_name
  ) WHERE rk = 1
)"""

UPSERT_WINDOW_METRICS_SQL = f"""WITH {ANNOTATED}, {_SOURCE}
SELECT t.window_start, t.origin_country,
  CAST(COALESCE(s.total_flights, t.total_flights) AS BIGINT) AS total_flights,
  CASE WHEN s.window_start IS NULL THEN t.avg_velocity ELSE s.avg_velocity END AS avg_velocity,
  CASE WHEN s.window_start IS NULL THEN t.max_velocity ELSE s.max_velocity END AS max_velocity,
  CASE WHEN s.window_start IS NULL THEN t.avg_altitude ELSE s.avg_altitude END AS avg_altitude,
  CAST(COALESCE(s.on_ground_count, t.on_ground_count) AS BIGINT) AS on_ground_count,
  CASE WHEN s.window_start IS NULL THEN t.load_time ELSE {LOAD_TIME} END AS load_time
FROM window_metrics t LEFT JOIN source s
  ON t.window_start = s.window_start AND t.origin_country = s.origin_country
UNION ALL
SELECT s.window_start, s.origin_country, s.total_flights, s.avg_velocity, s.max_velocity,
  s.avg_altitude, s.on_ground_count, {LOAD_TIME}
FROM source s WHERE NOT EXISTS (
  SELECT 1 FROM window_metrics t WHERE t.window_start = s.window_start AND t.origin_country = s.origin_country)"""

UPSERT_CHANGES_SQL = f"""WITH {ANNOTATED}, {_SOURCE}
SELECT s.window_start, s.origin_country,
  CASE WHEN COUNT(t.window_start) > 0 THEN 'update' ELSE 'insert' END AS action,
  CAST(COUNT(t.window_start) AS BIGINT) AS target_rows,
  CAST(MAX(t.total_flights) AS BIGINT) AS old_total_flights,
  CAST(MAX(s.total_flights) AS BIGINT) AS new_total_flights,
  COUNT(t.window_start) = 0 OR COALESCE(BOOL_OR(
       t.total_flights IS DISTINCT FROM s.total_flights OR t.avg_velocity IS DISTINCT FROM s.avg_velocity
    OR t.max_velocity IS DISTINCT FROM s.max_velocity OR t.avg_altitude IS DISTINCT FROM s.avg_altitude
    OR t.on_ground_count IS DISTINCT FROM s.on_ground_count), false) AS changed
FROM source s LEFT JOIN window_metrics t
  ON t.window_start = s.window_start AND t.origin_country = s.origin_country
GROUP BY s.window_start, s.origin_country"""

STAGING_DUPLICATE_KEYS_SQL = """
SELECT window_start, origin_country, COUNT(*) AS row_count, COUNT(DISTINCT total_flights) AS distinct_flights,
  MIN(load_time) AS first_load, MAX(load_time) AS last_load
FROM window_metrics GROUP BY window_start, origin_country HAVING COUNT(*) > 1"""

STAGING_DEDUP_SQL = """
SELECT window_start, origin_country, CAST(total_flights AS BIGINT) AS total_flights, avg_velocity,
  max_velocity, avg_altitude, CAST(on_ground_count AS BIGINT) AS on_ground_count, load_time
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start, origin_country
    ORDER BY load_time DESC, total_flights DESC, avg_velocity DESC NULLS LAST) AS rk
  FROM window_metrics
) WHERE rk = 1"""

# -- analytics views ---------------------------------------------------------

_DAILY = f"""
daily AS (
  SELECT flight_date, origin_country, total_flights, avg_velocity, peak_velocity, avg_altitude,
    total_on_ground, CAST(RANK() OVER (PARTITION BY flight_date ORDER BY total_flights DESC) AS INTEGER) AS rank_by_volume
  FROM (
    SELECT CAST(window_start AS DATE) AS flight_date, origin_country,
      CAST(SUM(total_flights) AS BIGINT) AS total_flights,
      {_mean('avg_velocity', 2, False)} AS avg_velocity,
      MAX(max_velocity) AS peak_velocity,
      {_mean('avg_altitude', 1, False)} AS avg_altitude,
      CAST(SUM(on_ground_count) AS BIGINT) AS total_on_ground
    FROM window_metrics GROUP BY 1, 2
  )
),
today AS (SELECT * FROM daily WHERE flight_date = CAST({AS_OF} AS DATE)),
rolling AS (
  SELECT origin_country, CAST(SUM(total_flights) AS BIGINT) AS flights_last_24h,
    {_mean('avg_velocity', 2, False)} AS avg_velocity_last_24h, MAX(load_time) AS last_loaded_at
  FROM window_metrics WHERE window_start >= {AS_OF} - INTERVAL 24 HOUR GROUP BY origin_country
),
idx AS (
  SELECT COALESCE(t.origin_country, r.origin_country) AS origin_country,
    t.total_flights AS total_flights_today, t.avg_velocity AS avg_velocity_today,
    t.peak_velocity AS peak_velocity_today, t.avg_altitude AS avg_altitude_today,
    t.total_on_ground AS on_ground_today, t.rank_by_volume AS rank_today,
    r.flights_last_24h, r.avg_velocity_last_24h, r.last_loaded_at
  FROM today t FULL OUTER JOIN rolling r ON t.origin_country = r.origin_country
)"""

COUNTRY_DAILY_SUMMARY_SQL = f"WITH {_DAILY} SELECT * FROM daily"
TODAY_SUMMARY_SQL = f"WITH {_DAILY} SELECT * FROM today"
ROLLING_24H_ACTIVITY_SQL = f"WITH {_DAILY} SELECT * FROM rolling"
TOTAL_FLIGHTS_24H_SQL = f"WITH {_DAILY} SELECT CAST(SUM(flights_last_24h) AS BIGINT) AS total_flights FROM rolling"
ACTIVE_COUNTRIES_24H_SQL = f"WITH {_DAILY} SELECT COUNT(DISTINCT origin_country) AS countries FROM rolling"
DAILY_TREND_SQL = """
SELECT CAST(window_start AS DATE) AS flight_date, CAST(SUM(total_flights) AS BIGINT) AS total_flights
FROM window_metrics GROUP BY 1"""
LOAD_FRESHNESS_SQL = f"""WITH {_DAILY}
SELECT last_loaded_at, CAST(trunc(date_diff('second', last_loaded_at, {AS_OF}) / 60) AS BIGINT) AS minutes_since_load,
  last_loaded_at IS NULL OR trunc(date_diff('second', last_loaded_at, {AS_OF}) / 60) > 40 AS is_stale
FROM (SELECT MAX(last_loaded_at) AS last_loaded_at FROM rolling)"""
HEADLINE_KPIS_SQL = f"""WITH {_DAILY}
SELECT (SELECT CAST(COALESCE(SUM(total_flights), 0) AS BIGINT) FROM today) AS flights_today,
  (SELECT COUNT(DISTINCT origin_country) FROM today) AS countries_today,
  (SELECT CAST(COALESCE(SUM(flights_last_24h), 0) AS BIGINT) FROM rolling) AS flights_last_24h,
  (SELECT MAX(last_loaded_at) FROM rolling) AS last_loaded_at"""
TOP_COUNTRIES_TODAY_SQL = f"""WITH {_DAILY}
SELECT origin_country, total_flights, rank_by_volume FROM today
ORDER BY rank_by_volume, origin_country LIMIT 5"""
TOP_COUNTRIES_WITH_TIES_SQL = f"""WITH {_DAILY}
SELECT origin_country, total_flights, rank_by_volume FROM today WHERE rank_by_volume <= 5"""
FASTEST_COUNTRIES_TODAY_SQL = f"""WITH {_DAILY}
SELECT origin_country, avg_velocity FROM today ORDER BY avg_velocity DESC NULLS LAST, origin_country LIMIT 5"""
TOP_VOLUME_WITH_SPEED_SQL = f"""WITH {_DAILY}
SELECT origin_country, total_flights, avg_velocity FROM today ORDER BY total_flights DESC, origin_country LIMIT 10"""
TOP_COUNTRIES_24H_SQL = f"""WITH {_DAILY}
SELECT * FROM rolling ORDER BY flights_last_24h DESC, origin_country LIMIT 10"""
COUNTRY_INDEX_SQL = f"WITH {_DAILY} SELECT * FROM idx"
COUNTRY_LIST_SQL = f"""WITH {_DAILY}
SELECT origin_country, CAST(ROW_NUMBER() OVER (ORDER BY origin_country) AS INTEGER) AS position,
  COUNT(*) OVER () AS country_count
FROM idx"""

# Index order, then for each term the first exact match, else the first prefix match.
_LOOKUP = f"""
ordered AS (
  SELECT origin_country, lower(origin_country) AS lname,
    ROW_NUMBER() OVER (ORDER BY total_flights_today IS NULL,
      CASE WHEN total_flights_today IS NULL THEN -flights_last_24h ELSE -total_flights_today END,
      origin_country) AS ord
  FROM idx
),
terms AS (
  SELECT term_id, searched_at,
    NULLIF(lower(regexp_replace(term, '^{_WS}+|{_WS}+$', '', 'g')), '') AS q
  FROM search_terms
),
matches AS (
  SELECT t.term_id, o.origin_country, o.lname = t.q AS exact, o.ord
  FROM terms t JOIN ordered o ON t.q IS NOT NULL AND starts_with(o.lname, t.q)
),
best AS (
  SELECT term_id, origin_country, exact FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY term_id ORDER BY exact DESC, ord) AS rk FROM matches
  ) WHERE rk = 1
)"""

COUNTRY_LOOKUP_SQL = f"""WITH {_DAILY}, {_LOOKUP}
SELECT t.term_id, b.origin_country AS matched_country,
  CASE WHEN b.exact THEN 'exact' WHEN b.exact = false THEN 'prefix' END AS match_kind
FROM terms t LEFT JOIN best b ON t.term_id = b.term_id"""

UNMATCHED_SEARCH_TERMS_SQL = f"""WITH {_DAILY}, {_LOOKUP}
SELECT q, COUNT(*) AS searches, MIN(searched_at) AS first_seen, MAX(searched_at) AS last_seen
FROM terms t WHERE q IS NOT NULL AND NOT EXISTS (SELECT 1 FROM best b WHERE b.term_id = t.term_id)
GROUP BY q"""

# -- archive analytics ---------------------------------------------------------

POLL_GAPS_SQL = f"""
SELECT make_timestamp(CAST(prev AS BIGINT) * 1000000) AS gap_start, make_timestamp(CAST(t AS BIGINT) * 1000000) AS gap_end,
  CAST(round((t - prev) / 1800.0) - 1 AS BIGINT) AS missed_polls
FROM (
  SELECT t, LAG(t) OVER (ORDER BY t) AS prev
  FROM (SELECT DISTINCT {_SNAP} AS t FROM state_vectors WHERE {_SNAP} IS NOT NULL)
) WHERE prev IS NOT NULL AND t - prev > 2700"""

LATE_FILES_SQL = """
SELECT file_name, snapshot_time, landed_at,
  CAST(trunc((epoch(landed_at) - snapshot_time) / 60) AS BIGINT) AS delay_minutes, rows
FROM (
  SELECT file_name, MAX(snapshot_time) AS snapshot_time, MAX(landed_at) AS landed_at, COUNT(*) AS rows
  FROM state_vectors GROUP BY file_name
) WHERE snapshot_time IS NOT NULL AND epoch(landed_at) - snapshot_time > 1800"""

DAILY_FEED_HEALTH_SQL = f"""WITH {ANNOTATED}
SELECT CAST(make_timestamp(g.snapshot_time * 1000000) AS DATE) AS day,
  COUNT(*) AS snapshots,
  CAST(SUM(r.raw_rows) AS BIGINT) AS raw_rows,
  CAST(SUM(g.silver_rows) AS BIGINT) AS silver_rows,
  COUNT(*) FILTER (WHERE g.failed_check IS NULL) AS passed,
  COUNT(*) FILTER (WHERE g.failed_check IS NOT NULL) AS failed,
  CAST(GREATEST(48 - COUNT(DISTINCT g.snapshot_time // 1800), 0) AS BIGINT) AS missing_polls
FROM gate g JOIN (SELECT file_name, COUNT(*) AS raw_rows FROM sv GROUP BY file_name) r
  ON g.file_name = r.file_name
WHERE g.snapshot_time IS NOT NULL
GROUP BY 1"""

DISTINCT_AIRCRAFT_DAILY_SQL = f"""WITH {ANNOTATED}
SELECT CAST(make_timestamp(snapshot_time * 1000000) AS DATE) AS day, origin_country,
  COUNT(DISTINCT icao24) AS aircraft, COUNT(*) AS sightings
FROM silver GROUP BY 1, 2"""

COUNTRY_HOURLY_PROFILE_SQL = """
SELECT origin_country, hour, flights, windows,
  CASE WHEN SUM(flights) OVER (PARTITION BY origin_country) > 0
       THEN flights / SUM(flights) OVER (PARTITION BY origin_country) END AS share
FROM (
  SELECT origin_country, CAST(hour(window_start) AS INTEGER) AS hour,
    CAST(SUM(total_flights) AS BIGINT) AS flights, COUNT(*) AS windows
  FROM window_metrics GROUP BY 1, 2
)"""

AIRCRAFT_DWELL_SQL = f"""WITH {ANNOTATED}
SELECT CAST(make_timestamp(snapshot_time * 1000000) AS DATE) AS day, icao24,
  make_timestamp(MIN(snapshot_time) * 1000000) AS first_seen,
  make_timestamp(MAX(snapshot_time) * 1000000) AS last_seen,
  COUNT(*) AS polls, COUNT(DISTINCT origin_country) AS countries
FROM silver WHERE icao24 IS NOT NULL GROUP BY 1, 2"""
