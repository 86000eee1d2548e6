"""Reference SQL (DuckDB dialect) for the storage jobs: bronze, retention and CSV exports.

Bronze and the exports must hand back exactly what went in, so their results
are plain projections of the input tables or of silver and gold.
"""

from __future__ import annotations

from aviolake.operators.reference_sql import ANNOTATED

RETENTION_NOW = "TIMESTAMP '2026-07-31 00:00:00'"

LAND_POLL_FILES_SQL = """
SELECT file_id, file_name, landed_at, CAST(landed_at AS DATE) AS land_date, body FROM poll_files"""

_EXPIRED = f"""
SELECT file_id, file_name, landed_at,
  date_diff('microsecond', landed_at, {RETENTION_NOW}) / 3600000000.0 AS age_hours
FROM poll_files
WHERE file_name GLOB 'flights_*.json' AND landed_at < {RETENTION_NOW} - INTERVAL 2 DAY"""

RETENTION_EXPIRED_SQL = _EXPIRED

RETENTION_APPLY_SQL = f"""
SELECT CAST((SELECT COUNT(*) FROM ({_EXPIRED})) AS BIGINT) AS removed,
       CAST((SELECT COUNT(*) FROM poll_files) - (SELECT COUNT(*) FROM ({_EXPIRED})) AS BIGINT) AS kept"""

SILVER_CSV_EXPORT_SQL = f"""WITH {ANNOTATED}
SELECT *, CAST(make_timestamp(snapshot_time * 1000000) AS DATE) AS run_date FROM silver"""

GOLD_CSV_EXPORT_SQL = f"""WITH {ANNOTATED}
SELECT *, CAST(make_timestamp(snapshot_time * 1000000) AS DATE) AS run_date FROM gold"""
