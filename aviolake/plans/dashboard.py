"""The dashboard's data, built in one run from the staging table.

Headline figures, the two top-ten lists, the searchable country index, its
JSON export and the sorted country list are all derived from the rows of the
two analytics views at one clock time. Those are stored first, one row per
country, so the staging table is aggregated once for each view however many
datasets there are, and no dataset can disagree with another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aviolake.operators import reports, views


def dashboard_build(spark: SparkSession, window_metrics: DataFrame, as_of: dt.datetime, out: str) -> DataFrame:
    """Write every dashboard dataset under ``out``; one row per dataset with its row count."""
    out = out.rstrip("/")
    stored_views = []
    for view in (views.today_summary, views.rolling_24h_activity):
        path = f"{out}/views/{view.__name__}"
        view(window_metrics, as_of).write.parquet(path)
        stored_views.append(spark.read.parquet(path))
    counts = []
    for name, frame in reports.dashboard_frames(*stored_views).items():
        path = f"{out}/{name}"
        if name == "country_index_json":
            frame.write.json(path)
            stored = spark.read.schema("origin_country string, json string").json(path)
        else:
            frame.write.parquet(path)
            stored = spark.read.parquet(path)
        counts.append((name, path, stored.count()))
    return spark.createDataFrame(counts, "dataset string, path string, rows bigint")
