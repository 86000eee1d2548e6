"""aviolake: a Spark-native engine for aircraft position snapshots.

Raw poll files or a decoded archive of state vectors go through cleaning
(newest report per aircraft, implausible and stale reports removed), a
per-snapshot quality gate, five-minute window aggregation per country and an
upsert into a partitioned staging table, which feeds the daily and
trailing-24-hour analytics, the dashboard datasets and the country search.
"""

__version__ = "0.1.0"
