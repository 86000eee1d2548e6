"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from aviolake import jobs
from aviolake.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "clean_states" in listed and "batch_load" in listed
    assert listed == sorted(available_jobs())


def test_runs_a_job_and_writes_its_result(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_countries_today", sf001, out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert 0 < len(rows) <= 5
    assert set(rows[0].asDict()) == {"origin_country", "total_flights", "rank_by_volume"}


def test_the_clock_can_be_set(spark, sf001, scratch, monkeypatch):
    for name in ("REPORT_AS_OF", "RETENTION_NOW", "MONTH_END_LOAD", "REPLAY_DAY"):
        monkeypatch.setattr(jobs, name, getattr(jobs, name))  # put back after the test
    days = set()
    for day in ("2026-07-28", "2026-07-29"):
        assert main(["today_summary", sf001, f"{scratch}/{day}", "--as-of", f"{day}T12:00:00"]) == 0
        days |= {str(r[0]) for r in spark.read.parquet(f"{scratch}/{day}").select("flight_date").distinct().collect()}
    assert days == {"2026-07-28", "2026-07-29"}
