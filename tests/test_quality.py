"""Each planted fault trips its own check; the gate names the first failing one."""

from __future__ import annotations

from aviolake import schemas
from aviolake.operators import quality


def _silver(spark, rows):
    return spark.createDataFrame(rows, schemas.SILVER)


def _row(file_name, icao24="a00001", country="Corvania", velocity=200.0):
    return (1783944000, file_name, icao24, "TST1", country, 1783943990, 10.0, 50.0, 1000.0, False, velocity)


def _verdicts(spark, rows, files):
    silver = _silver(spark, rows).drop("snapshot_time")
    snapshots = spark.createDataFrame([(f, 1783944000) for f in files], "file_name string, snapshot_time bigint")
    return quality.check_violations(silver, snapshots, ["file_name"])


FILES = ["clean", "dup", "nullid", "neg", "nocountry", "empty", "twofaults"]


def _planted(spark):
    rows = [
        _row("clean", "a1"), _row("clean", "a2"),
        _row("dup", "a1"), _row("dup", "a1"),
        _row("nullid", None),
        _row("neg", "a1", velocity=-50.0), _row("neg", "a2", velocity=None),
        _row("nocountry", "a1", country=None),
        _row("twofaults", "a1", velocity=-1.0), _row("twofaults", "a2", country=None),
    ]
    return _verdicts(spark, rows, FILES)


def test_gate_names_first_failing_check(spark):
    gate = {r["file_name"]: r for r in quality.gate(_planted(spark), ["file_name"]).collect()}
    assert gate["clean"]["passed"] and gate["clean"]["failed_check"] is None
    assert gate["dup"]["failed_check"] == "unique_id"
    assert gate["nullid"]["failed_check"] == "id_not_null"
    assert gate["neg"]["failed_check"] == "velocity_non_negative"
    assert gate["nocountry"]["failed_check"] == "country_not_null"
    assert gate["empty"]["failed_check"] == "min_rows" and gate["empty"]["silver_rows"] == 0
    assert gate["twofaults"]["failed_check"] == "velocity_non_negative"


def test_report_lists_every_check_even_after_a_failure(spark):
    report = quality.report(_planted(spark), ["file_name"]).collect()
    assert len(report) == 5 * len(FILES)
    two = {r["check_name"]: (r["check_order"], r["violations"], r["passed"]) for r in report if r["file_name"] == "twofaults"}
    assert two == {
        "min_rows": (1, 0, True), "unique_id": (2, 0, True), "id_not_null": (3, 0, True),
        "velocity_non_negative": (4, 1, False), "country_not_null": (5, 1, False),
    }


def test_two_null_ids_count_as_a_duplicate(spark):
    verdict = _verdicts(spark, [_row("f", None), _row("f", None)], ["f"]).first()
    assert verdict["unique_id"] == 1 and verdict["id_not_null"] == 2
