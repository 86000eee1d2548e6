"""Country search: exact match first, then the first prefix match in index order."""

from __future__ import annotations

import datetime as dt

from aviolake.operators import reports, search, views
from tests.builders import ts, window_metrics

AS_OF = dt.datetime(2026, 7, 30, 23, 50)
L = ts("2026-07-30 23:40:00")


def _index(spark):
    wm = window_metrics(spark, [
        (ts("2026-07-30 01:00:00"), "Corvania", 50, 1.0, 1.0, 1.0, 0, L),
        (ts("2026-07-30 01:00:00"), "Cor", 5, 1.0, 1.0, 1.0, 0, L),
        (ts("2026-07-30 01:00:00"), "Coravel", 20, 1.0, 1.0, 1.0, 0, L),
        (ts("2026-07-30 01:00:00"), "Côte d'Ambrel", 3, 1.0, 1.0, 1.0, 0, L),
        (ts("2026-07-31 00:00:00"), "Corbin", 90, 1.0, 1.0, 1.0, 0, L),  # only in the trailing 24 hours
    ])
    return reports.country_index(views.today_summary(wm, AS_OF), views.rolling_24h_activity(wm, AS_OF))


def _terms(spark, terms):
    return spark.createDataFrame(
        [(i, ts("2026-07-30 12:00:00"), t) for i, t in enumerate(terms)],
        "term_id bigint, searched_at timestamp_ntz, term string")


def test_resolution_rules(spark):
    terms = ["cor", "  COR\t", "co", "corb", "côte", "co\u0302te", "", None, "   ", "zzz", "corvaniax"]
    out = {r["term_id"]: (r["matched_country"], r["match_kind"])
           for r in search.country_lookup(_terms(spark, terms), _index(spark)).collect()}
    assert out[0] == ("Cor", "exact")  # exact beats the busier prefix match
    assert out[1] == ("Cor", "exact")  # case and surrounding white space do not matter
    assert out[2] == ("Corvania", "prefix")  # busiest of today's matches
    assert out[3] == ("Corbin", "prefix")  # today's countries first, then the others
    assert out[4] == ("Côte d'Ambrel", "prefix")
    assert out[5] == (None, None)  # decomposed accent is not normalised
    assert out[6] == out[7] == out[8] == out[9] == out[10] == (None, None)


def test_unmatched_terms_are_grouped_by_normalised_text(spark):
    terms = ["zzz", " ZZZ ", "cor", "", None, "qq"]
    rows = {r["q"]: r["searches"] for r in search.unmatched_search_terms(_terms(spark, terms), _index(spark)).collect()}
    assert rows == {"zzz": 2, "qq": 1}
