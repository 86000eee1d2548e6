"""Joins and component searches where one key holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aviolake.llm import busy_keys, components


def test_busy_keys_are_dealt_over_parts(spark):
    rows = [(1, i, "kept") for i in range(500)] + [(k, k, None) for k in range(2, 40)] + [(None, 7, "x"), (99, 8, "no facts")]
    table = spark.createDataFrame(rows, "key int, id int, parts string")
    facts = table.where("key < 99").groupBy("key").agg(F.count("*").alias("size"), F.max("id").alias("most"))
    joined = busy_keys.join_facts(table, facts, "key", F.col("id"), part_rows=30)
    most = {1: 499} | {k: k for k in range(2, 40)}
    expected = sorted(((k, i, p, most.get(k)) for k, i, p in rows), key=str)
    assert sorted((tuple(r) for r in joined.select("key", "id", "parts", "most").collect()), key=str) == expected
    assert busy_keys.join_facts(table.limit(0), facts, "key", F.col("id"), 30).count() == 0


def test_components_around_a_hub_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(busy_keys, "PART_ROWS", 20)
    pick = random.Random(8)
    edges = [(500, i) for i in range(501, 900)] + [(i, i + 1) for i in range(100, 160)]
    edges += [(pick.randrange(1000, 1400), pick.randrange(1000, 1400)) for _ in range(200)] + [(3, 3), (None, 4), (700, 90), (90, 700)]
    label = {n: n for e in edges for n in e if None not in e and e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == label and len(rows) == len(label)
