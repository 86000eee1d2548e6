"""Laws: results do not depend on partitioning or row order; rounding agrees with decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from aviolake.functions import mean_half_even, mean_half_up
from aviolake.operators import cleaning, gold, quality
from aviolake.sources.tables import read_state_vectors


def _gold(state_vectors):
    annotated = cleaning.annotate_archive(state_vectors)
    silver = cleaning.silver_rows(annotated, ["snapshot_time", "file_name"])
    stats = cleaning.snapshot_stats(annotated, ["file_name"])
    verdicts = quality.gate(quality.violations_from_stats(stats, ["file_name"]), ["file_name"])
    return silver, gold.window_aggregates(silver, verdicts)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shuffled_and_repartitioned_input_gives_the_same_result(spark, odd):
    original = read_state_vectors(spark, odd)
    shuffled = original.repartition(7).orderBy(F.rand(seed=3)).repartition(5)
    silver_a, gold_a = _gold(original)
    silver_b, gold_b = _gold(shuffled)
    assert _rows(silver_a) == _rows(silver_b)
    assert _rows(gold_a) == _rows(gold_b)


def test_rounded_means_agree_with_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g in range(300):
        values = [Decimal(rng.randint(-5000, 40000)) / 100 for _ in range(rng.randint(1, 12))]
        if g % 5 == 0:  # force exact ties at the third decimal
            values = [Decimal("100.00"), Decimal("100.05")] * rng.randint(1, 3)
        rows += [(g, float(v)) for v in values]
        mean = sum(values) / len(values)
        expected[g] = (float(mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN)),
                       float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: (r["even"], r["up"]) for r in df.groupBy("g").agg(
        mean_half_even("v", 2).alias("even"), mean_half_up("v", 2).alias("up")).collect()}
    assert got == expected
