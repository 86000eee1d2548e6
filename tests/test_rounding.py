"""Exact rounding of means: ties are decided on the exact decimal mean."""

from __future__ import annotations

from pyspark.sql import functions as F

from aviolake.functions import mean_half_even, mean_half_up


def _mean(spark, values, fn, decimals):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return df.agg(fn("v", decimals).alias("m")).first()["m"]


def test_half_even_ties(spark):
    assert _mean(spark, [1.005, 1.005], mean_half_even, 2) == 1.0
    assert _mean(spark, [1.015], mean_half_even, 2) == 1.02
    assert _mean(spark, [100.0, 100.05], mean_half_even, 2) == 100.02  # mean 100.025
    assert _mean(spark, [0.25], mean_half_even, 1) == 0.2
    assert _mean(spark, [0.35], mean_half_even, 1) == 0.4


def test_half_up_ties_go_away_from_zero(spark):
    assert _mean(spark, [100.0, 100.05], mean_half_up, 2) == 100.03
    assert _mean(spark, [-0.25], mean_half_up, 1) == -0.3
    assert _mean(spark, [0.25], mean_half_up, 1) == 0.3


def test_non_ties_round_to_nearest(spark):
    assert _mean(spark, [245.3, 0.0, 229.4], mean_half_even, 2) == 158.23
    assert _mean(spark, [1.0, 2.0, 2.0], mean_half_up, 2) == 1.67


def test_nulls_are_skipped_and_no_values_give_null(spark):
    assert _mean(spark, [None, 3.0], mean_half_up, 2) == 3.0
    assert _mean(spark, [None, None], mean_half_up, 2) is None


def test_result_does_not_depend_on_partitioning(spark):
    values = [round(0.01 * i, 2) for i in range(1, 2001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    one = df.coalesce(1).agg(mean_half_even("v", 2)).first()[0]
    many = df.repartition(16).agg(mean_half_even("v", 2)).first()[0]
    assert one == many == 10.0  # mean 10.005 is a tie, rounded to even
    assert df.agg(F.count("v")).first()[0] == 2000
