"""Exactly rounded means.

A mean of values that carry two decimals often lands exactly on a rounding
tie (x.xx5). Computed in floating point, whether such a tie rounds up or down
depends on summation order, so two engines, or two runs with a different
partitioning, can disagree in the last digit. These helpers sum the values as
integers in micro-units (exact for inputs with up to six decimals), then
round the quotient with integer arithmetic, so the result depends only on the
set of values, never on the partitioning or the order of the sum.

Everything is a built-in aggregate plus decimal arithmetic: partial sums are
combined map-side like any other ``sum``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aviolake.functions.scalars import col_of

# Inputs are scaled to integers with this many decimals before summing.
_INPUT_DECIMALS = 6
_DEC = "decimal(38,0)"
# Larger magnitudes, which only junk readings have, could overflow the exact sum.
_LARGEST = 1e20


def scaled_sum(values: Column | str) -> Column:
    """Sum of the non-null values up to ``_LARGEST`` in micro-units, as an exact decimal(38,0)."""
    v = col_of(values).cast("double")
    return F.sum(F.when(F.abs(v) <= _LARGEST, F.round(v * F.lit(10.0**_INPUT_DECIMALS)).cast(_DEC)))


def _mean(values: Column | str, decimals: int, half_even: bool) -> Column:
    """The exact mean, or the floating-point mean of a group that holds a larger value."""
    v = col_of(values).cast("double")
    exact = rounded_quotient(scaled_sum(v), F.count(v), decimals, half_even)
    return F.when(F.max(F.abs(v)) > _LARGEST, F.avg(v)).otherwise(exact)


def rounded_quotient(total: Column, count: Column, decimals: int, half_even: bool) -> Column:
    """``total / 10**6 / count`` rounded to ``decimals`` places, as double.

    ``total`` is an exact micro-unit sum (decimal(38,0)) and ``count`` the
    number of summed values. Ties go to the even neighbour when ``half_even``,
    else away from zero. Null when ``count`` is zero or null.
    """
    d = (count.cast(_DEC) * F.lit(10 ** (_INPUT_DECIMALS - decimals)).cast(_DEC)).cast(_DEC)
    r = F.pmod(total, d).cast(_DEC)  # 0 <= r < d, exact
    q = ((total - r) / d).cast(_DEC)  # floor(total / d), exact
    twice = (r * F.lit(2)).cast(_DEC)
    if half_even:
        on_tie = q + F.pmod(q, F.lit(2).cast(_DEC))
    else:
        on_tie = F.when(total >= 0, q + 1).otherwise(q)
    rounded = F.when(twice > d, q + 1).when(twice < d, q).otherwise(on_tie)
    return F.when(count > 0, rounded.cast("double") / F.lit(10.0**decimals))


def mean_half_even(values: Column | str, decimals: int) -> Column:
    """Aggregate: mean of the non-null values, ties rounded to even."""
    return _mean(values, decimals, half_even=True)


def mean_half_up(values: Column | str, decimals: int) -> Column:
    """Aggregate: mean of the non-null values, ties rounded away from zero."""
    return _mean(values, decimals, half_even=False)


def mean_rounded_sql(column: str, decimals: int, half_even: bool) -> str:
    """The same exactly rounded mean as a Spark SQL expression, for catalog views."""
    fits = f"abs(CAST({column} AS DOUBLE)) <= {_LARGEST!r}D"
    total = f"sum(CASE WHEN {fits} THEN CAST(round(CAST({column} AS DOUBLE) * 1e{_INPUT_DECIMALS}) AS {_DEC}) END)"
    count = f"count({column})"
    d = f"CAST(CAST({count} AS {_DEC}) * CAST({10 ** (_INPUT_DECIMALS - decimals)} AS {_DEC}) AS {_DEC})"
    r = f"CAST(pmod({total}, {d}) AS {_DEC})"
    q = f"CAST(({total} - {r}) / {d} AS {_DEC})"
    tie = f"({q} + pmod({q}, CAST(2 AS {_DEC})))" if half_even else f"(CASE WHEN {total} >= 0 THEN {q} + 1 ELSE {q} END)"
    rounded = f"(CASE WHEN {r} * 2 > {d} THEN {q} + 1 WHEN {r} * 2 < {d} THEN {q} ELSE {tie} END)"
    mean = f"CASE WHEN {count} > 0 THEN CAST({rounded} AS DOUBLE) / 1e{decimals} END"
    return f"(CASE WHEN max(abs(CAST({column} AS DOUBLE))) > {_LARGEST!r}D THEN avg(CAST({column} AS DOUBLE)) ELSE {mean} END)"
