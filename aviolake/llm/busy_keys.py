"""Joining rows to facts about their key, where one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviolake.llm.columns import free_name

PART_ROWS = 200_000
MAX_BUSY = 100_000


def rows_per_part(rows: int) -> int:
    """How many rows of one key a task may get, so that no more than MAX_BUSY keys of a table can have more."""
    return max(PART_ROWS, rows // MAX_BUSY)


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread: Column, part_rows: int) -> DataFrame:
    """``rows`` left-joined with ``facts``, which has one row per ``key`` and in ``size`` the number of rows with that key.

    Rows of a key with more than ``part_rows`` are dealt over several tasks by a
    hash of ``spread``, and each task gets a copy of the key's facts. Only the
    names of such keys are broadcast; ``rows_per_part`` bounds how many there are.
    Rows with a null key or without facts stay, with null facts.
    """
    parts, part = free_name(rows, "parts"), free_name(rows, "part")
    sized = facts.withColumn(parts, F.ceil(F.col("size") / part_rows).cast("int")).drop("size")
    busy = F.broadcast(sized.where(F.col(parts) > 1).select(key, parts))
    own = F.pmod(F.xxhash64(spread), F.coalesce(F.col(parts), F.lit(1))).cast("int")
    dealt = rows.join(busy, key, "left").withColumn(part, own).drop(parts)
    copies = sized.withColumn(part, F.explode(F.sequence(F.lit(0), F.col(parts) - 1))).drop(parts)
    return dealt.join(copies, [key, part], "left").drop(part)
