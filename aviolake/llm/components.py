"""Connected components of a large graph, by alternating star contraction.

Each round points the neighbours of every node at the smallest one among them,
with two group-bys and joins. A node with very many neighbours is dealt over
several tasks. Rounds are cut by reliable checkpoints, so a lost executor costs
no more than one round, and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviolake.llm.busy_keys import join_facts, rows_per_part


def _star(edges: DataFrame, larger_only: bool, part_rows: int) -> DataFrame:
    """One contraction of edges (a, b) with a > b: neighbours move to the smallest node they know."""
    both = edges if larger_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("size")).withColumn("m", F.least("m", "a"))
    moved = join_facts(both, least, "a", F.col("b"), part_rows)
    pairs = moved.where("b > a or b = m").select(F.greatest("b", "a").alias("x"), "m") if not larger_only else moved.where(
        "b <> m"
    ).select(F.col("b").alias("x"), "m").union(least.select(F.col("a").alias("x"), "m"))
    return pairs.where("x <> m").select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component): every node of ``edges`` (a, b) with the smallest node it reaches.

    Loops, repeated edges and edges with a null end are ignored; a node with no
    other edges is left out. No edges give no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    edges = edges.where("real").drop("real").distinct().checkpoint()
    state = edges.count(), None
    while True:
        part_rows = rows_per_part(2 * state[0])  # the first contraction sees every edge in both directions
        edges = _star(_star(edges, False, part_rows), True, part_rows).checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", F.col("b").alias("component")).distinct()
            )
        state = found
