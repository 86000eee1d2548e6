"""Exact top-k inner-product search with a table of pivot distances.

Every vector keeps its distances to a set of pivots. For a query q and a
candidate c, |d(q, p) - d(c, p)| is at most d(q, c) for each pivot p, and since
2 q·c = |q|² + |c|² - d(q, c)², the largest such difference gives an upper bound
of the score. Candidates are evaluated in order of their bounds until no bound
left can reach the k-th best score found, so the result is exact.

Vectors and queries are packed into blocks. Each block of queries meets each
block of vectors in a task of its own, and the k best of each are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 32
TOP = 20
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
_STEPS = (256, 1024, 4096)


def quantised(vector: Column, scale: float = 64.0) -> Column:
    """Each component as floor(scale * x), or null for a vector with a missing or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return F.when(vector.isNotNull() & ~bad, whole)


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` vectors of one dimension, dealt by a hash of the id, and how many numbers they have."""
    slots = max(1, -(-vectors.count() // size))
    slot = F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"block": [], "width": [], "id": [], "v": []})])
        for (block, width), part in rows.groupby(["block", "width"]):
            part = part.sort_values("id", kind="stable")
            packed = np.stack(part["v"].tolist()).astype("<i8") if width else np.zeros((len(part), 0), "<i8")
            yield pd.DataFrame({"width": [width], name: [block], f"{name}_ids": [part["id"].to_numpy("<i8").tobytes()], f"{name}_rows": [packed.tobytes()]})

    dealt = vectors.select(slot.alias("block"), F.size("v").alias("width"), "id", "v").repartition("block", "width")
    return dealt.mapInPandas(pack, f"width int, {name} int, {name}_ids binary, {name}_rows binary"), slots


def best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, pivots: int) -> Iterator[tuple]:
    """For each query, (its number, ids, scores) of the k best vectors besides its own, ties to the smaller id.

    Components are integers; ``ids`` ascend. Sums stay exact in 64 bits.
    """
    q, v = queries.astype(float), vectors.astype(float)
    chosen = v[np.linspace(0, len(v) - 1, min(pivots, len(v))).astype(int)]

    def distances(x: np.ndarray) -> np.ndarray:
        squares = (x * x).sum(1)[:, None] + (chosen * chosen).sum(1) - 2 * x @ chosen.T
        return np.sqrt(np.maximum(squares, 0))

    exact = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * max(1, v.shape[1]) < 2**53  # then floats hold the sums
    steps = [n for n in _STEPS if n < len(v)]
    to_pivots, norms = distances(v).T.astype(np.float32).copy(), (v * v).sum(1)
    for n, (query, near, norm) in enumerate(zip(queries, distances(q).astype(np.float32), (q * q).sum(1), strict=True)):
        apart = np.zeros(len(v), np.float32)
        for row, d in zip(to_pivots, near, strict=True):
            np.maximum(apart, np.abs(row - d), out=apart)
        slack = 1e-3 * (norm + norms) + 1  # covers the rounding of the distances
        bounds = (norm + norms - apart.astype(float) ** 2) / 2 + slack
        bounds[ids == own[n]] = -np.inf
        order = np.argpartition(-bounds, steps) if steps else np.arange(len(v))
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for some in np.split(order, steps):  # no bound is higher than any in the step before
            high = bounds[some]
            some = some[(high > -np.inf) & (high >= best[-1] if len(best) == k else True)]
            if not len(some):
                break
            scores = (v[some] @ q[n]).astype(np.int64) if exact else vectors[some] @ query
            top = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else slice(None)
            best_ids, best = np.concatenate([best_ids, ids[some[top]]]), np.concatenate([best, scores[top]])
            top = np.lexsort([best_ids, -best])[:k]
            best_ids, best = best_ids[top], best[top]
        yield n, best_ids, best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """Rows (query_id, rank, vec_id, score) for DataFrames of (id long, v array<long>).

    A query never finds the rows that have its own id. Rows with a null id or
    vector take no part, and only vectors of the query's dimension are
    compared. Fewer than k candidates are all returned; none give no rows.
    """
    def known(df: DataFrame) -> DataFrame:
        return df.where("id is not null and v is not null")

    blocks, n_blocks = _blocks(known(vectors), VECTOR_BLOCK, "c")
    asked, n_asked = _blocks(known(queries), QUERY_BLOCK, "q")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, ids = np.frombuffer(row.q_ids, "<i8"), np.frombuffer(row.c_ids, "<i8")
                q = np.frombuffer(row.q_rows, "<i8").reshape(len(own), row.width)
                v = np.frombuffer(row.c_rows, "<i8").reshape(len(ids), row.width)
                for n, found, scores in best_in_block(q, v, ids, own, k, pivots):
                    yield pd.DataFrame({"query_id": own[n], "vec_id": found, "score": scores})

    # Every block of queries meets every block of vectors of its width. The pairs form a grid, and each is a join key
    # of its own, so they spread over all tasks.
    blocks = blocks.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    asked = asked.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    pairs = asked.join(blocks.hint("shuffle_merge"), ["q", "c", "width"])
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners by integer inner product of every 20th vector."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("v"))
    return top_inner_products(vectors, vectors.where("id % 20 = 0"))
