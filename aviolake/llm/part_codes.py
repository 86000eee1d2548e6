"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook of its
own, refined in rounds: parts go to their nearest entry, entries move to the
mean of their parts.

All distinct parts of a position, in lexicographic order, are the leaves of a
trie over their components. A node holds the distances of its prefix to every
entry, summed so far, and its children add one component to them, so parts that
begin alike share that work. The trie is walked depth first, a run of
consecutive leaves at a time; each leaf takes the nearest entry and adds its
components to that entry's sums, weighted by how many vectors hold the part.

Only distinct parts and their counts are stored and read again in each round.
What reaches the driver is one sum per codebook component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm.columns import free_name
from aviolake.llm.pivot_search import quantised

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096.0
_RUN = 4096

#: One array (entries x components) for each part position.
Codebooks = list[np.ndarray]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (the lower in a tie) and squared distance to it, for each row of the sorted ``parts``."""
    nearest, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), _RUN):
        run = parts[at : at + _RUN]
        first = np.zeros(len(run), bool)  # of the leaves below each node of the current depth
        first[0] = True
        node, sums = np.zeros(len(run), np.int64), np.zeros((1, len(entries)), np.int64)
        for depth in range(run.shape[1]):
            first[1:] |= run[1:, depth] != run[:-1, depth]
            heads = np.flatnonzero(first)
            sums = sums[node[heads]] + (run[heads, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(first) - 1
        choice = sums.argmin(1)
        nearest[at : at + _RUN] = choice[node]
        distance[at : at + _RUN] = sums[np.arange(len(sums)), choice][node]
    return nearest, distance


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), width)


def _sums(distinct: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Sum of every component over the parts nearest to each entry, and how many parts there are."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            position = batch.column(0).to_numpy()
            for p in np.unique(position):
                own = batch.filter(pa.array(position == p))
                parts, times = _matrix(own.column(1), codebooks[p].shape[1]), own.column(2).to_numpy()
                nearest, _ = nearest_entries(parts, codebooks[p])
                np.add.at(sums[p], nearest, np.column_stack([parts, np.ones_like(times)]) * times[:, None])
        rows = [(p, e, sums[p][e].tolist()) for p in range(len(sums)) for e in np.flatnonzero(sums[p][:, -1])]
        names = ["position", "entry", "sums"]
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64())]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    per_task = distinct.mapInArrow(add, "position int, entry int, sums array<bigint>")
    return per_task.select("position", "entry", F.posexplode("sums").alias("at", "total")).groupBy("position", "entry", "at").agg(
        F.sum("total").alias("total")
    )


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for a DataFrame of (id, v array<long>), starting from the vectors with the smallest ids.

    Rows with a null id or vector take no part, nor do vectors of another
    dimension than that of the smallest id. If the dimension is no multiple of
    ``parts``, the last parts are shorter. With fewer vectors than entries,
    there are as many entries as vectors; with none, codebooks are empty.
    Means are rounded down, and entries that no part is nearest to stay.
    """
    known = vectors.where("id is not null and v is not null").select("id", "v")
    dimension = (known.orderBy("id").select(F.size("v")).first() or [0])[0]
    known = known.where(F.size("v") == dimension)
    smallest = [r.v for r in known.orderBy("id").limit(entries).collect()]
    start = np.array(smallest, np.int64).reshape(len(smallest), dimension)
    width = -(-dimension // parts)
    codebooks = [start[:, p * width : (p + 1) * width] for p in range(parts)]
    if not len(start):
        return codebooks
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("v", p * width + 1, F.lit(width)))
    distinct = known.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("times"))
    stored = session.new_run_folder(vectors.sparkSession, "vector-parts")
    distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part").write.parquet(stored)
    distinct = vectors.sparkSession.read.parquet(stored)
    for _ in range(rounds):
        sums = [np.zeros((len(c), c.shape[1] + 1), object) for c in codebooks]
        for position, entry, at, total in _sums(distinct, codebooks).collect():  # one row per codebook component
            sums[position][entry, at] = total
        codebooks = [
            np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), c).astype(np.int64)
            for s, c in zip(sums, codebooks, strict=True)
        ]
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks, out: str, vector: str = "v") -> DataFrame:
    """``vectors`` with a struct column ``out``: the code, two hex digits a part, and the summed squared distance.

    The struct is null where the vector is null or of another dimension than
    the codebooks. All rows and other columns pass through.
    """
    dimension = sum(c.shape[1] for c in codebooks)
    usable = len(codebooks[0]) > 0

    @F.arrow_udf("code string, error bigint")
    def encode(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        kept = np.flatnonzero(lengths == dimension) if usable else np.zeros(0, np.int64)
        whole, at = _matrix(column.take(pa.array(kept)), dimension), 0
        codes, error = np.zeros((len(kept), len(codebooks)), np.uint8), np.zeros(len(kept), np.int64)
        for p, entries in enumerate(codebooks):
            parts = whole[:, at : at + entries.shape[1]]
            order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
            codes[order, p], far = nearest_entries(parts[order], entries)
            error[order] += far
            at += entries.shape[1]
        made = pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error, pa.int64())], ["code", "error"]
        )
        place = np.full(len(column), -1)
        place[kept] = np.arange(len(kept))
        return made.take(pa.array(place, mask=place < 0))

    return vectors.withColumn(out, encode(F.col(vector)))


def codebook_digest(codebooks: Codebooks) -> str:
    """Lower-case hex SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, its error, its label's summed error, and a digest of the codebooks."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").alias("id"), "label", quantised(F.col("embedding"), SCALE).alias("v")).where("v is not null")
    codebooks = fit(vectors)
    stored = session.new_run_folder(spark, "vector-codes")
    coded = with_codes(vectors, codebooks, "made").where("made is not null")
    coded.select("id", "label", "made.code", "made.error").write.parquet(stored)
    coded = spark.read.parquet(stored)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
