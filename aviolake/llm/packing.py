"""Packing documents into fixed-length training sequences with almost no padding.

1. Documents become token ids plus an end token. Only a document longer than a
   sequence is cut: into full pieces, after a shorter first piece if one is
   needed.
2. How many pieces there are of each length is all the solver sees: at most
   ``capacity`` numbers, whatever the corpus size. It solves the configuration
   linear program (choose how often to use each way of filling a sequence so
   that all pieces are covered) by multiplicative weights: lengths that are
   still short of their share gain weight, and a knapsack dynamic program
   finds the fillings worth most under the current weights. Uses are rounded
   to whole numbers, and best fit places the few pieces left over.
3. The n-th piece of each length takes the n-th place the solution has for that
   length. Numbering needs only counts per task and length, so a length that
   holds a large part of all pieces is still handled in parallel.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from aviolake import session
from aviolake.llm.token_ids import RANK_FILE, codec
from aviolake.llm.words import portions

CAPACITY = 1024
END_TOKEN = 2
#: Tokens that stand for a string of their own in a text, which the byte ranks do not have.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_NONE = 1e-6
_ROUNDS = 200
_WORTHWHILE = 5


def encode(text: str, rank_file: str) -> bytes:
    """Token ids of a whole text as little-endian 32-bit integers. Special tokens are cut out first."""
    for token, number in SPECIAL_TOKENS.items():
        if token in text:
            return np.array([number], "<u4").tobytes().join(encode(part, rank_file) for part in text.split(token))
    return codec(rank_file).encode(text)


def cut_documents(
    batch: pa.RecordBatch, rank_file: str, task: int, seen: Counter, capacity: int = CAPACITY, end_token: int = END_TOKEN
) -> Iterator[pa.RecordBatch]:
    """The pieces of a batch of document ids and texts, handed on after about a megabyte of text each.

    ``seen`` counts the task's pieces by length, from one batch to the next.
    """
    end, at = np.array([end_token], "<u4").tobytes(), 0
    for texts in portions(batch.column(1)):
        rows = []
        for row, text in enumerate(texts, at):
            ids = encode(text.as_py() or "", rank_file) + end
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                rows.append((row, piece, a, b - a, ids[4 * a : 4 * b], seen[b - a]))
                seen[b - a] += 1
        at += len(texts)
        if rows:
            row, piece, start, length, ids, nth = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([task] * len(rows), pa.int32()),
                    pa.array(nth, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids", "task", "nth"],
            )


def token_pieces(
    docs: DataFrame,
    rank_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece: document id, piece, start, length, ids, and its number among its task's pieces of that length.

    A null or empty text is a single end token. Every row of ``docs`` is one
    document, repeated ids included; other columns are not read.
    """
    schema = StructType(
        [
            StructField("doc_id", docs.schema[doc_id].dataType),
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
            StructField("task", IntegerType()),
            StructField("nth", LongType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            yield from cut_documents(batch, rank_file, task, seen, capacity, end_token)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(cut, schema)


def _worth(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack dynamic program: the most weight that fits each room, and the length to take first (0: none)."""
    room = len(weights)
    best, take = np.zeros(room), np.zeros(room, np.int64)
    for c in range(1, room):
        gain = weights[1 : c + 1] + best[:c][::-1]
        k = int(gain.argmax())
        best[c], take[c] = (gain[k], k + 1) if gain[k] > best[c - 1] else (best[c - 1], 0)
    return best, take


def _filling(first: int, take: np.ndarray) -> tuple[int, ...]:
    """The most valuable filling of a sequence that holds a piece of length ``first``."""
    out, room = [first], len(take) - 1 - first
    while room > 0:
        if take[room]:
            out.append(int(take[room]))
            room -= int(take[room])
        else:
            room -= 1
    return tuple(sorted(out, reverse=True))


def _fractional(counts: np.ndarray, step: float) -> Counter:
    """Full sequences' fillings and how often to use them, by multiplicative weights over the lengths.

    Each round prices the lengths still to be covered, uses the fillings worth
    most as far as the pieces go, and raises the weight of the lengths that lag.
    """
    capacity = len(counts) - 1
    left, used, weights = counts.astype(float), Counter(), (np.arange(capacity + 1) / capacity) ** 1.2
    for _ in range(_ROUNDS):
        live = np.flatnonzero(left > _NONE)
        best, take = _worth(np.where(left > _NONE, weights, -np.inf))
        progress = False
        for length in live[::-1].tolist():
            filling = _filling(length, take)
            if left[length] <= _NONE or sum(filling) < capacity:
                continue
            times = min(left[x] / n for x, n in Counter(filling).items())
            if times > _NONE:
                used[filling] += times
                np.subtract.at(left, list(filling), times)
                progress = True
        if not progress:
            break
        share = left / np.maximum(counts, 1)
        weights *= np.exp(step * (share - share[live].mean()))
    return used


def best_fit(counts: np.ndarray) -> Counter:
    """Best-fit decreasing over a histogram of lengths.

    The fullest sequence with room takes pieces of the current length until no
    more fit, and so do all others filled alike: one step places them all,
    however many pieces there are.
    """
    capacity, fillings = len(counts) - 1, Counter()
    partly: dict[int, Counter] = defaultdict(Counter)  # fillings with room left, by their sum
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            total = max((t for t in partly if t + length <= capacity), default=0)
            filling, there = next(iter(partly[total].items())) if total else ((), left)
            each = (capacity - total) // length
            times, each = (min(there, left // each), each) if left >= each else (1, left)
            if total:
                partly[total][filling] -= times
                partly[total] = +partly[total]
                if not partly[total]:
                    del partly[total]
            full = filling + (length,) * each
            if sum(full) == capacity:
                fillings[full] += times
            else:
                partly[sum(full)][full] += times
            left -= times * each
    return sum(partly.values(), fillings)


def solve(counts: np.ndarray, step: float = 0.03) -> Counter:
    """Whole numbers of fillings that place every piece; ``counts[n]`` is the number of pieces of length n.

    A filling used less than five times is dropped, the other uses are rounded up
    while pieces are there, and best fit places what is left: a few pieces for
    each filling, however many pieces there are.
    """
    left, out = counts.astype(np.int64), Counter()
    for filling, times in _fractional(counts, step).items():
        if times < _WORTHWHILE - _NONE:
            continue
        there = min(int(left[x]) // n for x, n in Counter(filling).items())
        out[filling] = min(there, int(np.ceil(times - _NONE)))
        np.subtract.at(left, list(filling), out[filling])
    return +(out + best_fit(left))


def _places(fillings: Counter) -> list[tuple[int, int, int, int, int, int]]:
    """Per filling and length: first and last number of the pieces it takes, first sequence, pieces per sequence, offset."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in sorted(fillings.items(), reverse=True):
        offset = 0
        for length, each in Counter(filling).items():
            rows.append((length, taken[length], taken[length] + each * times - 1, sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` needs length, task and nth as ``token_pieces`` makes them and
    must be stored (a table or checkpoint), since it is read twice. Offsets
    leave no gaps. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    places = spark.createDataFrame(
        _places(solve(counts)),
        "length long, first long, last long, first_sequence long, each long, place long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("nth")
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", number).drop("before", "task", "nth")
    fits = F.col("number").between(F.col("p.first"), F.col("p.last")) & (F.col("x.length") == F.col("p.length"))
    within = F.col("number") - F.col("p.first")
    return numbered.alias("x").join(F.broadcast(places.alias("p")), fits).select(
        *(F.col(f"x.{c}") for c in numbered.columns if c != "number"),
        (F.col("p.first_sequence") + F.floor(within / F.col("p.each"))).cast("long").alias("sequence_id"),
        (F.col("p.place") + within % F.col("p.each") * F.col("x.length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its place in a sequence and a checksum of its ids.

    ``rank_file`` is the tokenizer's vocabulary as ranks; by default the
    byte-level BPE of the folder in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    stored = session.new_run_folder(spark, "token-pieces")
    token_pieces(docs, rank_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(stored)
    return pack(spark.read.parquet(stored))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
