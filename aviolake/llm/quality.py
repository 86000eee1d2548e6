"""Text quality by logistic regression on hashed word n-grams.

Words, runs of punctuation and pairs of neighbours are hashed into a fixed
number of weights. The weights are learned online with follow-the-regularised-
leader updates, on shards of a bounded labelled sample whose weights are then
averaged. A document's score is one sparse dot product over its whole text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm.labelled import fold, training_sample
from aviolake.llm.words import ODD, split_words, text_bytes

BITS = 18
MAX_TRAINING_ROWS = 12_000
SHARD_ROWS = 3_000
FOLDS, HELD_OUT = 3, 1

_KIND = np.full(256, 2, np.uint8)  # 1: letters and digits, 2: signs, 0: white space
_KIND[:33] = _KIND[127] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_BYTES = np.where(_KIND > 0, np.arange(256), 0).astype(np.uint8)
_SCALE = 10.0


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words and neighbouring pairs of a batch, two for each word, and each text's first place plus the end.

    A word that repeats the one before makes the same pair whatever the word is.
    """
    data, bounds = text_bytes(texts)
    starts, _, words = split_words(data, bounds[:-1], _BYTES, _KIND)
    first = np.searchsorted(starts, bounds)
    before = np.concatenate([[np.uint64(0)], words[:-1]])
    before[first[first < len(words)]] = 0  # nothing comes before a text's first word
    pairs = np.where(before == words, np.uint64(1), before * np.uint64(31) + words) * ODD
    places = np.column_stack([words, pairs]).ravel() >> np.uint64(64 - BITS)
    return places.astype(np.int64), 2 * first


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of good quality of each text: its n-grams' mean weight plus the constant, as a logistic."""
    places, first = ngrams(texts)
    total = np.concatenate([[0.0], np.cumsum(weights[places], dtype=float)])[first]
    value = np.diff(total) * _SCALE / np.maximum(np.diff(first), 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def train(texts: list[str], labels: list[int], epochs: int = 3, alpha: float = 3.0, beta: float = 0.1, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader updates, one document at a time."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    places, first = ngrams(pa.array(texts, pa.string()))
    rows = []
    for a, b in zip(first, first[1:], strict=False):
        at, counts = np.unique(places[a:b], return_counts=True)
        rows.append((np.append(at, 1 << BITS), np.append(counts * _SCALE / max(b - a, 1), 1.0)))
    for _ in range(epochs):
        for (at, x), y in zip(rows, labels, strict=True):
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights from at most ``max_rows`` labelled documents outside the held-out fold; zeros without labels."""
    sample = training_sample(docs, labels, label, FOLDS, HELD_OUT, max_rows)
    shards = max(1, round(sample.count() / SHARD_ROWS))

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[rows["doc_id"].map(lambda i: zlib.crc32(str(i).encode())).argsort(kind="stable")]
        found = train(rows["text"].tolist(), rows["label"].tolist()).astype("<f4")
        return pd.DataFrame({"rows": [len(rows)], "weights": [found.tobytes()]})

    by_shard = sample.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    parts = by_shard.applyInPandas(shard, "rows long, weights binary").collect()  # one model per shard
    if not parts:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.average([np.frombuffer(p.weights, "<f4") for p in parts], axis=0, weights=[p.rows for p in parts]).astype(np.float32)


def with_quality(docs: DataFrame, weights: np.ndarray, out: str, text: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality in column ``out``. Null text counts as empty, which has a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, shared.value))

    return docs.withColumn(out, run(F.col(text)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    session.shared_root(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weights = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality(docs, weights, "score").select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
