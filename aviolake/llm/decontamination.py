"""Benchmark decontamination: find test passages inside training text.

A window is ``window`` consecutive words of a benchmark item (an item with
fewer words is one window). The windows are kept as a hash set on every
executor; each document is tokenised as bytes, all its word windows are hashed
at once and looked up, and every hit is then compared word by word, so a hash
collision never counts. Nothing is shuffled.

The set is broadcast only while the benchmark text is below
``max_broadcast_chars``. A larger benchmark goes through an equi-join of
window texts instead, which gives the same rows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake.llm.columns import digest_of_list, free_name, whole_text
from aviolake.llm.words import ODD, portions, split_words, text_bytes

WINDOW = 10
#: The window set takes about 140 bytes a character in every Python worker.
MAX_BROADCAST_CHARS = 2_000_000

_HITS = "n_words bigint, n_hit bigint, items array<string>"
#: Bytes of a word, lower-cased: digits, letters and everything outside ASCII. Other bytes are 0.
_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_SLOTS = 22


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= ODD
        out += words[k : k + n]
    return out


def _window_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The normalised words between two places, joined by single spaces."""
    return b" ".join(_FOLD[data[a:b]].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True))


class WindowSet:
    """All windows of a benchmark by length and hash, with their words and items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.by_size: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
        for item, text in items:
            data, bounds = text_bytes(pa.array([text], pa.string()))
            starts, ends, hashes = split_words(data, bounds[:-1], _FOLD)
            size = min(window, len(starts))
            for i, h in enumerate(_window_hashes(hashes, size).tolist() if size else ()):
                key = _window_text(data, starts[i : i + size], ends[i : i + size])
                self.by_size[size][h].setdefault(key, set()).add(item)
        self.by_size = {size: dict(found) for size, found in self.by_size.items()}
        self.slots = {}
        for size, found in self.by_size.items():
            self.slots[size] = np.zeros(1 << _SLOTS, bool)
            self.slots[size][np.fromiter(found, np.uint64, len(found)) >> np.uint64(64 - _SLOTS)] = True

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Per text: its words, the words inside any window, and the items with windows in it."""
        n_words, n_hit, items = zip(*map(self._scan, portions(texts)), strict=True)
        return np.concatenate(n_words), np.concatenate(n_hit), list(chain.from_iterable(items))

    def _scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        data, bounds = text_bytes(texts)
        starts, ends, hashes = split_words(data, bounds[:-1], _FOLD)
        first = np.searchsorted(starts, bounds)  # of each text's words
        change = np.zeros(len(starts) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for size, found in self.by_size.items():
            windows = _window_hashes(hashes, size)
            for i in np.flatnonzero(self.slots[size][windows >> np.uint64(64 - _SLOTS)]).tolist():
                same = found.get(int(windows[i]))
                if same is None:
                    continue
                text = int(np.searchsorted(first, i, side="right")) - 1
                if i + size > first[text + 1]:
                    continue
                hit = same.get(_window_text(data, starts[i : i + size], ends[i : i + size]))
                if hit:
                    items[text] |= hit
                    change[i] += 1
                    change[i + size] -= 1
        covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
        return np.diff(first), np.diff(covered[first]), [sorted(items.get(i, ())) for i in range(len(texts))]


def _by_broadcast(docs: DataFrame, text: str, out: str, windows: WindowSet) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array) -> pa.Array:
        n_words, n_hit, items = shared.value.scan(texts)
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "n_hit", "items"],
        )

    return docs.withColumn(out, scan(F.col(text)))


def _by_join(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str, out: str, window: int) -> DataFrame:
    """The same column from an equi-join of window texts, for a benchmark too large to broadcast."""

    def words(column: str):
        folded = F.translate(whole_text(column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return F.filter(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")

    def windows(df: DataFrame, size) -> DataFrame:
        at = F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("at")
        return df.where(F.size("w") >= size).select("*", at).withColumn("run", F.array_join(F.slice("w", F.col("at"), size), " "))

    tests = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(item_text).alias("w"))
    tests = windows(tests.where(F.size("w") > 0).withColumn("size", F.least(F.size("w"), F.lit(window))), F.col("size"))
    tests = tests.select("size", "run", "item").distinct()
    key = free_name(docs, "text_key")
    texts = docs.select(F.sha2(whole_text(text), 256).alias("key"), words(text).alias("w")).dropDuplicates(["key"])
    sizes = [r.size for r in tests.select("size").distinct().collect()]  # at most ``window`` of them
    sized = texts.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    runs = windows(sized, F.col("size")).select("key", "size", "at", "run")
    hits = runs.join(tests, ["size", "run"])
    place = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)).alias("place")
    counted = hits.select("key", place).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    named = hits.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = counted.join(named, "key").select(F.col("key").alias(key), F.struct("n_hit", "items").alias(out))
    joined = docs.withColumn(key, F.sha2(whole_text(text), 256)).join(found, key, "left").drop(key)
    return joined.withColumn(
        out,
        F.struct(
            F.size(words(text)).cast("long").alias("n_words"),
            F.coalesce(F.col(out)["n_hit"], F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.col(out)["items"], F.array().cast("array<string>")).alias("items"),
        ),
    )


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    out: str,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    max_broadcast_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """``docs`` with a struct column ``out`` of n_words, n_hit and items.

    A null text, of a document or an item, has no words and no hits; an item
    without an id is named by the empty string. Repeated documents are each
    reported; repeated items count once per id. All other columns pass
    through. An empty benchmark leaves every document clean.
    """
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    if size > max_broadcast_chars:
        return _by_join(docs, benchmark, text, item, item_text, out, window)
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), whole_text(item_text)).collect()
    return _by_broadcast(docs, text, out, WindowSet([tuple(r) for r in rows], window))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark window, columns unchanged."""
    hits = free_name(docs, "benchmark_hits")
    found = with_benchmark_hits(docs, benchmark, hits, **options)
    return found.where(F.col(hits)["n_hit"] == 0).drop(hits)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "hits")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        digest_of_list(F.col("hits.items")).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )
