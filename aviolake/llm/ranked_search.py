"""Ranked full-text search: the best documents for every item of a query set, exactly.

A document is an impact vector: one integer for each query term that it holds,
higher for more occurrences and for shorter documents. An item is a vector of
term weights, and a document's score is their inner product.

1. One pass counts each document's terms and its occurrences of query terms.
   The counts are stored; document frequencies and lengths come from them.
2. Impact vectors are sorted by length (their norm) in each task and read in
   buckets, longest first. By the Cauchy-Schwarz inequality no score exceeds the
   product of both norms, so an item is done at the first bucket whose longest
   vector cannot reach its k-th best score.
3. Inside a bucket, an item's heaviest coordinates are summed exactly and the
   rest is bounded by what is left of both norms. Documents are rescored in
   integers in order of these bounds, until no bound can reach the k-th best.

Documents are not moved: only the k best of each task and item are shuffled.
Items are searched in blocks of bounded text, so any number of them can be asked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from aviolake import session
from aviolake.llm.columns import whole_text
from aviolake.llm.words import split_words, text_bytes

TOP = 10
#: Text of the items that are searched at once. Their terms are held by every Python worker, about 30 bytes a character.
BLOCK_CHARS = 5_000_000

#: Bytes of a term, lower-cased: digits, letters and everything outside ASCII. Other bytes are 0.
_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_BATCH_BYTES = 1 << 23
_LEADING = 0.9
_STEPS = (32, 256, 2048)
_COUNTS = "n bigint, terms array<int>, times array<int>"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every term of all texts in a row, and the first of each text plus the end."""
    data, bounds = text_bytes(texts)
    starts, _, hashes = split_words(data, bounds[:-1], _FOLD)
    return hashes, np.searchsorted(starts, bounds)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> pa.StructArray:
    """Per text: its number of terms, and the places in the sorted ``vocabulary`` of those it holds, with their counts."""
    if texts.nbytes > _BATCH_BYTES and len(texts) > 1:
        half = len(texts) // 2
        return pa.concat_arrays([count_terms(texts[:half], vocabulary), count_terms(texts[half:], vocabulary)])
    hashes, first = _terms(texts)
    if not len(vocabulary):
        hashes, vocabulary = hashes[:0], np.zeros(1, np.uint64)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == hashes)
    text = np.searchsorted(first, known, side="right") - 1
    pairs, times = np.unique(text * len(vocabulary) + place[known], return_counts=True)
    offsets = pa.array(np.searchsorted(pairs // len(vocabulary), np.arange(len(texts) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % len(vocabulary), times)]
    return pa.StructArray.from_arrays([pa.array(np.diff(first), pa.int64()), *lists], ["n", "terms", "times"])


class Item:
    """A query vector: its terms, heaviest first, and what the leading ones leave of its norm."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        squares = np.cumsum(self.weights.astype(float) ** 2)
        self.norm = math.sqrt(squares[-1]) if len(squares) else 0.0
        self.leading = int(np.searchsorted(squares, _LEADING * self.norm**2)) + 1
        self.rest = float(np.sqrt((self.weights[self.leading :].astype(float) ** 2).sum()))
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def reach(self, k: int) -> int:
        """The lowest score that can still enter the k best."""
        return int(self.scores[-1]) if len(self.scores) == k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        """Keep the k best of those found so far and these, ties to the smaller id."""
        good = scores >= self.reach(k)
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        top = np.lexsort([ids, -scores])[:k]
        self.ids, self.scores = ids[top], scores[top]


class Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.norms = batch.column("doc_id").to_numpy(), batch.column("norm").to_numpy()
        self.terms, self.impacts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "impacts"))
        self.sizes = batch.column("terms").value_lengths().to_numpy()
        self.first = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.terms, kind="stable")
        self.sorted_terms, self.sorted_impacts = self.terms[order], self.impacts[order].astype(float)
        self.rows = np.repeat(np.arange(len(self.ids)), self.sizes)[order]

    def bounds(self, item: Item) -> np.ndarray:
        """An upper bound of every document's score: exact over the leading terms, Cauchy-Schwarz over the rest."""
        found, left = np.zeros(len(self.ids)), self.norms**2
        leading = item.terms[: item.leading]
        spans = zip(*(np.searchsorted(self.sorted_terms, leading, side=s) for s in ("left", "right")), strict=True)
        for (a, b), weight in zip(spans, item.weights.tolist(), strict=False):
            rows, impacts = self.rows[a:b], self.sorted_impacts[a:b]
            found[rows] += weight * impacts
            left[rows] -= impacts * impacts
        return (found + item.rest * np.sqrt(np.maximum(left, 0) + 1e-9 * self.norms**2)) * (1 + 1e-9)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` has the item's weight of every term."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.first[rows] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[places]] * self.impacts[places], ends - sizes)

    def search(self, item: Item, weights: np.ndarray, k: int) -> None:
        """Bring the item's k best up to date with this bucket."""
        bounds = self.bounds(item)
        steps = [n for n in _STEPS if n < len(bounds)]
        order = np.argpartition(-bounds, steps) if steps else np.arange(len(bounds))
        for rows in np.split(order, steps):  # no bound is higher than any in the step before
            rows = rows[bounds[rows] >= item.reach(k)]
            if not len(rows):
                break
            item.add(self.ids[rows], self.scores(rows, weights), k)


def _best(vectors: DataFrame, items: list[Item], n_terms: int, k: int) -> DataFrame:
    """The k best documents of every item in every task, from impact vectors of (doc_id, terms, impacts, norm)."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Item(i.terms, i.weights) for i in shared.value]
        open_items, weights = own, np.zeros(n_terms, np.int64)
        for batch in batches:
            if not batch.num_rows or not open_items:
                continue
            bucket = Bucket(batch)
            longest = bucket.norms.max() * (1 + 1e-9)
            open_items = [i for i in open_items if i.norm * longest >= i.reach(k)]
            for item in open_items:
                weights[item.terms] = item.weights
                bucket.search(item, weights, k)
                weights[item.terms] = 0
        place = np.repeat(np.arange(len(own)), [len(i.ids) for i in own])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([i.ids for i in own], [i.scores for i in own]))
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return vectors.sortWithinPartitions(F.desc("norm")).mapInArrow(search, "item int, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Rows (item_id, rank, doc_id, score) for a block of (item_id, text) that fits in a worker."""
    spark = docs.sparkSession
    rows = items.collect()  # at most about BLOCK_CHARS of text
    hashes, first = _terms(pa.array([r.text for r in rows], pa.string()))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    stored = session.new_run_folder(spark, "term-counts")

    @F.arrow_udf(_COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        return count_terms(texts, vocabulary)

    docs.select("doc_id", count(F.col("text")).alias("c")).select("doc_id", "c.*").write.parquet(stored)
    counted = spark.read.parquet(stored)
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holding[term] = n
    n_docs, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    asked = []
    for i in range(len(rows)):
        terms, times = np.unique(place[first[i] : first[i + 1]], return_counts=True)
        asked.append(Item(terms, times * weight[terms]))
    length = F.expr(f"25 + (75 * n * {n_docs}L) div {max(total, 1)}L")
    vectors = counted.where(F.size("terms") > 0).select("doc_id", "terms", "times", length.alias("m"))
    impacts = F.expr("transform(times, t -> (1000000000L * t) div (1000L * t + 8 * m))")
    vectors = vectors.select("doc_id", "terms", impacts.alias("impacts"))
    norm = F.expr("sqrt(aggregate(impacts, 0D, (sum, x) -> sum + double(x) * x))")
    found = _best(vectors.select("*", norm.alias("norm")), asked, max(1, len(vocabulary)), k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = StructType([StructField("item", IntegerType()), StructField("item_id", items.schema["item_id"].dataType)])
    named = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], names)
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP,
    doc_id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): each item's k best documents with a score above 0, ties to the smaller id.

    Terms are runs of digits, letters and characters outside ASCII, with A-Z in
    lower case, compared by 64-bit hashes. A null text has none. Document ids
    are whole numbers; rows without one take no part, and repeated rows each
    count as a document. Equal items count once, and an item id with several
    texts asks for all their terms together. An item without known terms, or an
    empty table of documents, gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    items = queries.select(F.col(item).alias("item_id"), whole_text(item_text).alias("text"))
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    slot = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, items.where(slot == b), k) for b in range(blocks)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
