"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

Each text becomes a 64-bit fingerprint of its word shingles. Two fingerprints
link when at most ``max_distance`` bits differ. Cutting the 64 bits into
``max_distance`` + 1 fields, linked fingerprints agree on at least one whole
field, so the search runs once per field among the fingerprints that share it.
There they form a binary trie, and the join walks pairs of its nodes from the
top, adding up the bits in which the two prefixes differ and leaving a pair as
soon as the budget is exceeded.

Documents with one fingerprint count as one node from the start, and each task
returns a spanning star of the links it found instead of all pairs. A field
value shared by very many fingerprints is dealt out as pairs of smaller parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm.busy_keys import join_facts, rows_per_part
from aviolake.llm.columns import free_name
from aviolake.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
PART_SIZE = 100_000

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_FOLD = bytes.maketrans(_UPPER, _LOWER)
_SPACES = re.compile(rb"[\x20\x09-\x0D]+")
_PIECE = 1 << 16
_PAIRS = 1 << 20
_LEAF = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, hashed with XXH64; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = _SPACES.sub(b" ", text.encode("utf-8", "surrogatepass").translate(_FOLD)).strip(b" ")
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(words))
    n = max(1, len(starts) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _PIECE):  # bounded memory for very long texts
        spans = zip(starts[at : min(at + _PIECE, n)].tolist(), ends[at : at + _PIECE].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(words[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long. Null text counts as empty."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        prints = (fingerprint(x.as_py() or "", shingle_words) for x in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return run(text)


def _ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the ranges [lo, hi), with the number of its range."""
    n = hi - lo
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n), which


def trie_links(codes: np.ndarray, left: np.ndarray, right: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked places (i, j) in blocks, from node pairs of a binary trie.

    ``codes`` is sorted within each root node; ``left`` and ``right`` hold the
    root nodes to join as columns (first, end). A node is a range of codes with
    a common prefix; a root joined with itself gives each link once.
    """
    todo = [(np.column_stack([left, right, np.zeros(len(left), np.int64)]), 0)]
    ones: dict[int, np.ndarray] = {}
    while todo:
        pairs, depth = todo.pop()
        if len(pairs) > _PAIRS:
            todo += [(x, depth) for x in np.array_split(pairs, len(pairs) // _PAIRS + 1)]
            continue
        size = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (size <= _LEAF) | (depth == 64)
        for block in np.array_split(pairs[small], max(1, int(size[small].sum()) // _PAIRS)):
            i, which = _ranges(block[:, 0], block[:, 1])
            j, of = _ranges(block[which, 2], block[which, 3])
            i, same = i[of], (block[:, 0] == block[:, 2])[which[of]]
            near = (np.bitwise_count(codes[i] ^ codes[j]) <= budget) & ~(same & (i >= j))
            yield i[near], j[near]
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        count = ones[depth]
        a, b, c, d, spent = pairs.T
        a1, c1 = b - (count[b] - count[a]), d - (count[d] - count[c])  # where the 1-branches begin
        twin = a == c
        children = np.concatenate(
            [
                np.column_stack([a, a1, c, c1, spent]),
                np.column_stack([a1, b, c1, d, spent]),
                np.column_stack([a, a1, c1, d, spent + 1]),
                np.column_stack([a1, b, c, c1, spent + 1])[~twin],
            ]
        )
        alive = (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2]) & (children[:, 4] <= budget)
        todo.append((children[alive], depth + 1))


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest reachable place of every place after adding the links (i, j)."""
    while True:
        a, b = label[i], label[j]
        open_links = a != b
        if not open_links.any():
            return label
        i, j, a, b = i[open_links], j[open_links], a[open_links], b[open_links]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _stars(budget: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        group, side, code, node = (table.column(c).to_numpy() for c in ("cell", "side", "code", "node"))
        code = code.view(np.uint64)
        order = np.lexsort([code, side, group])
        group, side, code, node = group[order], side[order], code[order], node[order]
        edge = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (side[1:] != side[:-1]), [True]]))
        first, end = edge[:-1], edge[1:]
        paired = np.flatnonzero((side[first] == 1) & np.concatenate([[False], group[first[1:]] == group[first[:-1]]]))
        alone = np.flatnonzero(side[first] == 0)
        a = np.concatenate([alone, paired - 1])
        b = np.concatenate([alone, paired])
        keep = np.concatenate([~np.isin(alone, paired - 1), np.ones(len(paired), bool)])
        a, b = a[keep], b[keep]
        label = np.arange(len(code))
        for i, j in trie_links(code, np.column_stack([first[a], end[a]]), np.column_stack([first[b], end[b]]), budget):
            label = _merge(label, i, j)
        linked = np.flatnonzero(label != np.arange(len(code)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, part_size: int = PART_SIZE) -> DataFrame:
    """Edges (a, b) that connect exactly what the links connect; ``prints`` holds distinct (code, node) longs."""
    fields = max_distance + 1
    width = -(-64 // fields)
    keyed = prints.select(
        "code",
        "node",
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(k).alias("field"),
                        F.shiftrightunsigned(F.shiftleft("code", width * k), 64 - min(width, 64 - width * k)).alias("value"),
                    )
                    for k in range(fields)
                )
            )
        ).alias("key"),
    ).select("code", "node", "key.*")
    # A value's fingerprints are dealt into parts of bounded size, and each pair of parts is one cell.
    # There are at most fields * 2^width values, so these counts are small.
    crowded = keyed.groupBy("field", "value").count().where(F.col("count") > part_size)
    crowded = crowded.select("field", "value", F.ceil(F.col("count") / part_size).cast("int").alias("parts"))
    dealt = keyed.join(crowded, ["field", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = dealt.withColumn("own", own).withColumn("other", other).select(
        F.xxhash64("field", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        "code",
        "node",
    )
    return cells.repartition("cell").mapInArrow(_stars(max_distance), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest id it is linked to.

    ``doc_id`` must be an integer column. Null and empty texts have
    fingerprint 0 and link like any other. A row without an id gets the group
    of its fingerprint. Repeated rows are each returned.
    """
    session.shared_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).cast("long").alias("doc_id"), simhash(F.col(text), shingle_words).alias("fingerprint"))
    prints = prints.checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("size")).where("node is not null")
    links = fingerprint_links(nodes.select(F.col("fingerprint").alias("code"), "node"), max_distance)
    groups = nodes.join(connected_components(links), "node", "left")
    named = groups.select("fingerprint", F.coalesce("component", "node").alias("component_id"), "size")
    return join_facts(prints, named, "fingerprint", F.col("doc_id"), rows_per_part(prints.count())).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group: the one with the smallest id. Rows without an id are kept.

    Rows that repeat an id count as copies, so one of them stays. Only ids are
    compared with ids: the texts move only where a join needs them to.
    """
    gone, twice = free_name(docs, "dropped_id"), free_name(docs, "repeated_id")
    groups = near_duplicate_groups(docs, doc_id, text, **options).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")).checkpoint()
    dropped = ids.where("doc_id <> component_id or n > 1").select(F.col("doc_id").alias(gone))
    repeated = ids.where("doc_id = component_id and n > 1").select(F.col("doc_id").alias(twice))
    single = docs.join(dropped, F.col(doc_id) == F.col(gone), "left_anti")
    return single.union(docs.join(repeated, F.col(doc_id) == F.col(twice), "left_semi").dropDuplicates([doc_id]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    hex_digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_digits.alias("fingerprint"), "component_id")
