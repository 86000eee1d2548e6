"""Byte-level BPE: whole texts to token ids and back to the exact bytes.

The tokenizer splits a text by a pattern and merges the bytes of each match on
their own. Two kinds of text are more than its pattern engine can take at once:

* A long text is cut where white space follows a visible character. Every match
  ends there and the pattern never looks back, so the ids of the pieces, joined,
  are those of the text.
* A very long run of white space (the engine overflows its stack on it) is one
  match, all but its last character if text follows. It is merged by itself.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake.llm.columns import free_name, whole_text

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
WIDE_SPACE = 10_000
#: Unicode white space, as the split pattern means it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_WIDE = re.compile(rf"(?<![{_SPACE}])[{_SPACE}]{{{WIDE_SPACE},}}")


class Codec:
    """Encodes and decodes with the byte ranks of a file; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._merge = tiktoken.Encoding("merge", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        out = array("I")
        for piece, whole in safe_pieces(text):
            out.extend((self._merge if whole else self._split).encode_ordinary(piece))
        return out.tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self._split.decode_bytes(array("I", ids).tolist())


def _cut(text: str, at: int, end: int, size: int) -> Iterator[tuple[str, bool]]:
    while end - at > size and (cut := _CUT.search(text, at + size, end)):
        yield text[at : cut.start()], False
        at = cut.start()
    yield text[at:end], False


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """The text in pieces that can be encoded one by one, and whether a piece is a single match of the pattern."""
    at = 0
    for wide in _WIDE.finditer(text) if len(text) >= WIDE_SPACE else ():
        yield from _cut(text, at, wide.start(), size)
        at = wide.end() if wide.end() == len(text) else wide.end() - 1
        yield text[wide.start() : at], True
    yield from _cut(text, at, len(text), size)


@lru_cache(maxsize=2)
def codec(rank_file: str) -> Codec:
    """The codec of a rank file, loaded once in each Python worker."""
    return Codec(rank_file)


def with_token_ids(docs: DataFrame, out: str, text: str = "text", rank_file: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text as a binary column ``out``, four bytes an id.

    A null or empty text has no ids. Every row is encoded, repeated ones too,
    and all other columns pass through. ``rank_file`` is by default the
    byte-level BPE of the folder in TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(rank_file)
        return pa.array((own.encode(t.as_py()) for t in texts), pa.binary())

    return docs.withColumn(out, encode(whole_text(text)))


def with_decoded_bytes(rows: DataFrame, out: str, ids: str, rank_file: str | None = None) -> DataFrame:
    """``rows`` with the bytes that the token ids in ``ids`` stand for, as a binary column ``out``.

    The bytes need not be valid text: ids cut at any place decode too. Null ids give null.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        own = codec(rank_file)
        return pa.array((None if x is None else own.decode(x) for x in column.to_pylist()), pa.binary())

    return rows.withColumn(out, decode(F.col(ids)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens, a digest of their ids and one of the bytes they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = free_name(docs, "ids")
    encoded = with_token_ids(docs, ids).drop("text")
    return with_decoded_bytes(encoded, "decoded", ids).select(
        "doc_id",
        (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col(ids), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
