"""Ranked search, vector codes and token ids against plain-Python versions. All contents are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aviolake.llm import part_codes, ranked_search, token_ids
from aviolake.llm.pivot_search import quantised


def _ranked(texts, items, k):
    def terms(text):
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    docs = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n, total = len(docs), sum(d.total() for d in docs.values())
    out = set()
    for item, text in items:
        scores = []
        for i, doc in docs.items():
            m = 100 - 75 + (75 * doc.total() * n) // total
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for d in docs.values()) + 1)))
                score += w * ((1_000_000_000 * doc[t]) // (1000 * doc[t] + 8 * m))
            scores.append((-score, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return out


def test_ranked_search_equals_scoring_all_documents(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(ranked_search, "_STEPS", (3, 20))
    texts = [None, "", " !? ", "one", "ÉTÉ été 12", *(prose(i % 150, 5 + i % 90) for i in range(300)), prose(7, 20_000)]
    items = [(1, prose(1, 30)), (2, prose(2, 8).upper() + " one"), (3, None), (4, "été 12 one one"), (5, "unknown"), (6, prose(9, 4) * 2)]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    docs = documents(texts).repartition(5)
    expected = _ranked(list(enumerate(texts)), items, 10)
    for chars in (ranked_search.BLOCK_CHARS, 150):  # in one block and in several
        rows = ranked_search.best_documents(docs, benchmark, block_chars=chars).collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert ranked_search.best_documents(docs.limit(0), benchmark).count() == 0
    assert ranked_search.best_documents(docs, benchmark.limit(0)).count() == 0


def _codes(vectors, parts, entries, rounds):
    width = -(-len(vectors[0][1]) // parts)
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in vectors}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = [[] for _ in books[p]]
            for own in cut.values():
                groups[nearest(p, own[p])[1]].append(own[p])
            books[p] = [tuple(sum(x) // len(g) for x in zip(*g, strict=True)) if g else e for g, e in zip(groups, books[p], strict=True)]
    found = {i: [nearest(p, own[p]) for p in range(parts)] for i, own in cut.items()}
    return books, {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("dimension", [16, 11, 3])
def test_codes_equal_a_plain_refinement(spark, monkeypatch, dimension):
    monkeypatch.setattr(part_codes, "_RUN", 50)
    pick = random.Random(dimension)
    rows = [(i, [pick.choice((pick.gauss(0, 0.01), 0.25)) for _ in range(dimension)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 500)]
    odd = [(500, None), (501, [1.0, None] * 8), (502, [math.nan] * dimension), (503, [math.inf] * dimension), (504, []), (505, [1.0] * 40)]
    table = spark.createDataFrame([*odd, *rows], "id long, e array<float>").repartition(4)
    vectors = table.select("id", quantised(F.col("e"), 4096.0).alias("v"))
    whole = [(r.id, r.v) for r in vectors.where("id < 500").collect()]
    books, expected = _codes(whole, 8, 16, 3)
    got = part_codes.fit(vectors, rounds=3)
    assert [c.tolist() for c in got] == [[list(e) for e in b] for b in books]
    flat = ",".join(str(x) for b in books for e in b for x in e)
    assert part_codes.codebook_digest(got) == hashlib.sha256(flat.encode()).hexdigest()
    coded = part_codes.with_codes(vectors, got, "made").collect()
    assert {r.id: tuple(r.made) for r in coded if r.made} == expected and len(coded) == 506


def test_codes_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [5, 2])], "id long, v array<long>")
    made = part_codes.with_codes(vectors, part_codes.fit(vectors), "made").orderBy("id").collect()
    assert [tuple(r.made) for r in made] == [("00" * 8, 0), ("01" + "00" * 7, 0)]
    nothing = part_codes.fit(vectors.limit(0))
    assert [r.made for r in part_codes.with_codes(vectors, nothing, "made").collect()] == [None, None]


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(documents, prose):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # the rank file has no special tokens
    wide = [a + s * 12_000 + b for s in (" ", "\n", " \t", "　") for a, b in (("", ""), ("x", ""), ("", "y"), ("it's", " 1"))]
    texts = [None, "", " \n\t ", "é \x1c\x1d  ü  a", "<|endoftext|> 12", "x" * 100_000, *wide, *(prose(i, 99).replace("s", " \n") for i in range(20)), prose(1, 50_000)]
    rows = token_ids.with_decoded_bytes(token_ids.with_token_ids(documents(texts), "ids"), "bytes", "ids").orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert bytes(row.bytes).decode() == (text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_white_space_beyond_the_pattern_engine():
    codec = token_ids.codec(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.RANK_FILE))
    text = "a" + " " * 3_000_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_any_cut_keeps_the_ids():
    codec, pick = token_ids.codec(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.RANK_FILE)), random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choice(("a", "'s", " ", "\n", "1", "!", "é", "　", "\x1d", "\t")) for _ in range(30))
        pieces = [p for p, _ in token_ids.safe_pieces(text, pick.randint(1, 9))]
        assert "".join(pieces) == text
        assert b"".join(codec.encode(p) for p in pieces) == codec.encode(text)
