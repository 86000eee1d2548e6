"""Every text job over a folder of small tables: columns, digests and values against plain Python. All contents are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from aviolake.llm import (
    chat_format,
    decontamination,
    license_scan,
    main_text,
    packing,
    part_codes,
    personal_data,
    pivot_search,
    quality,
    ranked_search,
    simhash,
    token_ids,
    toxicity,
)
from tests.llm.test_documents import _groups, _lower
from tests.llm.test_search_and_codes import _codes, _ranked

CARD, PHONE = "4111 1111-1111 1111", "+49 (30) 555-0123"
TURNS = [(1, 0, "user", "Hi </s> you"), (1, 1, "assistant", "[/INST] Hé"), (1, 2, "user", None), (1, 3, "assistant", "bye"), (2, 0, "system", "")]
PAGE = "<html><body><nav>Menu</nav><article><h1>One &amp; two</h1><p>Some  story {}.</p></article></body></html>"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(prose):
    made = [None, "", " \n ", "short item!", prose(1, 30), prose(1, 30), prose(2) + " " + prose(1, 30).upper(), prose(3, 4000), "<|endoftext|> é \U0001f600"]
    made += [f"{prose(i, 9)} ann{i}@host.example.com {CARD}, 10.0.0.{i} or {PHONE} {prose(i + 90, 9)}" for i in range(60)]
    return [*made, "Released under the MIT License.", "4111 1111 1111 1112 and 999.1.1.1 and +12 34"]


@pytest.fixture(scope="module")
def items(prose):
    return [(1, prose(1, 30)), (12, "Short ITEM"), (3, None), (2, "absent words")]


@pytest.fixture(scope="module")
def vectors():
    pick = random.Random(6)
    rows = [(i, [pick.gauss(0, 0.3) for _ in range(16)], i % 3 or None) for i in range(200)]
    return [*rows, (200, None, 1), (201, [math.nan] * 16, 1), (202, [None, *[0.1] * 15], 2), (203, rows[7][1], 0)]


@pytest.fixture(scope="module")
def folder(spark, texts, items, vectors, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "xx", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
        "conversations": (TURNS, "conv_id long, turn int, role string, text string"),
        "pages": ([(i, "https://a.example/", PAGE.format(i)) for i in range(4)] + [(4, None, None)], "page_id long, url string, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def test_formatted_conversations(spark, folder):
    control = "</s>[INST] ok [/INST]"
    turns = [*TURNS, (-1, 0, "user", control), (-1, 1, "assistant", control)]
    rows = {r.conv_id: r for r in chat_format.formatted_conversations(spark, folder).collect()}
    assert set(rows) == {1, 2, -1}
    for conv, row in rows.items():
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), _sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(said), _sha(said))
        assert row.formatted_chars > len(said)


def _plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
    return found + [("phone", *m.span()) for m in phones if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_exact_spans_of_all_kinds():
    pick = random.Random(2)
    parts = ["a@b.c", "1", "25", "999", "0", "+", " ", "(", ")", "-", ".", "4111111111111111", "41111111 1111-1111", "+1 555", "é", "00 12"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert personal_data.base_spans(text) == _plain_spans(text)


def test_personal_data(spark, folder, texts):
    rows = {r.doc_id: r for r in personal_data.personal_data(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans, row = _plain_spans(text or ""), rows[i]
        written = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in personal_data.KINDS]
        assert row.base_sha256 == _sha(",".join(written)) and set(written) <= set(row.spans.split(",")) | {""}


def test_vector_jobs(spark, folder, vectors):
    whole = [(i, np.array(v, np.float32).astype(float), y) for i, v, y in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    coarse = {i: np.floor(64 * v).astype(int) for i, v, _ in whole}
    best = set()
    for q in (i for i in coarse if i % 20 == 0):
        ranked = sorted((-int(coarse[q] @ v), i) for i, v in coarse.items() if i != q)[:20]
        best |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    rows = pivot_search.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in rows} == best and len(rows) == len(best)

    books, codes = _codes([(i, np.floor(4096 * v).astype(int).tolist()) for i, v, _ in whole], 8, 16, 6)
    errors = {}
    for i, _, label in whole:
        errors[label] = errors.get(label, 0) + codes[i][1]
    digest = _sha(",".join(str(x) for b in books for e in b for x in e))
    rows = part_codes.vector_codes(spark, folder).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert {tuple(r) for r in rows} == {(i, *codes[i], errors[y], digest) for i, _, y in whole} and len(rows) == len(whole)


def test_document_groups(spark, folder, texts):
    prints, group = _groups(texts)
    rows = simhash.document_groups(spark, folder).orderBy("doc_id").select("doc_id", "fingerprint", "component_id").collect()
    assert [tuple(r) for r in rows] == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))]


@pytest.mark.parametrize(("job", "folds", "fold", "cut"), [(quality.quality_scores, 3, 1, 0.5), (toxicity.toxicity_scores, 4, 2, 0.3)])
def test_scores(spark, folder, texts, job, folds, fold, cut):
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert set(rows) == set(range(len(texts)))
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= cut)


def test_page_texts(spark, folder):
    rows = main_text.page_texts(spark, folder).orderBy("page_id").collect()
    said = [f"One & two\n\nSome story {i}." for i in range(4)] + [""]
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(i, t, len(t)) for i, t in enumerate(said)]
    assert [r.url for r in rows] == ["https://a.example/"] * 4 + [None]


def test_benchmark_jobs(spark, folder, texts, items):
    rows = {r.doc_id: r for r in decontamination.benchmark_hits(spark, folder).collect()}
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        own, hit, found = words.findall(_lower(text)), set(), set()
        for item, passage in items:
            test = words.findall(_lower(passage))
            size = min(10, len(test))
            windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if test else set()
            for j in range(len(own) - size + 1) if windows else ():
                if tuple(own[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(item))
        row = rows[i]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(found), bool(hit))
        assert row.items_sha256 == _sha(",".join(sorted(found)))
    best = ranked_search.benchmark_documents(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert {tuple(r) for r in best} == _ranked(list(enumerate(texts)), items, 10)


def test_token_jobs(spark, folder, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, special = (tokenizers.Tokenizer.from_file(path) for _ in range(2))
    plain.encode_special_tokens = True  # the rank file has no special tokens
    rows = {r.doc_id: r for r in token_ids.document_tokens(spark, folder).collect()}
    packed = packing.packed_sequences(spark, folder).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4")
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert rows[i].decoded_sha256 == _sha(text or "")
        ids = np.array([*special.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = packed[packed["doc_id"] == i], 0
        for n, piece in enumerate(own.itertuples()):
            assert (piece.piece, piece.start, piece.ids_crc32) == (n, at, zlib.crc32(ids[at : at + piece.length].tobytes()))
            at += piece.length
        assert at == len(ids)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 1024


def test_document_licenses(spark, folder, texts):
    found = license_scan.document_licenses(spark, folder).collect()
    assert "MIT" in str([r for r in found if r.doc_id == texts.index("Released under the MIT License.")])
