"""Operators on documents against plain-Python versions, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from aviolake.llm import decontamination, license_scan, packing, personal_data, quality, simhash, toxicity
from aviolake.llm.license_texts import LICENSE_PASSAGES, SHORT_FORMS

ODD = [None, "", " \n\t ", "one", "ÉTÉ \U0001f600 été"]


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_benchmark_hits_equal_a_word_by_word_search(spark, documents, prose):
    items = [(1, prose(1, 30)), (2, prose(2, 10)), (3, "Short item"), (4, None), (5, "!!"), (2, prose(2, 10))]
    texts = [*ODD, prose(1, 30).upper(), prose(9) + " " + prose(2, 10), prose(1, 9), "a short\nITEM b", prose(1, 30), "short item" * 2, prose(5, 5000)]
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for text in texts:
        own, hit, found = words.findall(_lower(text)), set(), set()
        for item, passage in items:
            test = words.findall(_lower(passage))
            size = min(10, len(test))
            for i in range(len(test) - size + 1 if test else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == test[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item))
        expected.append((len(own), len(hit), sorted(found)))
    docs, benchmark = documents(texts), spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.MAX_BROADCAST_CHARS, 0):  # both ways give the same rows
        rows = decontamination.with_benchmark_hits(docs, benchmark, "hits", max_broadcast_chars=limit).orderBy("doc_id").collect()
        assert [tuple(r.hits) for r in rows] == expected
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n == 0 for _, n, _ in expected)
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def _groups(texts):
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    return prints, group


def test_simhash_groups_equal_all_pairs(documents, prose):
    near = [prose(3, 400).replace(".", f" end{i}.") for i in range(12)]
    texts = [*ODD, *near, prose(3, 400), prose(4), prose(4), prose(5, 2000)]
    prints, group = _groups(texts)
    docs = documents(texts)
    rows = simhash.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r.fingerprint % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == group
    kept = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_trie_join_splits_crowded_fields(spark):
    pick = random.Random(5)
    codes = {pick.getrandbits(16) << 20 for _ in range(300)}  # most fields are shared by all
    rows = [(c, i) for i, c in enumerate(sorted(codes))]
    edges = simhash.fingerprint_links(spark.createDataFrame(rows, "code long, node long"), part_size=40)
    found, truth = list(range(len(rows))), list(range(len(rows)))
    links = [(e.a, e.b) for e in edges.collect()]
    near = [(i, j) for c, i in rows for d, j in rows if i < j and (c ^ d).bit_count() <= 4]
    for label, pairs in ((found, links), (truth, near)):
        for _ in range(len(rows)):
            before = list(label)
            for i, j in pairs:
                label[i] = label[j] = min(label[i], label[j])
            if label == before:
                break
    assert found == truth


def test_packing_places_every_token_once(spark, documents, prose):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD, "a  b \n c\n\n d ", "<|endoftext|> it's 12  3", *(prose(i, 20 * i) for i in range(40)), prose(7, 3000)]
    pieces = packing.token_pieces(documents(texts), os.path.join(folder, packing.RANK_FILE)).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.length == 1024 for p in own[1:]) and own[0].length <= 1024
    packed = packing.pack_documents(documents(texts)).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert len(packed) == len(pieces) and ends.max() <= 1024 and (ends - packed["length"] == packed["offset"]).all()
    assert packing.pack_documents(documents(texts).limit(0)).count() == 0


def test_large_batches_are_cut_into_pieces_in_little_memory(prose):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    texts = pa.array([prose(i, 300) for i in range(4_000)])
    packing.encode("", rank_file)  # loads the vocabulary
    seen, pieces = Counter(), 0
    tracemalloc.start()
    for made in packing.cut_documents(pa.record_batch([pa.array(range(len(texts))), texts], ["doc_id", "text"]), rank_file, 0, seen):
        pieces += made.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts.nbytes / 2
    assert pieces == sum(seen.values()) >= len(texts)


def test_solver_stays_near_the_bound():
    pick = np.random.default_rng(1)
    counts = np.bincount(pick.integers(1, 1025, 20_000), minlength=1025)
    fillings = packing.solve(counts)
    placed = np.zeros_like(counts)
    for filling, times in fillings.items():
        assert sum(filling) <= 1024
        np.add.at(placed, list(filling), times)
    assert (placed == counts).all()
    assert sum(fillings.values()) <= sum(packing.best_fit(counts).values())


def test_a_billion_pieces_are_placed_at_once():
    for lengths in ([100], range(350, 500), [1], [1024], [1000, 24]):
        counts = np.zeros(1025, np.int64)
        counts[list(lengths)] = 10**9 // len(lengths) + 7
        placed = np.zeros_like(counts)
        fillings = packing.solve(counts)
        for filling, times in fillings.items():
            assert sum(filling) <= 1024
            np.add.at(placed, list(filling), times)
        assert (placed == counts).all()
        fit = 1024 // max(lengths)
        assert sum(fillings.values()) <= -(-int(counts.sum()) // fit) + 1


def test_base_spans_equal_the_plain_patterns(documents, prose):
    pick = random.Random(2)
    parts = ["a", "@", ".", "b-c", "1", "25", "999", "0", "+", " ", "(", "-", "4111111111111111", "x.y", "+1 555", "é"]
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        assert [s for s in personal_data.base_spans(text) if s[0] in ("email", "ip")] == emails + ips


def test_redaction_finds_respelled_data_and_leaves_prose(documents, prose):
    held = [f"{prose(i, 8)} write to ann{i}@host{i}.example.com or +1 (5{i % 90 + 10}) 555-0{i % 90 + 100} {prose(i + 500, 8)}" for i in range(200)]
    docs = documents([*ODD, *held])
    trees = personal_data.fit(docs)
    found = {r.doc_id: r.text for r in personal_data.redact_documents(docs, trees).collect()}
    assert [found[i] for i in range(len(ODD))] == ODD
    assert all("[EMAIL]" in found[i] and "[PHONE]" in found[i] and "example" not in found[i] for i in range(len(ODD), len(found)))
    assert personal_data.find_spans(prose(4, 300), trees) == ([], [])
    assert personal_data.fit(documents(ODD)).trees == []


def test_other_spellings_are_told_from_ordinary_numbers(documents, prose):
    """Numbers, names and hosts are made up; none of the spellings below matches an exact pattern."""
    pick = random.Random(3)
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "340000000000009"]
    texts = [
        f"{prose(i, 8)} mail ann{i}@host{i}.example.com, server 10.{i % 200}.{pick.randrange(256)}.{pick.randrange(9)}, "
        f"card {pick.choice(cards)} or call +{pick.randrange(1, 99)} {pick.randrange(100, 999)} {pick.randrange(1000000, 9999999)} {prose(i + 500, 8)}"
        for i in range(600)
    ]
    trees = personal_data.fit(documents(texts))
    found = {
        "the server at 10[.]0[.]0[.]12 is down": "ip",
        "please call (030) 123 4567 89 today": "phone",
        "card 4111.1111.1111.1111 was charged": "card",
        "write to ann.smith (at) example (dot) com": "email",
    }
    for text, kind in found.items():
        base, extra = personal_data.find_spans(text, trees)
        assert (base, [k for k, _, _ in extra]) == ([], [kind]), text
    for text in ("from 1998 - 2004 and on", "see pages 112, 113, 114, 115", "on 2024-05-17 12:30 we met", "they won 3-2, 4-1, 5-0", "it cost 12,345,678"):
        assert personal_data.find_spans(text, trees) == ([], []), text


def test_spellings_are_learned_from_every_document(documents, prose, monkeypatch):
    """Addresses are made up. Training stops once its rows are counted."""
    texts = [f"{prose(i, 4)} ann{i}@host{i}.example.com" for i in range(3_500)] + ["dns 8.8.8.8, up", "ann@-x.example"]
    learned = []

    def count(_, rows):
        learned.append(rows.agg({"n": "sum"}).first()[0])
        raise InterruptedError

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", count)
    with pytest.raises(InterruptedError):
        personal_data.fit(documents(texts + texts[:100]))
    kept = documents(texts).where("pmod(xxhash64(text), 4) > 0").collect()
    assert learned == [sum(len(list(personal_data.examples(r.text))) for r in kept)]


def test_large_batches_are_scanned_in_little_memory(prose):
    texts = pa.array([prose(i, 300) for i in range(200)] * 50)
    windows = decontamination.WindowSet([("item", prose(7, 40))])
    tracemalloc.start()
    n_words, n_hit, items = windows.scan(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * texts.nbytes
    assert (n_words == 300).all() and len(n_hit) == len(items) == len(texts)


def _notices(text, templates):
    """Licence notices of one text by trying every run of words that starts and ends with a template's bigram."""
    pairs = lambda passage: list(pairwise(re.findall(r"[^\W_]+", passage.lower())))
    found, runs = pairs(text), []
    for name, wanted in ((name, pairs(template)) for name, template in templates):
        version = next((p for p in wanted if re.search(r"\d", p[1]) and not re.search(r"\d", p[0])), None)
        known = set(wanted)
        at = [i for i, pair in enumerate(found) if pair in known]
        for k, first in enumerate(at):
            best, shared = None, set()
            for last in at[k:]:
                if last - first >= 2 * len(wanted):
                    break
                shared.add(found[last])
                dice = 2 * len(shared) / (last - first + 1 + len(wanted))
                if dice >= 0.8 and (version is None or version in shared):
                    best = max(best or (0,), (len(shared) * dice, dice, first, last))
            if best:
                runs.append((-best[0], name, *best[2:], best[1]))
    kept = []
    for run in sorted(runs):
        if all(run[3] < k[2] or k[3] < run[2] for k in kept):
            kept.append(run)
    return {(name, max(k[4] for k in kept if k[1] == name)) for name in {k[1] for k in kept}}


def test_license_notices_equal_a_search_of_all_runs(spark, documents, prose):
    texts = [*ODD, *(p for _, p in LICENSE_PASSAGES), prose(1) + "\nLicensed under CC BY-NC 4.0.\n" + prose(2), LICENSE_PASSAGES[5][1].replace(" the ", "\nthe "), "License " * 500]
    texts += [" ".join(p for _, p in LICENSE_PASSAGES[k : k + 6]) for k in range(0, len(LICENSE_PASSAGES), 6)]
    texts += [" ".join(w for i, w in enumerate(p.split()) if i % 9 != 5) for _, p in LICENSE_PASSAGES]
    docs, templates = documents(texts), spark.createDataFrame(LICENSE_PASSAGES, "license string, template string")
    expected = {(d, name, round(dice, 9)) for d, text in enumerate(texts) for name, dice in _notices(text or "", LICENSE_PASSAGES)}
    rows = license_scan.license_notices(docs, templates).collect()
    assert {(r.doc_id, r.license, round(r.dice, 9)) for r in rows} == expected and len(rows) == len(expected)
    assert len(expected) > len(LICENSE_PASSAGES)
    assert {(d, name) for d, name, _ in expected} >= {(len(ODD) + i, name) for i, (name, _) in enumerate(LICENSE_PASSAGES)}


def test_license_notices_inside_other_text(spark, documents, prose):
    permission = next(p for name, p in LICENSE_PASSAGES if name == "MIT" and p.startswith("Permission"))
    comment = "/*\n * Copyright (c) Some Body\n *\n * " + permission.replace(", ", ",\n * ") + "\n *\n * The above notice shall be kept.\n */\nint x;"
    texts = ["Tools and data. Licensed under the MIT License. See our site for more.", comment, f"{prose(3)} It is licensed under the ISC License and {prose(4)}"]
    others = [f"{prose(5)} {form.format('the Homemade License')} See the LICENSE file for details." for form in SHORT_FORMS]
    others += [f"This project is licensed under {name} - see the LICENSE file for details" for name in ("the Homemade License", "Homemade")]
    templates = spark.createDataFrame(LICENSE_PASSAGES, "license string, template string")
    found = {(r.doc_id, r.license) for r in license_scan.license_notices(documents(texts + others), templates).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (2, "ISC")}


def test_every_short_license_line_is_found(spark, documents, prose):
    lines = {
        "Released under the MIT License.": "MIT",
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the Apache License 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This project is licensed under the GPLv2.": "GPL-2.0",
        "Distributed under the BSD 3-Clause License.": "BSD",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    docs = documents([f"{prose(i)}\n{line}\n{prose(i + 50)}" for i, line in enumerate(lines)])
    templates = spark.createDataFrame(LICENSE_PASSAGES, "license string, template string")
    found = {(r.doc_id, r.license) for r in license_scan.license_notices(docs, templates).collect()}
    assert found == set(enumerate(lines.values()))


def test_insults_in_other_scripts(spark, documents):
    """Made-up words in Cyrillic letters; clean words have the same lengths as the insults."""
    pick, letters = random.Random(4), "абвгдежзиклмнопрстуфхцчшщыэюя"
    clean = ["".join(pick.choice(letters) for _ in range(pick.randint(3, 9))) for _ in range(300)]
    texts = [" ".join([*pick.choices(clean, k=30), "ворблатук" if i % 3 == 0 else "ласинтомя"]) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(documents(texts), labels)
    rows = toxicity.with_toxicity(documents(texts[400:]), model, "s").orderBy("doc_id").collect()
    assert np.mean([(r.s >= toxicity.THRESHOLD) == ((400 + i) % 3 == 0) for i, r in enumerate(rows)]) > 0.97


def test_classifiers_on_held_out_documents(spark, documents, prose):
    """Made-up insults and junk that a model must recognise in documents it has not seen."""
    insults = ["vorblat", "krimsel", "dunkwit"]
    toxic = [i % 3 == 0 for i in range(600)]
    junk = [i % 4 == 0 for i in range(600)]
    texts = []
    for i in range(600):
        words = prose(i, 40).split()
        if toxic[i]:
            words.insert(i % 30, insults[i % 9 // 3] + ("", "ing", "s")[i % 7 % 3])
        texts.append(" ".join(w + "!!" if junk[i] else w for w in words))
    docs = documents(texts).union(documents(ODD, 600))
    labels = spark.createDataFrame([(i, int(not junk[i]), int(toxic[i])) for i in range(400)], "doc_id long, quality int, toxic int")
    model = toxicity.fit(docs, labels)
    rows = {r.doc_id: r.s for r in toxicity.with_toxicity(docs, model, "s").collect()}
    assert np.mean([(rows[i] >= toxicity.THRESHOLD) == toxic[i] for i in range(400, 600)]) > 0.97
    spelled = toxicity.with_toxicity(documents(["so v o r b l a t here", "a vor-blat", "a vorbxlat", prose(900)]), model, "s")
    assert [r.s >= toxicity.THRESHOLD for r in spelled.orderBy("doc_id").collect()] == [True, True, True, False]
    rated = {r.doc_id: r.s for r in quality.with_quality(docs, quality.fit(docs, labels), "s").collect()}
    assert np.mean([(rated[i] < 0.5) == junk[i] for i in range(400, 600)]) > 0.97
    assert all(0 <= rows[i] <= 1 and 0 <= rated[i] <= 1 for i in range(600, 600 + len(ODD)))
    nothing = labels.limit(0)
    unjudged = toxicity.drop_toxic(docs, toxicity.fit(docs, nothing))
    assert unjudged.columns == docs.columns and unjudged.count() == docs.count()
    assert quality.with_quality(docs, quality.fit(docs, nothing), "s").where("s = 0.5").count() == docs.count()
