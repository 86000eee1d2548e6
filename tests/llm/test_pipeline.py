"""The corpus pipeline keeps the right documents and goes on where it stopped. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def _tables(spark, folder, texts, prose, toxic=()):
    """Input tables with these documents; their ids are their places, from 1000 on."""
    rows = [(1000 + i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    train = [(i, prose(i, 40) + (" vorblat" if i % 3 == 0 else ""), "xx", "s", 1) for i in range(300)] if toxic else []
    spark.createDataFrame(rows + train, DOCUMENT).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)] if toxic else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(5000, 25)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_kept_documents(spark, scratch, prose):
    texts = [
        prose(1001, 80),
        prose(1001, 80),  # a copy
        f"{prose(1002, 20)} {prose(5000, 25)} {prose(1003, 20)}",  # holds a benchmark passage
        f"{prose(1004, 30)} you vorblat {prose(1005, 30)}",  # toxic
        f"write to ann@host.example.com {prose(1006, 30)}",
        None,
        "",  # a copy of the null text
        prose(1007, 3000),
    ]
    _tables(spark, f"{scratch}/in", texts, prose, toxic=True)
    out = f"{scratch}/out"
    packed = corpus_pipeline.run(spark, f"{scratch}/in", out)
    assert {r.doc_id for r in packed.collect() if r.doc_id >= 1000} == {1000, 1004, 1005, 1007}
    ends = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in ends) <= 1024
    redacted = spark.read.parquet(f"{out}/personal_data-*").where("doc_id = 1004").first()
    assert redacted.text.startswith("write to [EMAIL] ") and redacted.n_chars == len(redacted.text)


def test_a_stopped_run_goes_on(spark, scratch, prose, monkeypatch):
    _tables(spark, f"{scratch}/in", [prose(1), None, prose(1), prose(2)], prose)
    done = []

    def counted(name, stage, fails):
        def run(*args):
            done.append(name)
            if fails:
                raise OSError("made up for the test")
            return stage(*args)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, n == "personal_data") for n, s in stages])
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.run(spark, f"{scratch}/in", f"{scratch}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, False) for n, s in stages])
    packed = corpus_pipeline.run(spark, f"{scratch}/in", f"{scratch}/out")
    assert done == ["toxicity", "near_duplicates", "decontamination", "personal_data", "personal_data", "packing"]
    assert sorted(r.doc_id for r in packed.collect()) == [1000, 1001, 1003]


def test_no_documents(spark, scratch, prose):
    _tables(spark, f"{scratch}/in", [], prose)
    assert corpus_pipeline.run(spark, f"{scratch}/in").count() == 0
