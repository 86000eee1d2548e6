"""From raw documents to packed training sequences, in stages that can each be restarted.

Every stage takes the documents its predecessor kept and writes Parquet. Toxic
documents, near-duplicates and documents with benchmark passages are removed,
personal data is replaced, and what is left is packed. A run that is given the
folder of an earlier one goes on after its last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm import decontamination, packing, personal_data, simhash, toxicity


def _drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model learned from the labels table does not find toxic. Empty texts stay, each row is judged alone."""
    session.shared_root(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def _drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id. All empty texts are one group; repeated rows are copies."""
    return simhash.drop_near_duplicates(docs)


def _drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a passage of the benchmark table. Empty texts stay."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def _redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew. Null texts stay null."""
    session.shared_root(spark)
    redacted = personal_data.redact_documents(docs, personal_data.fit(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents with their places in sequences. An empty text is a single end token."""
    return packing.pack_documents(docs)


#: Each function takes (spark, docs, folder of the input tables). All but the last return the columns of ``docs``.
STAGES = [
    ("toxicity", _drop_toxic),
    ("near_duplicates", _drop_near_duplicates),
    ("decontamination", _drop_contaminated),
    ("personal_data", _redact),
    ("packing", _pack),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All stages over the documents table; returns the packed pieces.

    Stages are kept under ``out``, by default a fresh folder of the shared
    checkpoint folder. Those that an earlier run finished there are read, not
    made again. A stage that was cut off is written anew beside its remains.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = (out or session.new_run_folder(spark, "corpus")).rstrip("/")
    for name, stage in STAGES:
        finished = session.existing_paths(spark, f"{out}/{name}-*/_SUCCESS")
        written = finished[0].removesuffix("/_SUCCESS") if finished else f"{out}/{name}-{uuid.uuid4().hex[:8]}"
        if not finished:
            stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
