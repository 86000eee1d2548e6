"""Licence notices inside documents, by Dice similarity of word bigrams.

A notice is a run of neighbouring words whose bigrams resemble those of a known
licence passage, wherever it stands: on a line of its own, inside a sentence,
or wrapped over the lines of a source comment. Two sets of bigrams can only
reach a Dice coefficient of ``threshold`` if they share enough of them, so
every similar run holds one of a template's few longest bigrams; documents
without any of these are passed over. Everything runs inside Spark's own
functions, without a shuffle of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake.llm.columns import whole_text
from aviolake.llm.license_texts import LICENSE_PASSAGES

THRESHOLD = 0.8
MAX_TEMPLATES = 2_000
_BREAK = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """The normalised words of a text: lower case, letters and digits only."""
    return F.filter(F.split(F.lower(text), _BREAK), lambda w: w != "")


def bigrams(split: Column) -> Column:
    """The pairs of neighbours in an array of words, each as a hash; the array itself is evaluated once."""

    def pairs(w: Column) -> Column:
        count = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, 1, count), F.slice(w, 2, count), lambda a, b: F.xxhash64(a, b))

    return F.transform(F.array(split), pairs)[0]


def _prepared(templates: DataFrame, threshold: float) -> DataFrame:
    """Templates with their bigrams, the fewest that a similar run shares, and the rare ones of which it holds at least one.

    Versions tell licences apart, so a run must also hold the template's first
    number with the word before it (``version``, null without a number).
    """
    split = templates.select("license", words(F.col("template")).alias("w")).where("size(w) > 1").distinct()
    pairs = F.zip_with(F.slice("w", 1, F.size("w") - 1), F.slice("w", 2, F.size("w") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    listed = split.select("license", bigrams(F.col("w")).alias("wanted"), pairs.alias("pairs"))
    least = F.ceil(F.size("wanted") * threshold / (2 - threshold) - 1e-9).cast("int")
    numbered = F.filter("pairs", lambda p: p.b.rlike(r"\p{N}") & ~p.a.rlike(r"\p{N}"))
    sized = F.transform(F.array_distinct("pairs"), lambda p: F.struct((F.length(p.a) + F.length(p.b)).alias("n"), p.a.alias("a"), p.b.alias("b")))
    by_length = F.reverse(F.array_sort(sized))
    rare = F.slice(by_length, 1, F.greatest(F.size(by_length) - least + 1, F.lit(0)))
    return listed.select(
        "license",
        "wanted",
        least.alias("least"),
        F.transform(rare, lambda p: F.xxhash64(p.a, p.b)).alias("rare"),
        F.transform(rare, lambda p: F.when(F.length(p.a) >= F.length(p.b), p.a).otherwise(p.b)).alias("rare_words"),
        F.when(F.size(numbered) > 0, F.xxhash64(numbered[0].a, numbered[0].b)).alias("version"),
    )


def _listed(values: list) -> Column:
    """A constant array of words or numbers."""
    return F.split(F.lit(" ".join(map(str, values))), " ")


def _runs(threshold: float) -> Column:
    """For each shared bigram of a document the best run that starts there: weight, dice, first and last place."""
    size = F.size("wanted")
    most = F.floor(size * (2 - threshold) / threshold + 1e-9).cast("int")

    def run(start: Column, end: Column) -> Column:
        held = F.slice("hits", start, end - start + 1)
        shared = F.size(F.array_distinct(F.transform(held, lambda h: h.bigram)))
        first, last = F.element_at("hits", start).at, F.element_at("hits", end).at
        dice = F.when(F.col("version").isNull() | F.exists(held, lambda h: h.bigram == F.col("version")), 2 * shared / (last - first + 1 + size))
        weight = F.when(dice >= threshold, shared * dice)
        return F.struct(weight.alias("weight"), dice.alias("dice"), first.alias("first"), last.alias("last"))

    def best_from(start: Column) -> Column:
        ends = F.sequence(start + F.col("least") - 1, F.least(F.size("hits"), start + most - 1))
        first = F.element_at("hits", start).at
        near = F.filter(ends, lambda end: 2 * (end - start + 1) >= threshold * (F.element_at("hits", end).at - first + 1 + size))
        return F.array_max(F.transform(near, lambda end: run(start, end)))

    starts = F.sequence(F.lit(1), F.size("hits") - F.col("least") + 1)
    return F.filter(F.transform(starts, best_from), lambda r: r.weight.isNotNull())


def _without_overlaps(runs: Column) -> Column:
    """The runs in order, except those that overlap one kept before them."""
    none = F.slice(runs, 1, 0)
    return F.aggregate(runs, none, lambda kept, r: F.when(F.exists(kept, lambda k: (k.first <= r.last) & (r.first <= k.last)), kept).otherwise(F.concat(kept, F.array(r))))


def license_notices(
    docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Rows (doc_id, license, dice): the licences whose passages a document holds, with the best similarity.

    Where runs overlap, the one with the greatest similarity times shared bigrams
    counts, ties to the first identifier, so a whole notice outweighs a short
    form inside it. Null and empty texts have no notices; repeated rows are one
    document. ``templates`` has columns license and template and at most
    ``MAX_TEMPLATES`` rows, which bounds what is broadcast.
    """
    if templates.limit(MAX_TEMPLATES + 1).count() > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} licence templates")
    known = _prepared(templates, threshold)
    rare, rare_words = known.agg(F.array_distinct(F.flatten(F.collect_list("rare"))), F.array_distinct(F.flatten(F.collect_list("rare_words")))).first()
    body = whole_text(text)
    likely = docs.where(F.arrays_overlap(F.split(F.lower(body), _BREAK), _listed(rare_words)))
    paired = likely.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text"), bigrams(words(body)).alias("bigrams"))
    found = paired.withColumn("found", F.array_intersect("bigrams", _listed(rare).cast("array<bigint>")))
    # explode_outer: a plain explode would add a filter on its array, which evaluates the whole expression again.
    # A template meets a document once, at the first of its rare bigrams that the document holds.
    started = found.withColumn("start", F.explode_outer("found"))
    met = started.join(F.broadcast(known.withColumn("start", F.explode("rare"))), "start")
    met = met.where(F.element_at(F.array_intersect("rare", "found"), 1) == F.col("start"))
    shared = F.array_intersect("bigrams", "wanted")
    at = F.transform("bigrams", lambda b, i: F.struct(i.alias("at"), b.alias("bigram")))
    # The shared bigrams are bound by a lambda, so that they are found once and not again for each word.
    held = F.transform(F.array(shared), lambda some: F.filter(at, lambda h: F.array_contains(some, h.bigram)))[0]
    hits = met.where(F.size(shared) >= F.col("least")).withColumn("hits", held)
    runs = hits.select("doc_id", "text", "license", F.explode_outer(_runs(threshold)).alias("run")).where("run is not null")
    ranked = F.struct((-F.col("run.weight")).alias("light"), "license", "run.first", "run.last", "run.dice")
    kept = runs.groupBy("doc_id", "text").agg(_without_overlaps(F.array_sort(F.collect_set(ranked))).alias("kept"))
    each = kept.select("doc_id", F.explode("kept").alias("notice"))
    return each.groupBy("doc_id", F.col("notice.license").alias("license")).agg(F.max("notice.dice").alias("dice"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    templates = spark.createDataFrame(LICENSE_PASSAGES, "license string, template string")
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"), templates)
