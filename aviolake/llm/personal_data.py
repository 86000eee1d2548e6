"""Personal data in text: emails, IP addresses, payment cards and phone numbers.

Exact patterns with their checks (octets, Luhn digits, number lengths) give the
base spans, which are always kept. Loose generators then propose more: spelled
out emails, bracketed addresses, numbers with other separators; one run of
digits may be proposed as several kinds at once. Boosted trees score every
proposal by its format and context, and a threshold per kind, set on held-back
examples to a wanted precision, decides which ones are redacted too.

There are no labels for such spellings, so examples are made from the corpus:
the base spans of all documents are respelled in their own context, beside dates,
amounts and codes in the same places.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm.columns import free_name, whole_text

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        at += 1
        if found:
            done = at = found.end()
            yield "email", start, done


def base_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that match a kind's exact pattern and pass its check, by kind and place."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(_DIGIT.findall(m[0])) if m.end() - m.start() >= low else ""
                if low <= len(digits) <= high and (kind == "phone" or _luhn(digits)):
                    spans.append((kind, *m.span()))
    return spans


_AT, _DOT = r"(?: ?@ ?| ?[(\[{] ?at ?[)\]}] ?| at )", r"(?:\.| ?[(\[{] ?dot ?[)\]}] ?| dot )"
_LOOSE_EMAIL = re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}", re.IGNORECASE)
_HINT = re.compile(r"@|[(\[{ ]at[)\]} ]", re.IGNORECASE)
_LOOSE_NUMBER = re.compile(r"(?<![\w])[+(]?[0-9](?:[ ().,:_/\[\]-]{0,3}[0-9]){3,24}(?![\w])")
_CUES = re.compile(r"mail|contact|write|call|phone|tel|mobile|fax|card|visa|pay|ip|host|server|address", re.IGNORECASE)
_GROUPS = re.compile(r"[0-9]+")


def proposals(text: str) -> Iterator[tuple[str, int, int, list[float]]]:
    """Loose candidates with the features the trees see: kind, digits, groups, separators, checks and context."""
    found = [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)] if _HINT.search(text) else []
    if _DIGIT.search(text):
        found += [(kind, *m.span()) for m in _LOOSE_NUMBER.finditer(text) for kind in ("ip", "card", "phone")]
    for kind, start, end in found:
        span, groups = text[start:end], _GROUPS.findall(text[start:end])
        digits, before, after = "".join(groups), text[max(0, start - 30) : start], text[end : end + 1]
        sizes = [len(g) for g in groups] or [0]
        yield kind, start, end, [
            float(KINDS.index(kind)),
            float(len(digits)),
            float(len(groups)),
            float(min(sizes)),
            float(max(sizes)),
            *(float(span.count(c)) for c in ".- (,:/_["),
            float(span.startswith("+")),
            float(span.startswith(("0", "(0"))),
            float(len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)),
            float(13 <= len(digits) <= 19 and _luhn(digits)),
            float("@" in span),
            float(" at " in span.lower()),
            float(len(re.findall(r"(?i)dot", span))),
            float(len(span)),
            float(bool(_CUES.search(before))),
            float(before[-1:] in ("=", '"', "#", "$", "€")),
            float(after in ("%", "=", '"')),
        ]


def _respelled(kind: str, text: str, pick: random.Random) -> str:
    """A looser spelling of a base span."""
    if kind == "email":
        at, dot = pick.choice([(" (at) ", " (dot) "), (" at ", " dot "), ("[at]", "[dot]"), (" @ ", "."), ("(at)", ".")])
        name, domain = text.split("@", 1)
        if pick.random() < 0.5:  # names and hosts without numbers are as common
            name, domain = _DIGIT.sub("", name).strip("._%+-") or name, _DIGIT.sub("", domain)
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return text.replace(".", pick.choice(["[.]", " . ", "(.)"]))
    digits = "".join(_GROUPS.findall(text))
    gap = pick.choice([".", "/", "_", " - "])
    if kind == "card":
        return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    gap = pick.choice([".", "-", "/", " "])
    if pick.random() < 0.5:
        return pick.choice(["", "("]) + gap.join([digits[:-7][-3:], digits[-7:-4], digits[-4:]])
    area, own, size = "0" + digits[-9:-7], digits[-7:] + pick.choice(["", digits[-2:]]), pick.choice([2, 3, 4, 9])
    return pick.choice([f"({area}) ", f"{area}/", f"{area} ", f"{area}-"]) + gap.join(own[i : i + size] for i in range(0, len(own), size))


def _distractor(pick: random.Random) -> str:
    """Digits that are nobody's: a date, an amount, a version, an order number, ranges of times and years, pages, results."""
    n = [pick.randrange(10, 100) for _ in range(8)]
    return pick.choice(
        [
            f"20{n[0]}-0{n[1] % 9 + 1}-{n[2] % 18 + 10} {n[3] % 24}:{n[4] % 50 + 10}",
            f"{n[0]},{n[1]}{n[2] % 10},{n[3]}{n[4] % 10}",
            f"{n[0]}.{n[1]}.{n[2]}{n[3]}.{n[4]}{n[5]}",
            f"{n[0]}{n[1]}{n[2]}{n[3]}{pick.choice(['', str(n[4]), f'{n[4]}{n[5]}{n[6]}{n[7]}'])}",
            f"{n[0]}/{n[1]}/{n[2]}/{n[3]}",
            f"{n[0]}:{n[1]}:{n[2]}-{n[3]}:{n[4]}:{n[5]}",
            f"{n[0] % 2 + 19}{n[1]}{pick.choice(['-', ' - ', '/'])}20{n[2]}",
            ", ".join(str(n[0] * (n[1] % 9 + 1) + k * (n[2] % 5 + 1)) for k in range(n[3] % 4 + 3)),
            ", ".join(f"{a % 7}-{a // 10 % 6}" for a in n[: n[7] % 3 + 3]),
        ]
    )


def examples(text: str) -> Iterator[tuple[float, list[float]]]:
    """Labelled proposals from a document's prose and from its base spans respelled, the same each time."""
    pick, base = random.Random(len(text)), base_spans(text)
    for _, a, b, x in proposals(text):  # what the generators find in ordinary prose
        if all(b <= start or a >= end for _, start, end in base):
            yield 0.0, x
    for kind, start, end in base:
        before, after = text[max(0, start - 40) : start], text[end : end + 20]
        for new, real in ((_respelled(kind, text[start:end], pick), True), (_distractor(pick), False), (_distractor(pick), False)):
            for k, a, b, x in proposals(before + new + after):
                inside = min(b, len(before) + len(new)) - max(a, len(before))
                if inside > 0:
                    yield float(real and k == kind and inside >= 0.8 * max(b - a, len(new))), x


class BoostedTrees:
    """A fitted Spark model's trees as arrays, so that a task can score proposals while it reads a text."""

    def __init__(self, trees: list[tuple[float, list[tuple]]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def probability(self, x: list[float]) -> float:
        total = 0.0
        for weight, nodes in self.trees:
            at = 0
            while nodes[at][0] >= 0:
                feature, bound, left, right, _ = nodes[at]
                at = left if x[feature] <= bound else right
            total += weight * nodes[at][4]
        return float(1 / (1 + np.exp(-2 * total)))


def _nodes(tree) -> list[tuple]:
    """A tree's nodes as (feature or -1, bound, left, right, value)."""
    out: list[tuple] = []

    def visit(node) -> int:
        at = len(out)
        out.append((-1, 0.0, 0, 0, float(node.prediction())))
        if node.subtreeDepth() > 0:
            split = node.split()
            left, right = visit(node.leftChild()), visit(node.rightChild())
            out[at] = (split.featureIndex(), float(split.threshold()), left, right, 0.0)
        return at

    visit(tree._java_obj.rootNode())
    return out


def fit(docs: DataFrame, text: str = "text", precision: float = PRECISION) -> BoostedTrees:
    """Trees and thresholds from every document that can hold base spans; equal texts count once.

    Proposals of one format have equal features, so the examples of all documents
    are counted by features and label, and the trees learn from those counts.
    Texts are never exchanged between tasks, only the examples made from them.
    Without examples of both outcomes nothing beyond the base spans is selected.
    """
    body = whole_text(text)

    @F.arrow_udf("array<struct<label:float,x:array<float>>>")
    def make(texts: pa.Array) -> pa.Array:
        rows = [[{"label": y, "x": x} for y, x in examples(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("label", pa.float32()), ("x", pa.list_(pa.float32()))])))

    likely = body.rlike(r"@[A-Za-z0-9-]|[0-9][0-9 .()-]{6}")  # every base span has one of these
    made = docs.where(likely).select(F.xxhash64(body).alias("hash"), make(body).alias("made")).dropDuplicates(["hash"])
    made = made.select((F.pmod("hash", F.lit(4)) == 0).alias("held"), F.explode("made").alias("e"))
    counts = made.groupBy("held", "e.label", "e.x").agg(F.count("*").cast("double").alias("n"))
    counts = counts.select("held", "label", "x", "n", array_to_vector(F.col("x").cast("array<double>")).alias("features"))
    counts = counts.repartition(1).sortWithinPartitions("held", "label", "x").checkpoint()  # a row per format: few, in one order
    training, held = counts.where("not held"), counts.where("held")
    if training.select("label").distinct().count() < 2:
        return BoostedTrees([], dict.fromkeys(KINDS, 2.0))
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, weightCol="n").fit(training)
    trees = BoostedTrees([(w, _nodes(t)) for w, t in zip(model.treeWeights, model.trees, strict=True)], {})

    @F.arrow_udf("double")
    def probability(x: pa.Array) -> pa.Array:
        return pa.array([trees.probability(row) for row in x.to_pylist()], pa.float64())

    scored = held.groupBy(F.col("x")[0].cast("int").alias("kind"), probability("x").alias("p"))
    scored = scored.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect()
    trees.thresholds = {kind: _threshold([(r.p, r.n, r.right) for r in scored if r.kind == i], precision) for i, kind in enumerate(KINDS)}
    return trees


def _threshold(scored: list[tuple[float, float, float]], precision: float) -> float:
    """The lowest probability from which on held-back proposals reach the wanted precision; 2 if none does.

    ``scored`` has each probability once, with its proposals and how many of them are right.
    """
    best, total, right = 2.0, 0.0, 0.0
    for p, n, good in sorted(scored, reverse=True):
        total, right = total + n, right + good
        if right >= precision * total:
            best = p
    return max(best, 0.5)


def find_spans(text: str, trees: BoostedTrees) -> tuple[list[Span], list[Span]]:
    """The base spans and the selected proposals that overlap neither them nor a likelier proposal."""
    base = base_spans(text)
    taken, extra, scored = [(a, b) for _, a, b in base], [], []
    if trees.trees:
        for kind, start, end, x in proposals(text):
            if all(end <= a or start >= b for a, b in taken) and (p := trees.probability(x)) >= trees.thresholds[kind]:
                scored.append((-p, start, end, kind))
    for _, start, end, kind in sorted(scored):
        if all(end <= a or start >= b for a, b in taken):
            taken.append((start, end))
            extra.append((kind, start, end))
    return base, extra


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def with_personal_data(docs: DataFrame, trees: BoostedTrees, out: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``out``: base and extra spans in code points, and the redacted text.

    Null text counts as empty and stays null when redacted. Other columns pass
    through, and repeated rows each get their spans.
    """
    parts = docs.sparkSession.sparkContext.broadcast((trees.trees, trees.thresholds))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base:{_SPANS},extra:{_SPANS},redacted:string>")
    def run(texts: pa.Array) -> pa.Array:
        model, columns = BoostedTrees(*parts.value), ([], [], [])
        for value in texts:
            value = value.as_py()
            base, extra = find_spans(value or "", model)
            for column, spans in zip(columns, (base, extra), strict=False):
                column.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            columns[2].append(redact(value, base + extra) if base or extra else value)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (span, span, pa.string()), strict=True)], ["base", "extra", "redacted"])

    return docs.withColumn(out, run(F.col(text)))


def redact_documents(docs: DataFrame, trees: BoostedTrees, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; other columns unchanged."""
    found = free_name(docs, "personal_data")
    return with_personal_data(docs, trees, found, text).withColumn(text, F.col(found)["redacted"]).drop(found)


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, by kind as in KINDS and then by place, joined by commas."""
    rank = F.array(*(F.lit(k) for k in KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the base spans, and all spans."""
    session.shared_root(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_personal_data(docs, fit(docs), "found")
    base = F.col("found.base")
    return found.select(
        "doc_id",
        *(_count(base, kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.concat(base, F.col("found.extra"))).alias("spans"),
    )
