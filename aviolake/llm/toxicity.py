"""Toxic documents by a support vector machine with a subsequence string kernel.

The kernel compares two words by the letter triples they share in order, with
up to two letters in between, which weigh less the wider they are spread. So an
insult still matches with inserted, dropped or changed letters, with a new
ending, or spelled out with spaces or signs between its letters.

Training finds word stems that labelled toxic documents have and clean ones
lack. The strongest are the Nyström landmarks: every word is described by its
kernel values with them, and a linear machine is trained on those. Because the
kernel is a dot product over triples, the trained machine folds into one table
of triple weights, and scoring a whole text is a few table lookups per letter.
A document is as toxic as its worst word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm.columns import free_name
from aviolake.llm.labelled import fold, training_sample
from aviolake.llm.words import text_bytes

MAX_TRAINING_ROWS = 6_000
LANDMARKS = 80
MAX_WORDS = 6_000
HARD_ROUNDS = 4
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2

_DECAY = 0.5
#: Distances of the second and third letter of a triple from the first, and the triple's weight.
_TRIPLES = [(b, c, _DECAY ** (c - 2)) for c in (2, 3, 4) for b in range(1, c)]
_SPACE, _SKIP = 254, 255
_CODE = np.full(256, _SKIP, np.uint8)  # signs inside a word are passed over
_CODE[9:14] = _CODE[32] = _SPACE
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[192:] = 27  # first byte of an accented Latin letter, or of a sign
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):  # signs that stand for letters
    _CODE[_sign] = _CODE[_letter]
_CHUNK = 1 << 21


def _codes(data: np.ndarray) -> np.ndarray:
    """Codes of UTF-8 bytes. Letters of other scripts than Latin are hashed by code point, so their words differ too."""
    code = _CODE[data]
    other = np.flatnonzero((data >= 0xC6) & (data < 0xF0) & (data != 0xE2))
    if len(other):
        wide = np.append(data, (0, 0)).astype(np.int64)
        point = (wide[other] << 12) + ((wide[other + 1] & 63) << 6) + np.where(data[other] >= 0xE0, wide[other + 2] & 63, 0)
        code[other] = 1 + point * 2654435761 % (1 << 32) * 31 // (1 << 32)
    return code


@dataclass
class ToxicityModel:
    """Weights of letter triples, the machine's offset, and the scale that turns a margin into a probability."""

    triples: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes, the word each belongs to, and each word's first byte. Neighbouring single letters are one word."""
    code = _codes(data)
    black = code != _SPACE
    first = black.copy()
    first[1:] &= ~black[:-1]
    first[bounds] = black[bounds]
    starts = np.flatnonzero(first)
    word = np.cumsum(first) - 1
    kept = np.flatnonzero(black & (code != _SKIP))
    size = np.bincount(word[kept], minlength=len(starts))
    single = size == 1
    new = np.ones(len(starts), bool)
    new[1:] = ~(single[1:] & single[:-1])
    new[np.searchsorted(starts, bounds[bounds <= (starts[-1] if len(starts) else -1)])] = True
    merged = np.cumsum(new) - 1
    return code[kept], merged[word[kept]], starts[new]


def _sizes(n: np.ndarray) -> np.ndarray:
    """The kernel's norm of words of n letters."""
    return np.sqrt(sum(np.maximum(n - c, 0) * w * w for _, c, w in _TRIPLES))


def _word_values(code: np.ndarray, word: np.ndarray, words: int, triples: np.ndarray) -> np.ndarray:
    """Per word, the weighted sum of its triples over its norm."""
    total, code = np.zeros(len(code), np.float32), code.astype(np.int64)
    for c in (2, 3, 4):
        if len(code) <= c:
            break
        outer = (code[:-c] << 10) + code[c:]
        part = sum(triples[outer + (code[b : b - c] << 5)] for b in range(1, c)) * np.float32(_DECAY ** (c - 2))
        total[:-c] += np.where(word[:-c] == word[c:], part, 0)
    return np.bincount(word, total, words) / np.maximum(_sizes(np.bincount(word, minlength=words)), 1e-9)


def margins(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The machine's highest value over the words of each text; a text without letters gets its offset."""
    data, offsets = text_bytes(texts)
    worst, at = np.zeros(len(texts)), 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        if end < len(data):  # cut at a space, or else anywhere
            spaces = np.flatnonzero(_CODE[data[end - 4096 : end]] == _SPACE)
            end = end - 4096 + int(spaces[-1]) + 1 if len(spaces) else end
        bounds = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        code, word, starts = _letters(data[at:end], bounds)
        if len(code):
            values = _word_values(code, word, len(starts), model.triples)
            np.maximum.at(worst, np.searchsorted(offsets, starts + at, side="right") - 1, values)
        at = end
    return worst + model.offset


def _triple_table(words: list[str]) -> np.ndarray:
    """Each word's kernel features, over its norm."""
    out = np.zeros((len(words), 1 << 15), np.float32)
    for row, text in enumerate(words):
        code = _codes(np.frombuffer(text.encode(), np.uint8)).astype(np.int64)
        code = code[code < _SPACE]
        for b, c, weight in _TRIPLES:
            if len(code) > c:
                np.add.at(out[row], (code[:-c] << 10) + (code[b : len(code) - c + b] << 5) + code[c:], weight)
        out[row] /= max(_sizes(np.array([len(code)]))[0], 1e-9)
    return out


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Primal squared-hinge support vector machine by Newton steps; the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y) * cost
    for _ in range(20):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        if np.allclose(new, w):
            break
        w = new
    return w


def _beginning(letters: int):
    return lambda word: F.substring(word, 1, letters)


def _stems(sample: DataFrame) -> DataFrame:
    """Word beginnings of 4, 5 and 7 letters and whole words, with the documents and toxic documents that have them."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = sample.select("label", F.filter(words, lambda w: F.length(w).between(4, 30)).alias("words"))
    stems = F.array_distinct(F.concat("words", *(F.transform("words", _beginning(n)) for n in (4, 5, 7))))
    counted = words.select("label", F.explode(stems).alias("stem")).groupBy("stem")
    return counted.agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``max_rows`` labelled documents outside the held-out fold.

    Without labels of both kinds, or without any telling word, every document
    gets the sample's share of toxic documents as its score, but at most half the
    threshold: what cannot be told apart is not called toxic.
    """
    sample = training_sample(docs, labels, label, FOLDS, HELD_OUT, max_rows)
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    base = (toxic + 0.5) / (rows + 1)
    share = min(base, THRESHOLD / 2)
    flat = ToxicityModel(np.zeros(1 << 15, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    if not 0 < toxic < rows:
        return flat
    stems = _stems(sample).checkpoint()
    # Bits of surprise if toxic documents had these stems by chance.
    surprise = F.col("toxic") * float(-np.log2(base)) + (F.col("n") - F.col("toxic")) * 8 * float(np.log2(base))
    telling = stems.where(surprise > 14).orderBy(surprise.desc(), "stem").limit(LANDMARKS)
    landmarks = [r.stem for r in telling.collect()]
    if not landmarks:
        return flat
    hashed = F.xxhash64("stem")
    bad = stems.where("n = toxic").where(F.col("stem").rlike("^(" + "|".join(landmarks) + ")")).orderBy(hashed).limit(MAX_WORDS // 3)
    good = stems.where("toxic = 0").orderBy(hashed).limit(MAX_WORDS)
    bad, good = [r.stem for r in bad.collect()], [r.stem for r in good.collect()]
    near = _triple_table(landmarks)
    values, vectors = np.linalg.eigh((near @ near.T).astype(float))
    solid = values > 1e-3 * values[-1]
    whiten = vectors[:, solid] / np.sqrt(values[solid])

    def described(words: list[str]) -> np.ndarray:
        parts = (words[i : i + 500] for i in range(0, len(words), 500))
        return np.concatenate([np.zeros((0, len(near)))] + [_triple_table(part) @ near.T for part in parts]) @ whiten

    x, y = np.concatenate([described(bad), described(good)]), np.repeat([1.0, -1.0], [len(bad), len(good)])
    best, fewest = flat, rows + 1
    for left in reversed(range(HARD_ROUNDS + 1)):
        w = _linear_machine(x, y)
        model = ToxicityModel(((whiten @ w[:-1]) @ near).astype(np.float32), float(w[-1]))
        scored = with_toxicity(sample, model, "margin", raw=True).select("margin", "label").toArrow()
        margin, truth = scored["margin"].to_numpy(), scored["label"].to_numpy()
        model = _calibrated(model, margin, truth)
        cut = np.log(THRESHOLD / (1 - THRESHOLD))
        wrong = int(((margin * model.slope + model.shift >= cut) != truth).sum())
        if wrong < fewest:
            best, fewest = model, wrong
        if not left or not wrong:
            break
        # A text is judged by its worst word, so the harmless words that look worst are learned too.
        looks = with_toxicity(stems.where("toxic = 0"), model, "margin", text="stem", raw=True)
        hard = [r.stem for r in looks.where("margin > -1").orderBy(F.desc("margin"), "stem").limit(MAX_WORDS // 2).collect()]
        x, y = np.concatenate([x, described(hard)]), np.concatenate([y, -np.ones(len(hard))])
    return best


def _calibrated(model: ToxicityModel, margin: np.ndarray, y: np.ndarray) -> ToxicityModel:
    """Logistic scale of the margins over the training documents, by Newton steps."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * w)
    return ToxicityModel(model.triples, model.offset, float(w[0]), float(w[1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, out: str, text: str = "text", raw: bool = False) -> DataFrame:
    """``docs`` with the probability of being toxic in column ``out``; null text counts as empty."""
    parts = (model.triples, model.offset, *((1.0, 0.0) if raw else (model.slope, model.shift)))
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = ToxicityModel(*shared.value)
        value = margins(texts, found) * found.slope + found.shift
        return pa.array(value if raw else 1 / (1 + np.exp(-np.clip(value, -30, 30))))

    return docs.withColumn(out, score(F.col(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < threshold).drop(score)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    session.shared_root(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_toxicity(docs, model, "score").select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
