"""Toxic passages: maximum-scoring segments over the log-odds of words.

Training counts words in labelled documents of either class. A word's score is
the log of its odds between the classes with a Dirichlet prior, in proportion to
how often the word occurs in both together, so that rare words stay near zero.
Only words whose score is clear of its standard error are kept; all others
share one small negative score, which makes a passage end where insults stop.

A linear scan finds every maximal segment, those that no longer segment
outscores, and the document is scored by its segments. Longer texts reach high
sums by chance, as extreme-value theory states: the expected number of segments
that good in n words is K n exp(-lambda S). K and lambda are fitted to the
harmless training documents, and a logistic curve over the logarithm of that
expectation turns it into a probability, as if both classes were equally frequent:
toxic texts are rare, and missing one costs more than a second look at another.

Documents without text get the probability of a text without any segment. Texts
are read whole, repeated rows scored one by one, and an empty table gives an empty
result; columns named as the outputs are replaced. Rows with a null label or key
are not learned from. Without labels of both classes every
score is the share of toxic labels, or 0.5 if there are none.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedlab.sources.tables import load

WORD = re.compile(r"[^\W\d_]+")
PRIOR = 50.0  # words of pseudo-count that the prior adds to each class
CLEAR = 3.5  # standard errors
LEAST = 0.5  # pseudo-count of a word that never occurs
DRIFT = -0.02  # score of a word that tells nothing
MOST_FITTED = 200_000  # labelled documents that are learned from, taken by hash
SEGMENTS = ArrayType(StructType().add("start", "integer").add("end", "integer").add("score", "double"))


@dataclass(frozen=True)
class ToxicModel:
    scores: dict[str, float]
    drift: float = DRIFT
    rate: float = 1.0
    scale: float = 0.1
    slope: float = 0.0
    base: float = 0.0

    def segments(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal segments (start, end, score) of a text, by code points, and its number of words.

        Candidates wait in a stack. A new one is merged with the last candidate
        that began lower, if it also ends higher than that one did.
        """
        get, total, last = self.scores.get, 0.0, 0
        stack: list[list[float]] = []  # start, end, sum before, sum after
        words = WORD.findall((text or "").lower())
        hits = {w for w in set(words) if w in self.scores}
        if not hits:
            return [], len(words)
        for n, m in enumerate(WORD.finditer(text)):
            score = get(m.group().lower())
            if score is None:
                continue
            total += self.drift * (n - last)
            last = n + 1
            before, total = total, total + score
            if score <= 0:
                continue
            item = [m.start(), m.end(), before, total]
            while True:
                j = len(stack) - 1
                while j >= 0 and stack[j][2] >= item[2]:
                    j -= 1
                if j < 0 or stack[j][3] >= item[3]:
                    stack.append(item)
                    break
                item = [stack[j][0], item[1], stack[j][2], item[3]]
                del stack[j:]
        return [(int(a), int(b), hi - lo) for a, b, lo, hi in stack], len(words)

    def surprise(self, found: list[tuple[int, int, float]], words: int) -> float:
        """Minus the log of the number of such segments expected by chance; 0 without segments."""
        if not found:
            return 0.0
        best = max(s for _, _, s in found)
        return max(0.0, self.rate * best - math.log(max(self.scale * max(words, 1), 1e-9)))

    def probability(self, surprise: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.base + self.slope * surprise))))


def word_scores(labelled: DataFrame, text: str, label: str, key: str) -> tuple[dict[str, float], float]:
    """Clear log-odds of words for label 1 against 0; of equal texts one counts."""
    # As many rows as are learned from at most; texts stay where they are.
    first = labelled.groupBy(label, F.xxhash64(text)).agg(F.min(key).alias(key)).select(label, key)
    labelled = labelled.join(F.broadcast(first), [label, key], "left_semi")
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"([\p{L}]+)"), 1))
    sides = [F.sum(F.when(F.col(label) == k, 1).otherwise(0)) for k in (1, 0)]
    counts = labelled.select(label, F.explode(words).alias("word")).groupBy("word").agg(
        sides[0].alias("bad"), sides[1].alias("good"))
    total = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not (total[0] and total[1]):
        return {}, DRIFT
    bad, good = map(float, total)
    prior = F.lit(PRIOR) * (F.col("bad") + F.col("good")) / (bad + good) + LEAST
    def odds(n, among):
        return F.log((n + prior) / (among + PRIOR - n - prior))
    error = F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior))
    scored = counts.select("word", (odds(F.col("bad"), bad) - odds(F.col("good"), good)).alias("score"), error.alias("error"))
    clear = scored.filter(F.abs(F.col("score")) > CLEAR * F.col("error"))
    return {r.word: r.score for r in clear.collect()}, DRIFT


def chosen(labels: DataFrame, label: str = "toxic", key: str = "doc_id", most: int = MOST_FITTED) -> DataFrame:
    """Keys and 0/1 labels of about ``most`` labelled rows, or all if they are fewer, by a hash of the key."""
    labels = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, label).distinct()
    parts = 1 << 30
    return labels.filter(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts)) < parts * min(1.0, most / max(labels.count(), 1)))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> ToxicModel:
    """Learn from documents with 0/1 labels, ``MOST_FITTED`` at most.

    The labels are few enough to be sent to the documents, so texts are not shuffled.
    """
    sample = docs.select(key, text).join(F.broadcast(chosen(labels, label, key)), key)
    scores, drift = word_scores(sample, text, label, key)
    model = ToxicModel(scores, drift)
    rows = sample.select(label, _segments(model)(F.col(text)).alias("s")).select(
        label, F.coalesce(F.array_max("s.score"), F.lit(0.0)).alias("best"),
        F.element_at("s", -1)["end"].alias("n")).toPandas()
    y, best, n = (rows[c].to_numpy(float) for c in (label, "best", "n"))
    if not len(y):
        return model
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    if y.min() == y.max() or not scores:
        return ToxicModel(scores, drift, base=math.log(share / (1 - share)))
    # Tail of the harmless documents' best segments: exceedances are exponential with this rate.
    harmless = best[(y == 0) & (best > 0)]
    rate = 1.0 / max(harmless.mean(), 0.05) if len(harmless) else 2.0
    scale = max(len(harmless), 1) / max(float(n[y == 0].sum()), 1.0)
    model = ToxicModel(scores, drift, rate, scale)
    x = np.array([model.surprise([(0, 0, b)], m) if b > 0 else 0.0 for b, m in zip(best, n)])
    slope, base = 0.0, 0.0
    even = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))  # both classes weigh the same
    for _ in range(50):  # Newton steps of a ridge-penalised logistic curve
        p = 1 / (1 + np.exp(-np.clip(base + slope * x, -30, 30)))
        w = even * p * (1 - p) + 1e-9
        g = np.array([(even * (p - y)).sum(), (even * (p - y) * x).sum() + 1e-2 * slope])
        h = np.array([[w.sum(), (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1e-2]])
        step = np.linalg.solve(h, g)
        base, slope = base - step[0], slope - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return ToxicModel(scores, drift, rate, scale, max(float(slope), 0.0), float(base))


def _segments(model: ToxicModel):
    """Segments whose last entry has score 0 and the number of words as its end."""
    shared = model

    @F.arrow_udf(SEGMENTS)
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            found, words = shared.segments(t.as_py())
            rows.append([{"start": a, "end": b, "score": s} for a, b, s in found] + [{"start": -1, "end": words, "score": 0.0}])
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.list_(kind))

    return run


def score(docs: DataFrame, model: ToxicModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxic_segments`` (start, end, score) and ``toxicity``, a probability."""
    found = docs.withColumn("_found", _segments(model)(F.col(text)))
    segments = F.filter("_found", lambda s: s["start"] >= 0)
    words = F.greatest(F.element_at("_found", -1)["end"], F.lit(1))
    best = F.array_max(F.col("_found.score"))
    surprise = F.when(best > 0, F.greatest(F.lit(0.0), model.rate * best - F.log(model.scale * words))).otherwise(0.0)
    return (found.withColumns({"toxic_segments": segments, "toxicity": 1 / (1 + F.exp(-(model.base + model.slope * surprise)))})
            .drop("_found"))


def held_out(key: Column) -> Column:
    """One row in five, by the checksum of the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def toxicity_query(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is toxic, for every document; a fifth of the labels is held out."""
    docs = load(spark, base, "documents").select("doc_id", "text")
    labels = load(spark, base, "labels").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    model = fit(docs, labels)
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_segments")
