"""Toxic passages by maximum-scoring segments over word log-odds.

Every word has log-odds of appearing in toxic text.  They are estimated with
Dirichlet priors: the prior of a word is the estimate of its longest known
beginning, so an unseen form of a known stem is still recognised.  Words that
say little count as neutral.  After a small constant cost per word, toxic
passages are the maximal scoring segments of the text, found in one linear scan.  The score of the best segment of harmless text
grows with the logarithm of the text's length (extreme-value statistics); the
excess over that is calibrated into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")

# Beginnings of a word that get an estimate of their own, in letters.
STEM = 7
PRIOR = 20.0
NEUTRAL = 1.5
COST = 0.05
FOLDS = 2

# The model is fitted on at most this many labelled documents and keeps
# features seen at least MIN_COUNT times, which bounds its size.
MAX_LABELLED = 20_000
MIN_COUNT = 3

# Words whose log-odds a task remembers.
CACHED_WORDS = 100_000

RESULT = "struct<score:double,passages:array<struct<start:long,end:long,score:double>>>"
RESULT_ARROW = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Log-odds of words, less the cost per word, and the calibration of segment scores.

    ``odds`` has the beginnings of words, and whole words ending in ``$``, that differ
    from the next shorter beginning.  A word has those of the longest one found.
    """

    odds: dict[str, float]
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def weight(self, word: str) -> float:
        """Log-odds of a word less the cost per word."""
        found = self.known.get(word)
        if found is None:
            found = self.odds.get(word + "$")
            stem = word[:STEM]
            while found is None:
                found = self.odds.get(stem) if stem else -COST
                stem = stem[:-1]
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def weights(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.weight, words), np.float64, len(words))

    def probability(self, best: float, n_words: int) -> float:
        """Calibrated chance that a text whose best segment scores this is toxic."""
        x = self.offset + self.slope * excess(best, n_words, self.scale)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))


def excess(best: float, n_words: int, scale: float) -> float:
    """Best segment score beyond what harmless text of that length reaches by chance."""
    return min(best, 30.0) - scale * math.log(max(n_words, 1) + 10)


def best_segment(weights: np.ndarray) -> float:
    """Largest sum of consecutive weights, 0 for none."""
    if not len(weights):
        return 0.0
    sums = np.concatenate(([0.0], np.cumsum(weights)))
    return float((sums - np.minimum.accumulate(sums)).max())


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), end exclusive, in linear time.

    This is the algorithm of Ruzzo and Tompa: each candidate keeps the running
    totals before and after it, and is merged leftwards while that adds score.
    """
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for at, weight in enumerate(weights.tolist()):
        if weight > 0:
            start, left, right = at, total, total + weight
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= left:
                    j -= 1
                if j < 0 or found[j][3] >= right:
                    break
                start, left = found[j][0], found[j][2]
                del found[j:]
            found.append((start, at + 1, left, right))
        total += weight
    return [(start, end, right - left) for start, end, left, right in found]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(feature, fold, toxic, n) over the words of labelled texts and their beginnings."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, fold in zip(batch["text"], batch["toxic"], batch["fold"]):
                for word, n in Counter(words_of(text)).items():
                    counts[word, fold, toxic] += n
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["word", "fold", "toxic", "n"])

    words = (labelled.mapInPandas(count, "word string, fold int, toxic int, n long")
             .groupBy("word", "fold", "toxic").agg(F.sum("n").alias("n")))
    beginnings = F.transform(F.sequence(F.lit(1), F.least(F.length("word"), F.lit(STEM))),
                             lambda k: F.col("word").substr(F.lit(1), k))
    return (words.select(F.explode(F.concat(beginnings, F.array(F.concat("word", F.lit("$"))))).alias("feature"),
                         "fold", "toxic", "n")
            .groupBy("feature").agg(*[
                F.sum(F.when((F.col("fold") == f) & (F.col("toxic") == y), F.col("n")).otherwise(0)).alias(f"n{f}{y}")
                for f in range(FOLDS) for y in (0, 1)]))


def beginnings(features: list[str]) -> np.ndarray:
    """Row of the next shorter beginning of each feature; -1 for none."""
    rows = {feature: i for i, feature in enumerate(features)}
    return np.array([rows.get(f[:-1][:STEM], -1) for f in features], np.int64)


def word_odds(features: list[str], shorter: np.ndarray, counts: np.ndarray, rate: float) -> dict[str, float]:
    """The ``odds`` of a model, from how often each feature stands in clean and in toxic text.

    Features come shortest first, with the rows of their ``beginnings``; ``rate`` is
    the share of toxic words.
    """
    shares, odds, found = [], [], {}
    average = math.log(rate / (1 - rate))
    for feature, parent, (clean, toxic) in zip(features, shorter.tolist(), counts.tolist()):
        prior, above = (rate, -COST) if parent < 0 else (shares[parent], odds[parent])
        share = (toxic + PRIOR * prior) / (clean + toxic + PRIOR)
        says = math.log(share / (1 - share)) - average
        own = (says if abs(says) > NEUTRAL else 0.0) - COST
        shares.append(share)
        odds.append(own)
        if own != above:
            found[feature] = own
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_column: str = "doc_id",
                 text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit word log-odds and calibration on labelled documents.

    ``learn`` says which rows of ``labels`` may be learnt from (all by default).
    Rows with a null id or label are left out.  Of more than ``max_labelled``
    rows, those with the smallest hash of their id are taken.  Each half of the
    sample is scored with the counts of the other half to calibrate, so that the
    probabilities hold for unseen texts.  Without both labels every text gets
    the share of toxic rows (0 without any row).
    """
    key, value = F.col(id_column), F.col(label).cast("int")
    rows = labels.where(key.isNotNull() & value.isin(0, 1))
    if learn is not None:
        rows = rows.where(learn)
    sample = (rows.select(key.alias("_id"), value.alias("toxic")).orderBy(F.xxhash64("_id"), "toxic")
              .limit(max_labelled).withColumn("fold", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(FOLDS)).cast("int")))
    # At most max_labelled rows of an id and two numbers.
    labelled = (docs.select(key.alias("_id"), F.col(text).alias("text"))
                .join(F.broadcast(sample), "_id").select("text", "toxic", "fold"))
    names = [f"n{f}{y}" for f in range(FOLDS) for y in (0, 1)]
    counts = _word_counts(labelled)
    table = counts.where(sum(F.col(n) for n in names) >= MIN_COUNT).toPandas()
    table = table.iloc[table["feature"].str.len().argsort(kind="stable")]
    by_fold = table[names].to_numpy(np.float64).reshape(len(table), FOLDS, 2)
    features = table["feature"].tolist()
    shorter = beginnings(features)
    totals = by_fold[shorter < 0].sum(axis=0)

    def model(of: np.ndarray, total: np.ndarray) -> ToxicityModel:
        rate = (total[1] + 0.5) / (total.sum() + 1)
        return ToxicityModel(word_odds(features, shorter, of, float(rate)))

    spark = docs.sparkSession
    points = []
    for fold in range(FOLDS):
        other = spark.sparkContext.broadcast(
            model(by_fold.sum(axis=1) - by_fold[:, fold], totals.sum(axis=0) - totals[fold]))

        def measure(batches: Iterator[pd.DataFrame], other=other) -> Iterator[pd.DataFrame]:
            for batch in batches:
                words = [words_of(t) for t in batch["text"]]
                yield pd.DataFrame({"toxic": batch["toxic"], "n": [len(w) for w in words],
                                    "best": [best_segment(other.value.weights(w)) for w in words]})

        points.append(labelled.where(F.col("fold") == fold)
                      .mapInPandas(measure, "toxic int, n long, best double").toPandas())
    fitted = model(by_fold.sum(axis=1), totals.sum(axis=0))
    return calibrate(fitted, pd.concat(points))


def calibrate(model: ToxicityModel, points: pd.DataFrame) -> ToxicityModel:
    """Fit the growth of chance scores with length, then a logistic curve of the excess."""
    toxic = points["toxic"].to_numpy(np.float64)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        model.slope, model.offset = 0.0, 50.0 if share else -50.0
        return model
    clean = points[points["toxic"] == 0]
    grow = np.log(clean["n"].clip(lower=1) + 10)
    # Robust against toxic texts with a wrong label: medians of score over log length.
    model.scale = max(0.0, float((clean["best"] / grow).median()))
    x = np.array([excess(b, n, model.scale) for b, n in zip(points["best"], points["n"])])
    design = np.column_stack((np.ones(len(x)), x))
    beta = np.array([math.log(share / (1 - share)), 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) * 1e-3
        beta = beta + np.linalg.solve(hessian, design.T @ (toxic - p) - 1e-3 * beta)
    model.offset, model.slope = float(beta[0]), max(0.0, float(beta[1]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", result: str = "toxicity",
                   least: float = 0.7) -> DataFrame:
    """Add a struct column: the text's toxicity from 0 to 1 and its toxic passages.

    A passage is a maximal scoring segment that alone would give the text a
    score of ``least``; ``start`` and ``end`` count characters, end exclusive.
    Null and empty texts have no passage and the score of a text without toxic
    words.  All rows and columns stay; one named like ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(content: str | None) -> dict:
        fitted, words = shared.value, words_of(content)
        weights = fitted.weights(words)
        chance = fitted.probability(best_segment(weights), len(words))
        passages = []
        if words and chance >= least:
            spans = [m.span() for m in WORD.finditer(content.lower())]
            passages = [{"start": spans[a][0], "end": spans[b - 1][1], "score": s}
                        for a, b, s in maximal_segments(weights) if fitted.probability(s, len(words)) >= least]
        return {"score": chance, "passages": passages}

    @F.arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        # Only one text at a time is a Python string.
        return pa.array((judge(content.as_py()) for content in texts), RESULT_ARROW)

    return docs.withColumn(result, score(F.col(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", least: float = 0.7, **options) -> DataFrame:
    """Keep the documents whose score stays below ``least``, with all their columns."""
    mark = "_toxicity"
    scored = score_toxicity(docs, fit_toxicity(docs, labels, text=text, **options), text=text, result=mark)
    return scored.where(F.col(f"{mark}.score") < least).drop(mark)
