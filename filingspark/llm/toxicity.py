"""Toxicity scores from confirmed toxic examples and unlabelled text.

Reviewers confirm toxic texts; the rest is not clean but merely unlabelled.
Training on it as if it were clean teaches a classifier to miss toxicity.  With
the share of toxic texts (the class prior) known, the risk on clean texts can be
estimated from unlabelled ones by taking the toxic share out, and this part is
kept from going below zero, where it would only reward overfitting
(non-negative positive-unlabelled learning).

The classifier is linear over the distinct words of a text.  It is fitted with
numpy on a bounded sample of texts; scoring reads every whole text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingspark.llm.text import whole_text

# Texts used for fitting, at most; those with the smallest hash of their text are taken.
MOST_EXAMPLES = 8000
# A word is a feature if this many distinct examples have it.
LEAST_TEXTS = 5

_tokens = re.compile(r"\w+").findall


# Beginnings of words are features too, as related words share them.
STEM = 6


def distinct_words(text: str) -> set[str]:
    """The words of a text, and the beginnings of its longer ones with a dash."""
    found = set(_tokens(text.lower()))
    return found | {w[:STEM] + "-" for w in found if len(w) > STEM}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Between 0 and 1; from 0.5 on the text counts as toxic."""
        known = self.weights
        margin = self.bias + sum(known[w] for w in distinct_words(text) if w in known)
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class _Texts:
    """Sparse rows of word numbers; words count with their ``scale``."""

    def __init__(self, rows: list[np.ndarray], scale: np.ndarray):
        self.word = np.concatenate([np.zeros(0, np.int64), *rows])
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.n, self.scale = len(rows), scale

    def counts(self) -> np.ndarray:
        return np.bincount(self.word, minlength=len(self.scale))

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(self.row, (weights * self.scale)[self.word], self.n)

    def gradient(self, by_text: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, by_text[self.row], len(self.scale)) * self.scale


def _evidence(confirmed: _Texts, sample: _Texts) -> np.ndarray:
    """How much more frequent each word surely is in confirmed texts than in the sample:
    the logarithm of the ratio less three standard errors, at least zero."""
    seen = np.maximum(confirmed.counts(), 0.5)
    ratio = np.log(seen / confirmed.n) - np.log(np.maximum(sample.counts(), 0.5) / sample.n)
    return np.maximum(ratio - 3 / np.sqrt(seen), 0)


def fit(texts: list[str], toxic: list[bool], prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fits a model to texts of which those marked ``toxic`` are confirmed and all
    together are the unlabelled sample, with a ``prior`` share of toxic ones."""
    found = [set(map(sys.intern, distinct_words(t))) for t in texts]  # one copy of each word in memory
    counts = Counter(w for words in found for w in words)
    vocabulary = {w: n for n, w in enumerate(sorted(w for w, c in counts.items() if c >= LEAST_TEXTS))}
    rows = [np.array([vocabulary[w] for w in words if w in vocabulary], dtype=np.int64) for words in found]
    scale = np.ones(len(vocabulary))
    positive, unlabelled = _Texts([r for r, t in zip(rows, toxic) if t], scale), _Texts(rows, scale)
    if not positive.n:
        return ToxicityModel({}, -30.0)
    positive.scale = unlabelled.scale = scale = _evidence(positive, unlabelled)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    logistic = lambda x: np.logaddexp(0, x)
    weights, bias = np.zeros(len(vocabulary)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        p, u = positive.margins(weights, bias), unlabelled.margins(weights, bias)
        # Risk on clean texts: that of taking all texts as clean, less the toxic share of it.
        clean_risk = logistic(u).mean() - prior * logistic(p).mean()
        as_clean_p, as_clean_u = prior * sigmoid(p) / positive.n, sigmoid(u) / unlabelled.n
        if clean_risk >= 0:
            by_p, by_u = prior * (sigmoid(p) - 1) / positive.n - as_clean_p, as_clean_u
        else:  # step back until the estimate is a possible risk again
            by_p, by_u = as_clean_p, -as_clean_u
        gradient = np.append(positive.gradient(by_p) + unlabelled.gradient(by_u) + decay * weights, by_p.sum() + by_u.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel({w: float(weights[n] * scale[n]) for w, n in vocabulary.items() if scale[n]}, float(bias))


def fit_toxicity(reviewed: DataFrame, prior: float | None = None, most_examples: int = MOST_EXAMPLES) -> ToxicityModel:
    """Fits a model to ``reviewed`` (text, toxic).

    Rows with toxic = 1 are the confirmed examples; the labels of all others are not
    looked at.  Without a ``prior``, it is the share of toxic rows.  At most
    ``most_examples`` distinct texts are used.  Without toxic rows every score is near 0.
    """
    texts = reviewed.select(whole_text(F.col("text")).alias("text"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    # Hashes are cut off before texts move: about a tenth more than needed is left, then the exact number.
    slots = 1 << 20
    wanted = min(slots, int(1.1 * slots * most_examples / max(reviewed.count(), 1)) + 1)
    chosen = hashed.where(F.pmod("hash", F.lit(slots)) < wanted).groupBy("hash").agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    sample = sorted(chosen.collect(), key=lambda r: (r["hash"] % slots, r["hash"]))[:most_examples]
    share = sum(r["toxic"] for r in sample) / max(len(sample), 1)
    return fit([r["text"] for r in sample], [r["toxic"] for r in sample], min(max(prior or share, 1e-6), 0.999))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from a score of 0.5 on) of each whole text.

    Null and empty texts are scored like a text without known words.  Columns of
    ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", scored(whole_text(F.col("text")))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
