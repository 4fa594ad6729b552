"""Hard negatives, whitening and alike documents against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingspark.llm import hard_negatives, jaccard, whitening
from tests.llm import plain


def vector_rows(n: int, width: int = 6) -> list[tuple]:
    """Rows of whole numbers with ties, repeated ids and vectors that cannot be used."""
    dice = random.Random(n)
    rows = [(k, dice.randrange(3), [float(dice.randint(-3, 5)) for _ in range(width)]) for k in range(n)]
    rows += [(n + 1, None, rows[0][2]), (n + 2, 1, None), (n + 3, 1, [1.0, None] * 3), (n + 4, 1, [math.nan] * width), (n + 5, 1, [math.inf] * width)]
    return rows + [(3, 1, rows[9][2]), (None, 1, rows[0][2]), (n + 6, 1, [2.0, 5.0]), (n + 7, 2, []), (n + 8, 0, rows[0][2])]


VECTORS = "vec_id long, label int, vector array<double>"


def usable(vector) -> bool:
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


@pytest.mark.parametrize("size", [1, 1 << 26])  # the larger scores are beyond what doubles hold exactly
@pytest.mark.parametrize("at_once", [4, 4096])
def test_hard_negatives(spark, monkeypatch, size, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows = [(i, label, v and [c and c * size for c in v]) for i, label, v in vector_rows(80)]
    docs = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("old"))
    found = sorted(map(tuple, hard_negatives.hard_negatives(docs, F.col("vec_id") % 5 == 0, positives=3, negatives=2, low=40, high=90).collect()))
    there = [(i, label, [int(c) for c in v]) for i, label, v in rows if i is not None and label is not None and usable(v)]
    want = []
    for anchor, label, a in there:
        if anchor % 5 == 0:
            ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in there if i != anchor)
            for p, positive, _ in [r for r in ranked if r[2] == label][:3]:
                hard = [(s, i) for s, i, other in ranked if other != label and 40 * -p <= 100 * -s <= 90 * -p]
                want += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard[:2], 1)]
    assert found == sorted(want) and len(want) > 20


def test_whitening(spark):
    rows = [(i, v and [c * 7 if c is not None else c for c in v]) for i, _, v in vector_rows(200)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = whitening.whitened_components(docs, 4).collect()
    there = [(i, np.array(v + [0.0] * (6 - len(v)))) for i, v in rows if usable(v)]
    x = np.stack([v for _, v in there])
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * len(there)
    own = lambda r, c: sorted((r_["vec_id"] is not None, r_["vec_id"] or 0, r_[c]) for r_ in found if r_["component"] == r)
    for k in range(4):
        white = away @ vectors[:, k] / np.sqrt(values[k])
        same = [sorted((i is not None, i or 0, sign * w) for (i, _), w in zip(there, white)) for sign in (1, -1)]
        assert any(np.allclose([r[2] for r in own(k + 1, "whitened")], [s[2] for s in some], atol=1e-8) for some in same)
    n = len(there)
    deviation = sorted((i is not None, i or 0, int(((n * v - x.sum(axis=0)) ** 2).sum())) for i, v in there)
    assert own(1, "deviation") == deviation
    assert all(abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9 and r["n"] == n for r in found)


def test_whitening_sets_large_directions_aside():
    dice = np.random.default_rng(1)
    vectors = np.linalg.qr(dice.standard_normal((90, 90)))[0]
    values = np.concatenate([[1e9, 1e6, 3e3], np.linspace(2, 1, 87)])
    found, directions = whitening._leading(lambda q: vectors @ (values[:, None] * (vectors.T @ q)), 90, 12)
    assert np.allclose(found, values[:12], rtol=1e-6)
    assert np.allclose(np.abs((directions[:, :3] * vectors[:, :3]).sum(axis=0)), 1)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, vector array<double>")).count() == 0
    docs = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(docs, F.col("vec_id") == 0).count() == 0


def varied_texts() -> list[tuple]:
    """Groups of texts that differ in few words, share passages, or have few words."""
    dice = random.Random(8)
    passage = [f"p{n}" for n in range(40)]
    rows = [(None, "a b c"), (900, "A b  C"), (901, ""), (902, None), (903, " \n"), (904, "a b"), (905, "one two three four"), (906, "one two three four five")]
    for group in range(12):
        base = [f"g{group}w{n}" for n in range(dice.choice([8, 30, 70, 200, 600]))] + passage * (group % 2)
        for _ in range(dice.choice([1, 2, 25])):
            words = list(base)
            for _ in range(dice.randint(0, max(1, len(words) // 60))):
                words[dice.randrange(len(words))] = f"x{dice.random()}"
            rows.append((len(rows), " ".join(words)))
            if dice.random() < 0.2:
                rows.append((len(rows), " ".join(words).upper()))
    return rows


@pytest.mark.parametrize("percent", [60, 85])
@pytest.mark.parametrize("rare", [0, 8])
def test_alike_documents(spark, monkeypatch, percent, rare):
    monkeypatch.setattr(jaccard, "RARE", rare)
    rows = varied_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(1))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.alike_documents(docs, percent=percent).collect()}

    def shingles(text):
        words = plain.WORD.findall((text or "").lower())
        return frozenset(zip(*(words[n:] for n in range(4)))) if len(words) > 3 else frozenset([tuple(words)] if words else [])

    sets = {i: shingles(text) for i, text in rows if i is not None}
    alike = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    roots = plain.components({i: s for i, s in sets.items() if s}, alike)
    assert found == {i: (len(s), roots.get(i, i)) for i, s in sets.items()} | {None: (1, 900)}
    assert len(set(roots.values())) < len(roots) / 2
    assert jaccard.alike_documents(docs.limit(0)).count() == 0
