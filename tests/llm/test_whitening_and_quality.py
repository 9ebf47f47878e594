"""Whitening against a direct eigendecomposition; text quality by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from curato.llm import quality, whitening
from curato.llm.toxicity import held_out


def test_whitening_equals_a_direct_decomposition(spark):
    """Vectors with a constant and a repeated column, so two directions have no variance, and odd rows."""
    x = np.random.default_rng(7).normal(size=(900, 8)) * [5, 1, 1, 1, 0.5, 0.2, 1, 1]
    x[:, 6], x[:, 7] = x[:, 0], 0.25
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 3]
    rows = [(i, v, "kept") for i, v in enumerate([*x.tolist(), *odd, x[0].tolist()])] + [(None, [0.0] * 7 + [0.25], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whole string").repartition(5)
    model = whitening.fit(vectors)
    fit = np.floor(1024 * np.array([v for _, v, _ in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all()])) + 100_000
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, directions = variances[::-1][:6], directions[:, ::-1][:, :6]
    assert model.n == 902 and model.sums == fit.sum(0).tolist() and len(model.variances) == 6
    assert np.allclose(model.variances, variances, rtol=1e-12)
    assert np.allclose(model.explained, variances / np.cov(fit.T, bias=True).trace(), rtol=1e-12)
    assert np.allclose(np.abs((model.directions * directions.T).sum(1)), 1, atol=1e-12) and model.identity_error < 1e-10
    got = model.transform(vectors)
    assert got.columns == ["vec_id", "embedding", "whole", "whitened"] and got.count() == len(rows)
    got = got.where("whitened is not null").toPandas()
    assert len(got) == 902
    z = np.array(got.whitened.tolist())
    assert np.allclose(z.T @ z / 902, np.eye(6), atol=1e-10)


def test_whitening_of_equal_variances(spark):
    """Unit vectors along the axes: all variances but one are equal."""
    rows = [(i, np.eye(5)[i % 5].tolist()) for i in range(50)]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert np.allclose(model.variances, [1024**2 / 5] * 4) and model.identity_error < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0])], [(1, None)]])
def test_whitening_without_variance(spark, rows):
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert model is None if not rows or rows[0][1] is None else len(model.variances) == 0


def test_quality_on_held_out_texts(spark):
    """Invented prose of which a fifth is shouted, chopped up or full of symbols; only some good texts are known."""
    rng = np.random.default_rng(9)
    plain = ["the", "of", "and", *[f"word{'abcdefgh'[i % 8]}{'klmnop'[i % 6]}" for i in range(48)]]
    docs, labels = [], []
    for i in range(3000):
        words = rng.choice(plain, rng.integers(15, 80)).tolist()
        bad = i % 5 == 0
        if bad:
            words = [[w.upper() + "!!", w + "###", words[0]][i // 5 % 3] for w in words]
        docs.append((i, " ".join(words) + ".", int(bad)))
        labels += [(i, int(not bad))] if bad or i % 2 else []
    docs += [(9000, None, 0), (9001, "", 0), (9002, "x" * 50_000, 0), (None, "a text without an id", 0)]
    texts = spark.createDataFrame(docs, "doc_id long, text string, bad int").repartition(4)
    known = spark.createDataFrame([*labels, (1, None), (None, 1), (7, 1)], "doc_id long, quality int")
    model = quality.train(texts, known, ~held_out())
    assert abs(model.prior - 0.8) < 0.06
    scored = model.score(texts)
    assert scored.columns == ["doc_id", "text", "bad", "score"] and scored.count() == len(docs)
    held = scored.where(held_out()).where("doc_id < 9000").toPandas()
    assert ((held.score >= 0.3) == (held.bad == 0)).mean() > 0.97
    assert scored.where("score between 0 and 1").count() == len(docs)
    assert quality.train(texts, known.where("quality = 0"), ~held_out()).score(texts).where("score != 0").count() == 0
    assert model.score(texts.limit(0)).count() == 0


def test_quality_features_read_whole_texts():
    """The same words give the same shares wherever they stand."""
    import pyarrow as pa

    one, two, empty = quality.text_features(pa.array(["good words " * 9 + "### ", "### " + "good words " * 9, None]))
    assert np.allclose(one[:7], two[:7]) and np.isfinite(empty).all()
