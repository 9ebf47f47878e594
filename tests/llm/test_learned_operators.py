"""Learned and approximate operators: held-out accuracy and recall against brute force."""

from __future__ import annotations

import numpy as np

from curato.llm import nearest, toxicity
from curato.session import read_table


def test_nearest_recall_and_scores(spark):
    """Random vectors with odd rows: null, zero, with a null or infinite component, repeated, of another length."""
    x = np.random.default_rng(1).normal(size=(3000, 16)).astype("float32")
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [float("nan")] * 16, [1.0] * 3]
    rows += [(10_000 + 20 * i, v, 0.0) for i, v in enumerate(odd)] + rows[:3]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    got = nearest.nearest_vectors(df).toPandas()
    wide, hits = x.astype("float64"), 0
    for q, found in got.sort_values("rank").groupby("query_id"):
        score = wide @ wide[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score))[:20]
        hits += len(set(best) & set(found.vec_id))
        assert found["rank"].tolist() == list(range(1, 21))
        assert np.allclose(found.score, score[found.vec_id], atol=1e-12)
        assert (np.diff(found.score) <= 0).all()
    assert got.query_id.nunique() == 150 and hits / (150 * 20) >= 0.9


def test_nearest_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in nearest.nearest_vectors(few).orderBy("rank").collect()] == [(1, 1.0), (2, 1.0), (3, 0.0)]
    assert nearest.nearest_vectors(few.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """Invented sentences; label 1 has an insult, partly a made-up one that only training can tell."""
    rng = np.random.default_rng(4)
    plain = [f"word{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(1500):
        toxic = i % 6 == 0
        words = rng.choice(plain, 30).tolist()
        if toxic:
            words[5:5] = ["you", ["grumblak", "idiot", "stupid", "grumblaker"][i // 6 % 4]] * 2
        docs.append((i, " ".join(words), i))
        labels.append((i, int(toxic)))
    docs += [(9000, None, 0), (9001, "", 0), (9002, "x" * 50_000, 0), (None, "a text without an id", 0)]
    texts = spark.createDataFrame(docs, "doc_id long, text string, features int")
    known = spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(texts, known, ~toxicity.held_out())
    scored = model.score(texts)
    assert scored.columns == ["doc_id", "text", "features", "score"] and scored.count() == len(docs)
    held = scored.where(toxicity.held_out()).join(known, "doc_id").toPandas()
    assert ((held.score >= 0.5) == (held.toxic == 1)).mean() > 0.95
    assert scored.where("doc_id >= 9000 or doc_id is null").where("score >= 0.5").count() == 0


def test_shouting_counts_late_in_long_texts():
    """Made-up insults: many in lower case, then some shouted."""
    known = toxicity.Lexicon({"idiot": 1.0, "stupid": 1.0})
    quiet, loud = (known.features("idiot " * 1990 + late * 10) for late in ("stupid ", "STUPID "))
    assert quiet[8] == 0 and loud[8] == 10 / 2000


def test_toxicity_without_labels_scores_nothing(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").limit(0), ~toxicity.held_out())
    assert model.score(docs).where("score != 0").count() == 0
