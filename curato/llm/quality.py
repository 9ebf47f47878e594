"""Text quality from positives and unlabelled text only (positive-unlabelled learning).

Editors can name texts that they trust, but nobody lists all the bad ones. A small network
is trained to tell trusted texts from the web at large, most of which may be just as good:
the share of good texts there, the class prior, is estimated first, and the risk of
calling good texts bad is taken out of the risk on unlabelled ones. That part of the risk is kept
from falling below zero, where a network would only learn the trusted texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from curato.llm.staging import staged
from curato.llm.toxicity import held_out
from curato.llm.words import gram_hashes, slices, split_words, text_bytes
from curato.session import read_table

#: Function words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on are at this from or an not "
    "der die das und in den von zu mit ist des dem nicht ein eine für auf als im "
    "le la les de des et un une est que dans qui pour pas sur en du au "
    "el los las y que se del por con una para como su"
).split()
#: Bytes by kind: upper-case, other letters (and all of UTF-8 beyond ASCII), digits, stops, exclaiming, symbols, white space.
_KINDS = np.full(256, 5)
for _kind, _bytes in enumerate([range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58), b".,;:'\"-()", b"!?"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[[32, *range(9, 14)]] = 6


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features per text: what it is made of, how its words look and how much it repeats itself."""
    data, offsets = text_bytes(texts)
    n, doc = len(texts), np.repeat(np.arange(len(texts)), np.diff(offsets))
    kinds = np.bincount(doc * 7 + _KINDS[data], minlength=7 * n).reshape(n, 7)
    lines = np.bincount(doc[data == 10], minlength=n) + 1
    w = split_words(texts, lower=True)
    words = np.diff(w.first)
    size = w.end - w.start
    count = lambda which: np.bincount(w.doc[which], minlength=n)
    known = np.isin(w.hash, split_words(pa.array([" ".join(COMMON_WORDS)])).hash)

    def distinct(h: np.ndarray, d: np.ndarray) -> np.ndarray:
        order = np.lexsort((h, d))
        h, d = h[order], d[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
        return np.bincount(d[new], minlength=n)

    grams = gram_hashes(w.hash, 3)
    whole = w.doc[: len(grams)] == w.doc[2:] if len(grams) else np.zeros(0, bool)
    within = np.bincount(w.doc[: len(grams)][whole], minlength=n)
    again = np.flatnonzero((w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])) if len(w.hash) else []
    return np.c_[
        _share(kinds, np.diff(offsets)[:, None]),
        np.log1p(words),
        np.log1p(_share(words, lines)),
        _share(np.bincount(w.doc, size, minlength=n), words),
        _share(count(size == 1), words),
        _share(count(size > 24), words),
        _share(count(known), words),
        _share(words - distinct(w.hash, w.doc), words),
        _share(within - distinct(grams[whole], w.doc[: len(grams)][whole]), within),
        _share(count(again), words),
    ]


class Network(NamedTuple):
    """One hidden layer over standardised features; `logits` are log odds of a good text."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((x - self.centre) / self.spread, -8, 8)
        h = np.maximum(x @ self.hidden + self.bias, 0)
        return x, np.c_[h, np.ones(len(x))], np.c_[h, np.ones(len(x))] @ self.out

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.layers(x)[2]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_network(trusted: np.ndarray, web: np.ndarray, prior: float, width: int = 24, steps: int = 1500, batch: int = 512) -> Network:
    """Minimise the non-negative risk of positive-unlabelled learning with the logistic loss.

    With g the log odds, the risk is prior * E[loss(g, good)] over trusted texts plus that of bad
    ones: E[loss(g, bad)] over the web minus prior * E[loss(g, bad)] over trusted texts, not below 0.
    A batch in which the second part is negative takes a step that raises it again.
    """
    rng = np.random.default_rng(2)
    both = np.r_[trusted, web]
    net = Network(both.mean(0), both.std(0) + 1e-3, rng.normal(size=(both.shape[1], width)) / both.shape[1] ** 0.5, np.zeros(width), np.zeros(width + 1))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net[2:]]
    for step in range(1, steps + 1):
        p, u = (rows[rng.integers(0, len(rows), batch)] for rows in (trusted, web))
        x, h, g = net.layers(np.r_[p, u])
        weight = np.repeat([-prior / batch, 1 / batch], batch)
        slope = weight * _sigmoid(g)  # of the risk of bad texts
        if (weight * np.logaddexp(0, g)).sum() >= 0:
            slope[:batch] += prior / batch * (_sigmoid(g[:batch]) - 1)
        else:
            slope = -slope
        back = slope[:, None] * net.out[:-1] * (h[:, :-1] > 0)
        for w, m, gradient in zip(net[2:], moments, (x.T @ back + 1e-4 * net.hidden, back.sum(0), h.T @ slope)):
            m[0] += 0.1 * (gradient - m[0])
            m[1] += 0.001 * (gradient**2 - m[1])
            w -= 0.005 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return net


def class_prior(trusted: np.ndarray, web: np.ndarray) -> float:
    """The share of good texts on the web, from scores of texts that the scorer was not fitted on.

    Above any threshold there is at least that share of the web's texts as of trusted ones,
    times the prior. The least such ratio, where few bad texts are left, bounds it most closely.
    Thresholds that leave few texts are held back by their sampling error. Two standard errors
    are taken off in the end: with too high a prior whole kinds of bad texts would pass for
    good, while a prior slightly too low changes little.
    """
    cuts = np.unique(np.quantile(np.r_[trusted, web], np.linspace(0, 1, 400)))
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts) / len(s)
    p, u = above(trusted), above(web)
    error = (np.log(400) / 2) ** 0.5 * (len(trusted) ** -0.5 + len(web) ** -0.5)
    best = np.argmin((u + error) / np.maximum(p, 1e-9))
    p, u = max(p[best], 1e-9), u[best]
    deviation = (u * (1 - u) / len(web) + (u / p) ** 2 * p * (1 - p) / len(trusted)) ** 0.5 / p
    return float(np.clip(u / p - 2 * deviation, 0.01, 0.99))


class QualityModel:
    """A fitted network and the class prior that it was trained with."""

    def __init__(self, network: Network | None, prior: float):
        self.network, self.prior = network, prior

    def score(self, docs: DataFrame, name: str = "score", text: str = "text") -> DataFrame:
        """`docs` with the probability, from 0 to 1, that each whole text is a good one.

        A null text scores as an empty one. All columns stay, except one that is called `name`.
        """
        names, network = docs.columns, self.network
        if network is None:
            return docs.drop(name).withColumn(name, F.lit(0.0))
        at = names.index(text)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [_sigmoid(network.logits(text_features(part))) for _, part in slices(batch.column(at))]
                scores = pa.array(np.concatenate([*found, np.zeros(0)]))
                yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

        own = docs.toDF(*[f"own_{i}" for i in range(len(names))])  # so that no name clashes
        out = own.mapInArrow(scored, StructType([*own.schema, StructField("score", DoubleType())]))
        return out.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(names) if c != name], F.col("score").alias(name))


def _sampled_features(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features of `texts`, and whether each is kept for the class prior."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, part in slices(batch.column(0)):
                x = pa.array(text_features(part).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([x, batch.column(1).slice(lo, len(part))], ["x", "aside"])

    rows = texts.mapInArrow(featured, StructType([StructField("x", ArrayType(DoubleType())), texts.schema["aside"]])).toArrow()
    return np.array(rows["x"].to_pylist(), float), rows["aside"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 12_000) -> QualityModel:
    """Fit on up to `sample` trusted texts (label 1) and as many unlabelled ones, both with `usable`.

    `labels` has doc_id and quality; label 0 is not looked at. Rows are chosen by a hash of
    doc_id. A quarter of them only serves to estimate the class prior. Without a trusted text
    there is nothing to learn, and the model scores 0 throughout.
    """
    seed = F.xxhash64("doc_id", F.lit(3))
    trusted = labels.where(usable & F.col("doc_id").isNotNull() & (F.col("quality") == 1)).select("doc_id").distinct()
    drawn = trusted.orderBy(seed, "doc_id").limit(sample)  # a bound on what is broadcast
    web = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(4)), "doc_id").limit(sample).distinct()
    rows = F.broadcast(drawn.withColumn("trusted", F.lit(True)).union(web.withColumn("trusted", F.lit(False))))
    texts = staged(docs.select("doc_id", "text").join(rows, "doc_id").select("text", "trusted", (F.pmod(seed, F.lit(4)) == 0).alias("aside")), "quality")
    (p, p_aside), (u, u_aside) = (_sampled_features(texts.where(F.col("trusted") == t).select("text", "aside")) for t in (True, False))
    if not len(p):
        return QualityModel(None, 0.0)
    if min(p_aside.sum(), u_aside.sum(), (~p_aside).sum(), (~u_aside).sum()) == 0:
        p_aside, u_aside = np.arange(len(p)) >= 0, np.arange(len(u)) >= 0  # too few to set any aside
        first = fit_network(p, u, 0.5)
    else:
        first = fit_network(p[~p_aside], u[~u_aside], 0.5)
    prior = class_prior(first.logits(p[p_aside]), first.logits(u[u_aside]))
    return QualityModel(fit_network(p, u, prior), prior)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths; a score from 0.3 on is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
