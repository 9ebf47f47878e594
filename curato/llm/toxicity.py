"""Toxicity scores from gradient-boosted trees over a few dense features per text.

The lexicon is learned: words, and beginnings of words, that are far more frequent in
toxic training texts. Features are how densely and how strongly a text uses it, how close
that is to words that address someone, and how a text shouts, exclaims and hides words
behind symbols. The trees' margin is calibrated by isotonic regression on rows they did not see.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from curato.llm.staging import staged
from curato.session import read_table

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos ti usted ustedes vosotros".split())
#: Common insults that count before anything is learned.
INSULTS = (
    "idiot moron stupid dumb loser scum trash garbage clown pathetic worthless disgusting jerk imbecile "
    "dumm trottel arschloch abschaum imbécile connard ordure débile idiota estúpido imbécil basura"
).split()
#: Symbols that stand in for letters.
SYMBOLS = str.maketrans("013457@$!|", "oieastasil")
_WORD = re.compile(r"[^\W_]+(?:[*@$!|.\-_0-9]+[^\W_]+)*")
_PLAIN = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5)


class Lexicon(dict):
    """Weight of each word: its own, that of its known beginning, or 0. Filled as words are met."""

    def __init__(self, terms: dict[str, float], room: int = 200_000):
        super().__init__()
        self._terms, self._room = terms, room

    def __missing__(self, word: str) -> float:
        terms = self._terms
        weight = terms.get(word) or max(terms.get(word[:n] + "*", 0.0) if len(word) >= n else 0.0 for n in _STEMS)
        if len(self) >= self._room:
            self.clear()
        if len(word) <= 40:
            self[word] = weight
        return weight

    def features(self, text: str) -> list[float]:
        low = text.lower()
        words = _PLAIN.findall(low)
        n, chars = max(len(words), 1), max(len(text), 1)
        weights = list(map(self.__getitem__, words))
        hits = [i for i, w in enumerate(weights) if w] if any(weights) else []
        near = sum(1 for i in hits if not SECOND_PERSON.isdisjoint(words[max(0, i - 4) : i + 5]))
        hidden = 0
        if any(c in low for c in "@$!|*") or any(c.isdigit() for c in low):
            for word in _WORD.findall(low):
                if not word.isalpha():
                    bare = "".join(c for c in word.translate(SYMBOLS) if c.isalpha())
                    hidden += bool(self[bare])
        upper = sum(map(str.isupper, text))
        loud = {w.lower() for w in _PLAIN.findall(text) if w.isupper()} if hits and upper else ()
        shouted = sum(words[i] in loud for i in hits)
        return [
            math.log1p(len(hits)), len(hits) / n, sum(weights) / n, max(weights, default=0.0), len({words[i] for i in hits}) / (1 + len(hits)),
            near / n, math.log1p(near), upper / chars, shouted / n, text.count("!") / chars, text.count("?") / chars,
            math.log1p(hidden), hidden / n, math.log1p(len(words)),
        ]


def _terms(text: str) -> set[str]:
    words = set(_PLAIN.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in _STEMS if len(w) >= n}


def learn_lexicon(texts: DataFrame, size: int = 400) -> dict[str, float]:
    """The `size` terms that tell most of label 1, from rows of (text, label)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                seen[int(label.as_py())].update(_terms(text.as_py() or ""))
        terms = [*seen[0].keys() | seen[1].keys()]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)], ["term", "clean", "toxic"])

    total = {int(r["label"]): r["count"] for r in texts.groupBy("label").count().collect()}
    found = texts.select("text", "label").mapInArrow(counted, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (total.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (total.get(0, 0) + 1))
    best = found.where("toxic >= 3").withColumn("odds", odds).where("odds > 2")
    return {r["term"]: r["odds"] for r in best.orderBy(F.desc(F.col("odds") * F.col("toxic")), "term").limit(size).collect()}


class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibration."""

    def __init__(self, lexicon: dict[str, float], trees: Model | None, curve: Model | None):
        self.lexicon, self.trees, self.curve = lexicon, trees, curve

    def featured(self, docs: DataFrame, name: str, text: str = "text") -> DataFrame:
        lexicon, at = self.lexicon, docs.columns.index(text)

        def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = Lexicon(lexicon)
            for batch in batches:
                for lo in range(0, batch.num_rows, 1000):
                    part = batch.slice(lo, 1000)
                    rows = pa.array([weights.features(v.as_py() or "") for v in part.column(at)], pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, rows], [*batch.schema.names, name])

        return docs.mapInArrow(computed, StructType([*docs.schema, StructField(name, ArrayType(DoubleType()))]))

    def margin(self, docs: DataFrame, features: str, name: str) -> DataFrame:
        """Add the trees' probability of label 1."""
        scored = self.trees.transform(docs.withColumn(self.trees.getFeaturesCol(), array_to_vector(features)))
        return scored.withColumn(name, vector_to_array(self.trees.getProbabilityCol())[1])

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """`docs` with all of its columns and the score, from 0 to 1, of every whole text.

        A null text scores as an empty one.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(0.0))
        names = docs.columns
        docs = docs.toDF(*[f"own_{i}" for i in range(len(names))])  # so that no name clashes
        features = self.featured(docs, "features", f"own_{names.index('text')}")
        out = self.curve.transform(self.margin(features, "features", "toxicity_margin"))
        # Calibration makes steps; a thousandth of the margin keeps the order within one.
        score = 0.999 * F.least(F.greatest(F.col(self.curve.getPredictionCol()), F.lit(0.0)), F.lit(1.0)) + 0.001 * F.col("toxicity_margin")
        return out.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(names) if c != name], score.alias(name))


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 12_000) -> ToxicityModel:
    """Fit on up to `sample` labelled rows, chosen by a hash of doc_id among those with `usable`.

    `labels` has doc_id and toxic; a document labelled twice counts as toxic if either says so.
    Three quarters train the lexicon and the trees, one quarter the calibration. Without both
    labels among them there is nothing to tell apart, and the model scores 0 throughout.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)  # a bound on what is broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = staged(rows.select("text", F.col("label").cast("double").alias("label"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("held")), "labelled")
    if rows.where("not held").select("label").distinct().count() < 2:
        return ToxicityModel({}, None, None)
    model = ToxicityModel(dict.fromkeys(INSULTS, 3.0) | learn_lexicon(rows.where("not held")), None, None)
    data = staged(model.featured(rows, "x").select("x", "label", "held").coalesce(4), "features")
    boosted = GBTClassifier(
        featuresCol="toxicity_input", labelCol="label", predictionCol="toxicity_class",
        maxDepth=3, maxIter=20, stepSize=0.2, minInstancesPerNode=2, seed=1)
    model.trees = boosted.fit(data.where("not held").select(array_to_vector("x").alias("toxicity_input"), "label"))
    rest = data.where("held")
    held = model.margin(rest if not rest.isEmpty() else data, "x", "toxicity_margin").select("toxicity_margin", "label")
    model.curve = IsotonicRegression(featuresCol="toxicity_margin", labelCol="label", predictionCol="toxicity_calibrated").fit(held)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents that is kept for testing: crc32 of the id, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = model.score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
