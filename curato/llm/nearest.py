"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are put into lists around centroids. A query scans its nearest lists. There, after
a random rotation, the first columns of a vector already tell most of its product: after
each block of columns a test asks whether the rest could still lift the candidate among
the best, and if that is too unlikely the scan of it ends early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.llm.staging import staged
from curato.session import read_table

_SEGMENT = 4096


def _matrix(column: pd.Series, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, dim)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means of the sampled vectors; a centroid that loses all of its vectors stays."""
    rng = np.random.default_rng(5)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        near = (sample @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
        count = np.bincount(near, minlength=lists)
        total = np.zeros_like(centroids)
        np.add.at(total, near, sample)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    return centroids


def scan_list(
    queries: np.ndarray, own: np.ndarray, bound: np.ndarray, vectors: np.ndarray, ids: np.ndarray, block: int = 16, odds: float = 5.0
) -> Iterator[np.ndarray]:
    """For each query the vectors whose product may reach its `bound`.

    `own` are the queries' ids, which are no candidates. The first two blocks of columns are
    taken for all, later ones for what is left. After each, the columns left should go on as
    those seen, whose cosine is c: their product is taken as normal with mean c |q'||x'| and
    deviation |q'||x'| sqrt((1 - c^2) / columns left). A candidate goes when even `odds`
    deviations leave it below the bound.
    """
    dim = vectors.shape[1]
    steps = [*range(min(2 * block, dim), dim, block), dim]
    norm = lambda m: np.sqrt((m**2).sum(1))
    seen, left = ({s: (norm(queries[:, c(s)]), norm(vectors[:, c(s)])) for s in steps} for c in (lambda s: slice(s), lambda s: slice(s, None)))

    def most(product: np.ndarray, s: int, i, j) -> np.ndarray:
        if s == dim:
            return product
        cosine = np.clip(product / np.maximum(seen[s][0][i] * seen[s][1][j], 1e-30), -1, 1)
        return product + left[s][0][i] * left[s][1][j] * (cosine + odds * np.sqrt((1 - cosine**2) / (dim - s)))

    done = steps[0]
    partial = queries[:, :done] @ vectors[:, :done].T
    keep = most(partial, done, (slice(None), None), slice(None)) >= bound[:, None] - 1e-9
    keep &= own[:, None] != ids
    for i, q in enumerate(queries):
        alive = np.flatnonzero(keep[i])
        product, at = partial[i, alive], done
        for s in steps[1:]:
            product = product + vectors[alive, at:s] @ q[at:s]
            still = most(product, s, i, alive) >= bound[i] - 1e-9
            alive, product, at = alive[still], product[still], s
        yield alive


def nearest_vectors(
    vectors: DataFrame, every: int = 20, k: int = 20, probed: float = 0.7, sample: int = 20_000
) -> DataFrame:
    """The `k` nearest rows by inner product of each row whose vec_id is divisible by `every`.

    Returns query_id, rank, vec_id and score (the product of the original vectors in double
    precision), ties by smaller vec_id. The centroids are fitted on up to `sample` rows; all
    rows are in the lists. Vectors that are null, zero or have a null or non-finite component
    take no part, nor do those of another length than most. Repeated rows count once.
    A query scans the share `probed` of the lists, nearest first, and more as long as they hold
    fewer than 10 times `k` rows. Unclustered vectors need a large share.
    """
    spark = vectors.sparkSession
    fine = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = valid.groupBy(F.size("embedding").alias("dim")).count().orderBy(F.desc("count"), "dim").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, total = lengths[0]["dim"], lengths[0]["count"]
    valid = staged(valid.where(F.size("embedding") == dim).dropDuplicates(["vec_id"]), "vectors")
    drawn = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    drawn = drawn["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    lists = max(1, min(max(64, int(total**0.5) // 4), len(drawn) // 10))
    centroids = fit_centroids(drawn, lists)
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(dim, dim)))[0]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, dim)
            near = (x @ centroids.T - (centroids**2).sum(1) / 2).argmax(1) if len(x) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(near, pa.int32()), pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "list", "vector"])

    rows = staged(valid.mapInArrow(listed, "vec_id long, list int, vector binary"), "lists")
    counts = np.zeros(lists, np.int64)
    for r in rows.groupBy("list").count().collect():
        counts[r["list"]] = r["count"]

    # What a query finds among some sampled rows of its lists bounds its k-th best from below. The
    # depth allows for the query itself and for a few candidates that a test may wrongly end.
    known, depth = drawn[:8192], k + k // 2 + 1
    home = (known @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(-1, dim)
            order = np.argsort(-(q @ centroids.T), axis=1, kind="stable")
            held = np.cumsum(counts[order], axis=1)
            wanted = (np.arange(lists) < probed * lists) | (held - counts[order] < 10 * k)
            at, nth = np.nonzero(wanted & (counts[order] > 0))
            scans = np.zeros(wanted.shape, bool)
            np.put_along_axis(scans, order, wanted, axis=1)
            bound = np.full(len(q), -np.inf)
            for lo in range(0, len(q) if len(known) > depth else 0, 512):
                product = np.where(scans[lo : lo + 512][:, home], q[lo : lo + 512] @ known.T, -np.inf)
                bound[lo : lo + 512] = np.partition(product, len(known) - depth, axis=1)[:, len(known) - depth]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(order[at, nth], pa.int32()), batch.column(1).take(pa.array(at)), pa.array(bound[at])],
                ["query_id", "list", "query", "bound"])

    queries = rows.where(F.col("vec_id") % every == 0).select("vec_id", "vector").mapInArrow(probing, "query_id long, list int, query binary, bound double")
    # Long lists are cut into segments of vectors, and their queries into parts, so no group is large.
    pieces = np.ceil(counts / _SEGMENT).astype(int).clip(1).tolist()
    piece = lambda c: F.element_at(F.lit(pieces), c + 1).cast("int")
    spread = lambda c: F.explode(F.sequence(F.lit(0), piece(c) - 1))
    cands = rows.withColumn("seg", F.pmod(F.xxhash64("vec_id"), piece(F.col("list"))).cast("int")).withColumn("part", spread(F.col("list")))
    asks = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), piece(F.col("list"))).cast("int")).withColumn("seg", spread(F.col("list")))

    def scanned(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        q, x = _matrix(asked["query"], dim), _matrix(held["vector"], dim)
        own, ids = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
        bound, turned, out = asked["bound"].to_numpy(), x @ rotation, []
        for lo in range(0, len(q), 256):
            part = slice(lo, lo + 256)
            for i, alive in enumerate(scan_list(q[part] @ rotation, own[part], bound[part], turned, ids), lo):
                score = (x[alive] * q[i]).sum(1)
                best = np.lexsort((ids[alive], -score))[:k]
                out.append((np.full(len(best), own[i]), ids[alive][best], score[best]))
        a, b, c = (np.concatenate(z) for z in zip(*out))
        return pd.DataFrame({"query_id": a, "vec_id": b, "score": c})

    keys = ["list", "seg", "part"]
    found = asks.groupBy(*keys).cogroup(cands.groupBy(*keys)).applyInPandas(scanned, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
