"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are reduced to a small bidiagonal matrix B with X V = U B. Every step
multiplies by X and by its transpose in one pass over the rows, and the singular values of
B give the components and their deviations. The covariance matrix is never built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from curato.llm.staging import staged
from curato.session import read_table

#: Entries are kept to 1/1024. The shift keeps usual ones positive.
SCALE, SHIFT = 1024, 100_000
_BLOCK = 4096
#: A step shorter than this share of the largest has only rounding errors in it.
_NOTHING = 1e-10


def grid(vector: str = "embedding") -> Column:
    """Entries as whole numbers, so that their sums are exact."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double")) + F.lit(SHIFT))


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all of its entries are finite (and below 2^31 in size)."""
    return F.coalesce(~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= float(2**31))), F.lit(False))


def _vectors(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, dim)


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all blocks of rows of the `size` numbers that `part` makes of each."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block, dim in zip(batch.column(0), batch.column(1).to_pylist()):
                total += part(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, dim))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([size], pa.int32())], ["block", "dim"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float64).reshape(-1, size).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = blocks.select("block", "dim").mapInArrow(summed, "block binary, dim int").repartition(1)  # one short row of each task
    return np.frombuffer(parts.mapInArrow(added, "total binary").first()["total"], np.float64)


def _cleared(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """`v` without its share in the orthonormal rows of `basis`; the second round removes what rounding left."""
    for _ in range(2):
        v = v - basis.T @ (basis @ v)
    return v


def bidiagonalise(blocks: DataFrame, dim: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """(V, B) with X V = U B for the rows X in `blocks`: V has a right vector per row, B is upper bidiagonal.

    A left vector u has an entry for every row of the data. It is never stored: u = X p, and
    the short p is kept instead, so each pass needs only the rows. Both sides are fully
    reorthogonalised. Where a direction has no variance, or the rows have no more directions
    to tell from those known, the next right vector is a random one.
    """
    rng = np.random.default_rng(11)
    rights, shorts, backs = np.zeros((0, dim)), np.zeros((0, dim)), np.zeros((0, dim))  # v, p and X'u of each step
    bidiagonal, beta, largest = np.zeros((steps, steps)), 0.0, 0.0
    v = rng.normal(size=dim)
    v /= np.linalg.norm(v)
    for j in range(steps):
        p = v - beta * shorts[-1] if j else v

        def products(x: np.ndarray, p: np.ndarray = p) -> np.ndarray:
            u = x @ p
            return np.r_[u @ x, u @ u]

        found = _total(blocks, products, dim + 1)
        back, square = found[:-1], found[-1]
        # X'u also tells u's share in each earlier left vector X p: it is p'X'u.
        share = shorts @ back
        p, back, alpha = p - share @ shorts, back - share @ backs, max(square - share @ share, 0.0) ** 0.5
        largest = max(largest, alpha)
        if alpha > _NOTHING * largest:
            p, back = p / alpha, back / alpha
        else:
            p, back, alpha = np.zeros(dim), np.zeros(dim), 0.0
        rights, shorts, backs = np.vstack([rights, v]), np.vstack([shorts, p]), np.vstack([backs, back])
        bidiagonal[j, j] = alpha
        if j + 1 < steps:
            v = _cleared(back - alpha * v, rights)
            beta = float(np.linalg.norm(v))
            largest = max(largest, beta)
            if beta <= _NOTHING * largest:
                v, beta = _cleared(rng.normal(size=dim), rights), 0.0
            v /= np.linalg.norm(v)
            bidiagonal[j, j + 1] = beta
    return rights, bidiagonal


class Whitening:
    """Fitted components. `n` and `sums` describe the fit list. Each component has, by falling
    variance, a direction, its variance and the share of all variance that it explains.
    `identity_error` is the largest entry of the whitened fit list's covariance minus the identity."""

    def __init__(self, n: int, sums: list[int], directions: np.ndarray, variances: np.ndarray, total: float):
        self.n, self.sums, self.directions, self.variances = n, sums, directions, variances
        self.explained = variances / total if total else variances
        self.mean = np.array([s / n for s in sums], float)
        self.turn = (directions / np.sqrt(variances)[:, None]).T
        self.identity_error = 0.0

    def measure(self, blocks: DataFrame) -> None:
        """Set `identity_error` from the rows in `blocks`."""
        k, turn = len(self.variances), self.turn

        def moments(x: np.ndarray) -> np.ndarray:
            z = x @ turn
            return np.r_[(z.T @ z).ravel(), z.sum(0)]

        found = _total(blocks, moments, k * k + k) / self.n
        covariance = found[: k * k].reshape(k, k) - np.outer(found[k * k :], found[k * k :])
        self.identity_error = float(np.abs(covariance - np.eye(k)).max())

    def transform(self, vectors: DataFrame, name: str = "whitened", vector: str = "embedding") -> DataFrame:
        """`vectors` and their whitened form, an array with an entry per component.

        It is null where the vector took no part in the fit. All columns stay, except one
        that is called `name`.
        """
        names, dim, mean, turn = vectors.columns, len(self.mean), self.mean, self.turn
        own = f"own_{names.index(vector)}"
        rows = vectors.toDF(*[f"own_{i}" for i in range(len(names))])  # so that no name clashes
        rows = rows.withColumn("whole", F.when(usable(own) & (F.size(own) == dim), grid(own)))

        def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = batch.column(len(names))
                z = (_vectors(whole.drop_null(), dim) - mean) @ turn
                at = np.cumsum(whole.is_valid().to_numpy(zero_copy_only=False)) - 1
                out = pa.array([*z], pa.list_(pa.float64())).take(pa.array(at, mask=whole.is_null().to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], out], [*batch.schema.names[:-1], "whitened"])

        out = rows.mapInArrow(whitened, StructType([*rows.drop("whole").schema, StructField("whitened", ArrayType(DoubleType()))]))
        return out.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(names) if c != name], F.col("whitened").alias(name))


def fit(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening | None:
    """Components of all usable vectors, as whole numbers of the grid; None if there are none.

    Null vectors, those with a null or non-finite entry and those of another length than most
    take no part. Repeated rows count as often as they come. There are as many passes over the
    rows as dimensions, which gives every component to double precision however alike the
    variances are. Directions without variance make no component, so fewer than `components`
    may come back.
    """
    valid = vectors.where(usable(vector) & (F.size(vector) > 0)).select(grid(vector).alias("whole"))
    lengths = valid.groupBy(F.size("whole").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if lengths is None:
        return None
    dim, n = lengths["dim"], lengths["count"]
    valid = valid.where(F.size("whole") == dim)
    sums = list(valid.select(*[F.sum(F.col("whole")[i]) for i in range(dim)]).first())
    mean = np.array([s / n for s in sums])

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, _BLOCK):
                x = _vectors(batch.column(0).slice(lo, _BLOCK), dim) - mean
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()), pa.array([dim], pa.int32()), pa.array([float((x * x).sum())])], ["block", "dim", "squares"])

    blocks = staged(valid.mapInArrow(centred, "block binary, dim int, squares double"), "centred")
    rights, bidiagonal = bidiagonalise(blocks, dim, min(dim, n))
    _, deviations, turned = np.linalg.svd(bidiagonal)
    held = (deviations > _NOTHING * deviations[0])[:components].sum() if deviations[0] > 0 else 0
    total = blocks.agg(F.sum("squares")).first()[0] / n
    found = Whitening(n, sums, (turned @ rights)[:held], deviations[:held] ** 2 / n, total)
    if held:
        found.measure(blocks)
    return found


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's whitened value on each of the first 8 components.

    `deviation` is n^2 times the squared distance from the mean, an exact whole number. It is
    null beyond the range of a long; `exact_deviation` still has it then.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    off = F.zip_with(grid(), F.lit(model.sums).cast("array<bigint>"), lambda x, s: (F.lit(model.n) * x - s).cast("decimal(19,0)"))
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    rows = model.transform(vectors).where("whitened is not null").withColumn("exact", squares)
    return rows.select("vec_id", "exact", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("exact").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.lit(model.explained.tolist()).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        F.col("exact").alias("exact_deviation"),
    )
