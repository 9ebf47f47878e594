"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

1. Each text becomes a set of hashed word shingles. Texts with the same set are one class
   from here on, however many there are.
2. A class keeps a few low bits of each of its minima, packed into a signature. Bands of
   whole minima gather candidates; within a bucket, bit counts of two signatures, corrected
   for chance agreement, estimate the similarity. Classes that may be alike form families.
3. Only families fetch their texts again. All members of a family are compared on their
   full sets, in blocks, and links that hold become the groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm.components import connected_components
from curato.llm.staging import staged
from curato.llm.words import gram_hashes, mix, slices, split_words
from curato.session import read_table

#: 16 bands of 3 minima miss a pair at similarity 0.8 with a chance of 1e-5. Its signatures are
#: taken for unlike, at an estimate of `MARGIN` below the similarity asked for, with one of 2e-7.
BANDS, ROWS, BITS, MARGIN = 16, 3, 4, 0.35
_FACTORS = np.random.default_rng(11).integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text: lower-cased runs of `words` words, or the
    whole text as one run if it has fewer; none without words."""
    for _, part in slices(texts):
        w = split_words(part, lower=True)
        grams = gram_hashes(w.hash, words)
        for begin, end in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            if end - begin >= words:
                yield np.unique(grams[begin : end - words + 1])
            else:
                yield gram_hashes(w.hash[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, and of the set: class (its digest), bits and bands."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.arange(0, 64, BITS, dtype=np.uint64)
        for batch in batches:
            sizes, classes, bits, bands = [], [], [], []
            for s in shingle_sets(batch.column(2), words):
                sizes.append(len(s))
                if not len(s):
                    classes.append(None), bits.append(None), bands.append(None)
                    continue
                least = np.concatenate([(s * _FACTORS[i : i + ROWS, None]).min(1) for i in range(0, len(_FACTORS), ROWS)])
                classes.append(np.array([mix(s).sum(), np.bitwise_xor.reduce(s)]).tobytes())
                low = (mix(least) & np.uint64((1 << BITS) - 1)).reshape(-1, len(shift))
                bits.append(np.bitwise_or.reduce(low << shift, axis=1).tobytes())
                mixed = mix(least.reshape(BANDS, ROWS) * np.array([3, 5, 7], np.uint64)).sum(1)
                bands.append(mix(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["doc_id", "text_key", "n_shingles", "class", "bits", "bands"]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "long", "long", "binary", "binary", "array<long>"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(signed, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def _alike(bits: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j > i) of signatures whose corrected agreement is at least `least`, row by row."""
    total, chance = BANDS * ROWS, 2.0**-BITS
    agree = total * (least * (1 - chance) + chance)
    ones = np.uint64(0x1111111111111111)
    for i in range(len(bits) - 1):
        x = bits[i + 1 :] ^ bits[i]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        same = total - np.bitwise_count(x & ones).sum(1)
        yield i, i + 1 + np.flatnonzero(same >= agree)


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect all classes which share a band and may reach `similarity`.

    A bucket gives at most one edge per member, never its pairs. A bucket of more than
    4,096 classes is connected as a whole, which loses nothing: later steps compare fully.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            rest = batch
            if held is not None:
                rest = held if batch is None else pa.concat_tables([held, pa.Table.from_batches([batch])]).combine_chunks()
            elif batch is not None:
                rest = pa.Table.from_batches([batch])
            if rest is None or not rest.num_rows:
                continue
            band = rest.column("band").to_numpy()
            begin = np.flatnonzero(np.r_[True, band[1:] != band[:-1]])
            end = np.r_[begin[1:], len(band)]
            if batch is not None:  # the last bucket may go on in the next batch
                held, begin, end = rest.slice(begin[-1]), begin[:-1], end[:-1]
            several = np.flatnonzero(end - begin > 1)
            names, bits = rest.column("class"), rest.column("bits")
            a: list[int] = []
            b: list[int] = []
            for lo, hi in zip(begin[several].tolist(), end[several].tolist()):
                size = hi - lo
                if size > 4096:
                    a += [lo] * (size - 1)
                    b += range(lo + 1, hi)
                    continue
                data = np.frombuffer(b"".join(bits.slice(lo, size).to_pylist()), np.uint64).reshape(size, -1)
                parent = list(range(size))
                for i, js in _alike(data, similarity - MARGIN):
                    for j in js.tolist():
                        x, y = _find(parent, i), _find(parent, j)
                        parent[max(x, y)] = min(x, y)
                for i in range(size):  # edges to the least class repeat from band to band and merge there
                    if (least := _find(parent, i)) != i:
                        a.append(lo + least)
                        b.append(lo + i)
            yield pa.RecordBatch.from_arrays([_take(names, a), _take(names, b)], ["a", "b"])

    buckets = classes.select("class", "bits", F.explode("bands").alias("band"))
    return buckets.repartition("band").sortWithinPartitions("band", "class").mapInArrow(linked, "a binary, b binary")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _take(column: pa.ChunkedArray, at: list[int]) -> pa.Array:
    taken = column.take(pa.array(at, pa.int64()))
    return taken.combine_chunks() if taken.num_chunks != 1 else taken.chunk(0)


def confirmed_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect what is linked among (family, class, shingles): intersection
    over union of the full sets at least `similarity`.

    A family is cut into blocks of about 1,000; each pair of blocks is one group of rows.
    """
    hundredths = round(similarity * 100)

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class").sort_values("class")
        sizes = rows["shingles"].map(len).to_numpy() // 8
        values = np.frombuffer(b"".join(rows["shingles"]), np.uint64)
        owner = np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        begin = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        count = np.diff(np.r_[begin, len(ranked)])
        place = np.empty(len(values), np.int64)
        place[order] = np.repeat(np.arange(len(begin)), count)
        holders, upto = owner[order], np.cumsum(sizes)
        names, parent = rows["class"].tolist(), list(range(len(rows)))
        for i in np.flatnonzero(rows["block"].to_numpy() == key[1]).tolist():
            mine = place[upto[i] - sizes[i] : upto[i]]
            mine = mine[count[mine] > 1]
            if not len(mine):
                continue
            n = count[mine]
            spread = np.repeat(begin[mine] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            common = np.bincount(holders[spread], minlength=len(rows))
            for j in np.flatnonzero(100 * common >= hundredths * (sizes + sizes[i] - common)).tolist():
                x, y = _find(parent, i), _find(parent, j)
                parent[max(x, y)] = min(x, y)
        edges = [(names[_find(parent, i)], names[i]) for i in range(len(names)) if parent[i] != i]
        return pd.DataFrame(edges, columns=["a", "b"])

    return sets.groupBy("family", "low", "high").applyInPandas(compared, "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id, kept and group for every row of `docs`.

    Two documents are linked when their sets of `words`-word shingles (A-Z folded) overlap by
    at least `similarity` of their union; component_id is the smallest doc_id that links
    reach, kept says whether it is the row's own, and group is the same for linked rows. Texts without words, and null ones, are
    linked with nothing. Rows without an id take part, but only give a component its id if
    no other has one. Other columns are not read.
    """
    signed = staged(signatures(docs, words), "signatures")
    classes = signed.where("class is not null").dropDuplicates(["class"])
    families = connected_components(candidate_links(classes.select("class", "bits", "bands"), similarity))
    families = families.select(F.col("v").alias("class"), F.col("root").alias("family"))
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    picked = classes.select("class", "doc_id", "text_key").join(families, "class").join(blocks, "family")
    picked = staged(picked.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")), "families")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(4), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sets], ["family", "class", "block", "blocks", "shingles"])

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    # Families grow with the corpus: they are merged with the texts at every size, never broadcast.
    texts = texts.join(picked.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    sets = texts.select("family", "class", "block", "blocks", "text").mapInArrow(
        full, "family binary, class binary, block int, blocks int, shingles binary")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sets = sets.select("family", "class", "block", "shingles", others).select(
        "family", "class", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = connected_components(confirmed_links(sets, similarity))

    rows = signed.select("doc_id", "text_key", "n_shingles", "class").join(groups.select(F.col("v").alias("class"), "root"), "class", "left")
    rows = rows.withColumn("root", F.coalesce("root", "class"))
    first = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return rows.join(first, "root", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), F.col("root").alias("group"))


def deduplicate(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """`docs` with one row of each group of near-duplicates, the one with the smallest doc_id.

    Rows without words are linked with nothing and stay, but rows that repeat in doc_id and text go.
    """
    found = near_duplicates(docs, words, similarity).withColumn("key", F.xxhash64("doc_id", "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "text_key")).alias("first")
    stay = found.where("group is not null").groupBy("group").agg(first).select("first.key", "first.text_key")
    stay = stay.union(found.where("group is null").select("key", "text_key").distinct())
    names, text = docs.columns, F.xxhash64("text")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text).alias("key"), text.alias("text_key"))
    return rows.join(stay, ["key", "text_key"]).dropDuplicates(["key", "text_key"]).select(*[F.col("row")[n].alias(n) for n in names])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles, and the one to keep of each."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    return found.drop("text_key", "group")
