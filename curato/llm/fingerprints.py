"""Winnowed fingerprints of whole texts, and how they stand up to an edit.

A text is read as units: words, longer ones in pieces of up to 12 characters. Hashes of
four successive units are built up by doubling, so neighbours share their work; of every
four successive hashes the least is kept, the rightmost of equals, with its position. Any
passage of seven units that two texts share therefore leaves a common hash in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.session import read_table

_UNIT = r"[^\x20\x09-\x0D]{1,12}"
_PLACE = 29


def _doubled(values: Column, span: int, n: Column, join) -> Column:
    """Join each value with the one `span` places on; `n` is the number of values."""
    left = F.greatest(n - span, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), left), F.slice(values, F.lit(span + 1), left), join)


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add array column `name`: the kept hashes, each with its position in the lower bits,
    counted down from 2^29 - 1 so that the least of equals is the rightmost."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(_UNIT), F.lit(0)), lambda u: F.xxhash64(u))
    df = df.withColumn(name, hashes).withColumn("_n", F.size(name))
    df = df.withColumn("_two", _doubled(F.col(name), 1, F.col("_n"), lambda a, b: F.xxhash64(a, b)))
    four = _doubled(F.col("_two"), 2, F.col("_n") - 1, lambda a, b: F.xxhash64(a, b))
    short = F.when(F.col("_n") > 0, F.array(F.xxhash64(F.col(name)))).otherwise(F.slice(F.col(name), 1, 0))
    grams = F.when(F.col("_n") >= 4, four).otherwise(short)
    placed = F.transform(grams, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 64 - 63 + _PLACE), _PLACE) + (F.lit((1 << _PLACE) - 1) - i))
    df = df.withColumn(name, placed).withColumn("_n", F.size(name))
    df = df.withColumn("_two", _doubled(F.col(name), 1, F.col("_n"), lambda a, b: F.least(a, b)))
    least = _doubled(F.col("_two"), 2, F.col("_n") - 1, lambda a, b: F.least(a, b))
    few = F.when(F.col("_n") > 0, F.array(F.array_min(name))).otherwise(F.col(name))
    return df.withColumn(name, F.array_distinct(F.when(F.col("_n") >= 4, least).otherwise(few))).drop("_n", "_two")


def fingerprint_text(fingerprint: Column) -> Column:
    """Readable form: `hash@position` of each kept hash, in hexadecimal."""
    low = (1 << _PLACE) - 1
    return F.array_join(F.transform(fingerprint, lambda v: F.concat(
        F.hex(F.shiftright(v, _PLACE)), F.lit("@"), F.hex(F.lit(low) - v.bitwiseAND(F.lit(low))))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Common hashes over all hashes of two fingerprints, wherever they stand; 1 if both are empty."""
    x, y = (F.transform(c, lambda v: F.shiftright(v, _PLACE)) for c in (a, b))
    both, all_ = F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))
    return F.when(all_ == 0, F.lit(1.0)).otherwise(both / all_)


def with_next_text(docs: DataFrame, per_range: int = 500) -> DataFrame:
    """doc_id, text and next_text: the text of the next document by doc_id, of the last one the first's.

    Ids are cut into at most 131,072 ranges, each with about `per_range` documents until that
    many are in use. The first document of a range also goes to the range before it, so
    every neighbour is there and texts are shuffled once. The table of first documents has
    one row per range, which bounds what is broadcast.
    """
    seen = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).first()
    low = seen["low"] if seen["low"] is not None else 0
    last = (seen["high"] if seen["high"] is not None else 0) + 1
    ranges = max(1, min(seen["n"] // per_range, 1 << 17))
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(last))
    range_ = F.floor((at - F.lit(low)).cast("double") * ranges / float(last - low + 1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", at.alias("at"), F.xxhash64("text").alias("key"), range_.alias("range"))
    firsts = rows.groupBy("range").agg(F.min(F.struct("at", "key")).alias("first"))
    order = Window.orderBy("range")
    before = F.lag("range").over(order)
    ends = firsts.select("first.at", "first.key", F.coalesce(before, F.max("range").over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"), before.isNull().alias("wraps"))
    own = F.struct(F.col("range"), F.lit(0).alias("extra"))
    extra = F.struct(F.col("before").alias("range"), F.lit(1).alias("extra"))
    dealt = rows.join(F.broadcast(ends), ["at", "key"], "left").select(
        "doc_id", "text", "at", "key", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, extra))).alias("r"))
    follow = Window.partitionBy("range").orderBy("extra", "at", "key")
    return dealt.select("doc_id", "text", "at", "key", "r.range", "r.extra").withColumn(
        "next_text", F.lead("text").over(follow)).where("extra = 0").select("doc_id", "text", "next_text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, whose last half is replaced by as much of
    the next document's beginning, and the likeness to the edited and to the next text.

    A null text is an empty one and has an empty fingerprint. Documents without an id come
    last; rows that share an id are ordered by a hash of their texts. Other columns are not read.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    df = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    df = df.withColumn("edited", F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half)))
    for name, text in (("own", "text"), ("changed", "edited"), ("following", "next_text")):
        df = with_fingerprint(df, F.col(text), name)
    return df.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("own")).alias("fingerprint"), fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with a measure of how well they survive editing."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
