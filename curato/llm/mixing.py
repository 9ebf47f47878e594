"""Mix sources to target shares by dependent rounding of copies.

Every document of a source should be taken equally often, say 1.4 times: once surely,
and 0.4 of a copy stays to be rounded. Two documents with such a rest play it out: words
move from one to the other until one rest is either nothing or a full copy, at odds that
leave each document's expected copies as they were. The source's total never changes, so
it ends within half a document of its target. Blocks of about `block` documents each
settle all but one rest, and those are combined likewise, level by level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm.staging import staged
from curato.operators.windows import row_number_global
from curato.session import read_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """source, source_size, target and n (its documents) from rows of (source, size).

    The sources, in code point order with null last, weigh `weights`, repeating, and share
    the sum of all sizes. No target exceeds `most` times its source's size; what is cut off
    is shared again by weight until none does.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    ranked = row_number_global(totals, [F.col("source").asc_nulls_last()], col="rank", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = staged(ranked.select("source", "source_size", "n", weight.alias("weight")), "sources")
    bound, share, above = most * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * share > bound
        now = ranked.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, bound)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count(F.when(full, 1)).alias("above"),
        ).first()
        if now["above"] == above or not now["open"]:
            break
        above, share = now["above"], (now["all"] - (now["full"] or 0)) / now["open"]
    return ranked.select("source", "source_size", "n", F.least(F.col("weight") * share, bound).alias("target"))


def _settle(units: Column, seed: int) -> Column:
    """Play out the rests of `units` (size, id, rest) one after the other, long documents first.

    Gives `done`, the units whose rest is 0 or their size, and `left`, the one that stays open.
    """

    def step(state: Column, b: Column) -> Column:
        a, done = state["left"], state["done"]
        to_a, to_b = F.least(a["size"] - a["rest"], b["rest"]), F.least(a["rest"], b["size"] - b["rest"])
        draw = F.pmod(F.xxhash64(a["id"], b["id"], b["size"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        unit = lambda u, rest: F.struct(u["size"].alias("size"), u["id"].alias("id"), rest.alias("rest"))
        pair = lambda closed, left: F.struct(F.concat(done, F.array(closed)).alias("done"), left.alias("left"))
        none, full = (lambda u: F.lit(0.0)), (lambda u: u["size"])
        gives_a = F.when(a["size"] - a["rest"] <= b["rest"], pair(unit(a, full(a)), unit(b, b["rest"] - to_a))).otherwise(
            pair(unit(b, none(b)), unit(a, a["rest"] + to_a)))
        gives_b = F.when(a["rest"] <= b["size"] - b["rest"], pair(unit(a, none(a)), unit(b, b["rest"] + to_b))).otherwise(
            pair(unit(b, full(b)), unit(a, a["rest"] - to_b)))
        return F.when(draw * (to_a + to_b) < to_b, gives_a).otherwise(gives_b)

    start = F.struct(F.slice(units, 1, 0).alias("done"), units[0].alias("left"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, step)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 7, block: int = 128
) -> DataFrame:
    """One row per row of `docs`: doc_id, text_hash, size (words), source, source_size, target, copies.

    A null text has size 0 and is never taken; a null source is a source of its own. Repeated
    rows are mixed as separate documents. The same input and seed give the same copies.
    Other columns are not read.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", size.alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, most), "targets")
    per = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        F.struct("doc_id", "text_hash").alias("id"), F.col("size").cast("double").alias("size"), F.col("d.source").alias("source"),
        "source_size", "target", F.floor(per).alias("sure"), ((per - F.floor(per)) * F.col("size")).alias("rest"),
        F.floor(F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 40)) * F.ceil(F.col("n") / block) / (1 << 40)).alias("block"),
    )
    key = ["source", "source_size", "target", "sure"]
    settled = [known.where(F.col("rest") <= 0).select(*key, "id", "size", F.lit(0.0).alias("rest"))]
    open_, largest = known.where(F.col("rest") > 0), targets.agg(F.max("n")).first()[0] or 0
    levels = 1 + max(0, math.ceil(math.log(max(1, math.ceil(largest / block)), block)))
    for level in range(levels):
        last = level == levels - 1
        groups = open_.groupBy(*key, "block").agg(F.sort_array(F.collect_list(F.struct("size", "id", "rest")), asc=False).alias("units"))
        played = staged(groups.select(*key, "block", _settle(F.col("units"), seed + level).alias("s")), "rounding")
        settled.append(played.select(*key, F.inline("s.done")).select(*key, "id", "size", "rest"))
        open_ = played.select(*key, F.floor(F.col("block") / block).alias("block"), "s.left.*")
        if last:
            whole = F.when(F.col("rest") * 2 >= F.col("size"), F.col("size")).otherwise(0.0)
            settled.append(open_.select(*key, "id", "size", whole.alias("rest")))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select(
        "id.doc_id", "id.text_hash", F.col("size").cast("long").alias("size"), "source", "source_size", "target",
        (F.col("sure") + F.when(F.col("rest") > 0, 1).otherwise(0)).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of `docs`, each as many times as it is taken."""
    key = F.xxhash64("doc_id", "text_hash", "source").alias("key")
    plan = mix_sources(docs, weights, most, seed).where("copies > 0").groupBy(key, "text_hash").agg(F.sum("copies").alias("copies"))
    text = F.xxhash64("text")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text, "source").alias("key"), text.alias("text_hash"))
    taken = rows.join(plan, ["key", "text_hash"]).dropDuplicates(["key", "text_hash"])  # repeated rows share a plan
    copies = taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return copies.select(*[F.col("row")[n].alias(n) for n in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
