"""Spread documents over shards of equal row counts, keeping linked documents together.

Documents with equal texts are linked. Each starts in a shard drawn from its id, and a group
gathers in the shard that holds most of it. As equal texts are all linked with each other, one
round settles that: in a second one no document would move. Where a shard has no room for a
group, the group goes on to another that has. Documents without links then fill what is
left, so all counts come out at most one apart. Only counts are planned, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm.staging import staged
from curato.operators.windows import row_number_global
from curato.session import read_table

#: Groups of over 1 / _LARGE of a shard are placed one by one, smaller ones in `_BINS` lots per shard.
_LARGE, _BINS = 8, 256


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), at.cast("int"))


def gather(groups: DataFrame, quota: int) -> DataFrame:
    """Give rows of (link, origin, n) the `home` of their group, the shard where most of it
    starts, and its `lot`, which is 0 for a large group."""
    leader = groups.groupBy("link").agg(
        F.max(F.struct("n", F.xxhash64("link", "origin"), "origin"))["origin"].alias("home"), F.sum("n").alias("all"))
    lot = F.when(F.col("all") * _LARGE > quota, 0).otherwise(F.pmod(F.xxhash64("link", F.lit(1)), F.lit(_BINS)) + 1)
    return groups.join(leader.where("all > 1").select("link", "home", lot.cast("int").alias("lot")), "link")


def plan(lots: list[tuple[int, int, bool]], quota: list[int]) -> list[tuple[int, int, int]]:
    """Place lots of (home, rows, large), given in the order of their rows, into shards with room
    for `quota` rows. Returns (first row, shard, first slot) of each run of rows.

    A lot is only divided if no shard has room for all of it, and then fills one shard after
    another. Each division fills a shard, so there are fewer of them than shards. Rows whose
    home is no shard come last and fill all gaps.
    """
    room, parts, begin = list(quota), [], 0
    waiting = []
    for home, n, large in lots:
        waiting.append((home == len(quota), not large, -n if large else 0, begin, home, n))
        begin += n

    def put(at: int, shard: int, n: int) -> None:
        parts.append((at, shard, n))
        room[shard] -= n

    def roomiest() -> int:
        return max(range(len(room)), key=room.__getitem__)

    def divide(at: int, n: int) -> None:
        while n:
            goal = roomiest()
            took = min(n, room[goal])
            put(at, goal, took)
            at, n = at + took, n - took

    moving = []
    for single, small, _, at, home, n in sorted(waiting):
        if not single and room[home] >= n:
            put(at, home, n)
        elif small:
            moving.append((at, n, single))
        else:
            divide(at, n)
    divided, goal = [], 0
    for at, n, single in moving:
        if room[goal] < n:
            goal = roomiest()
        if single or room[goal] < n:
            divided.append((at, n))
        else:
            put(at, goal, n)
    for at, n in divided:
        divide(at, n)

    used, runs = [0] * len(quota), []
    for at, shard, n in sorted(parts):
        if not runs or runs[-1][1] != shard:
            runs.append((at, shard, used[shard]))
        used[shard] += n
    return runs or [(0, 0, 0)]


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, law ('rows'), shard, slot and grown_shard (null under this law).

    Size is the text's UTF-8 bytes plus 8. Null and empty texts are equal to each other and
    have checksum 0. Repeated rows are separate documents. A group too large for one shard
    fills one and goes on in the next. Other columns are not read.
    """
    link = F.xxhash64(F.coalesce("text", F.lit("")), F.lit(shards))
    rows = staged(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), link.alias("link"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("origin"),
    ), "sizes")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    groups = rows.groupBy("link", "origin").agg(F.count(F.lit(1)).alias("n"))
    placed = staged(gather(groups, quota[-1]), "links")
    large = F.when(F.col("lot") == 0, F.col("link"))
    lots = placed.groupBy("home", "lot", large.alias("large")).agg(F.sum("n").alias("n")).collect()
    lots = sorted((r.home, r.lot, r.large or 0, r.n) for r in lots)
    single = total - sum(n for *_, n in lots)
    runs = plan([(home, n, lot == 0) for home, lot, _, n in lots] + [(shards, single, False)] * (single > 0), quota)

    rows = rows.join(placed.drop("n"), ["link", "origin"], "left").withColumn("home", F.coalesce("home", F.lit(shards)))
    order = [F.col(c) for c in ("home", "lot", "link", "doc_id", "text_crc32", "size")]
    begin, shard, slot = map(list, zip(*runs))
    run = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in begin]), lambda b: b <= F.col("at")))
    sized = row_number_global(rows, order, col="at", start=0).withColumn("run", run)
    return sized.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), _pick(shard, F.col("run")).cast("int").alias("shard"),
        (F.col("at") - _pick(begin, F.col("run")) + _pick(slot, F.col("run"))).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt out to 24 shards of equal row counts, equal texts together."""
    return shard_documents(read_table(spark, data_dir, "documents"))
