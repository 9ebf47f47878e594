"""Ranking, numbering and neighbour steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.session import ensure_checkpoint_dir


def row_number_global(
    df: DataFrame,
    order: Sequence[Column],
    col: str = "sno",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows `start`, `start`+1, ... in `order` without a one-task window.

    Rows are range-partitioned on the order and sorted within partitions; each
    row's position in its partition plus the running total of the sizes of the
    partitions before it gives its number. The partitioned data is checkpointed
    so both passes see the same partitions; the table of offsets has one row per
    partition, a proven bound, and is broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_gn_pid", F.spark_partition_id())
        .withColumn("_gn_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = staged.groupBy("_gn_pid").agg(F.count(F.lit(1)).alias("_gn_cnt"))
    before = Window.orderBy("_gn_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_gn_pid", F.coalesce(F.sum("_gn_cnt").over(before), F.lit(0)).alias("_gn_off"))
    local = F.col("_gn_mid") - F.shiftleft(F.col("_gn_pid").cast("long"), 33)
    numbered = staged.join(F.broadcast(offsets), "_gn_pid").withColumn(
        col, (F.col("_gn_off") + local + F.lit(start)).cast("long")
    )
    return numbered.drop("_gn_pid", "_gn_mid", "_gn_off")


def row_number_by_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str = "rn") -> DataFrame:
    return df.withColumn(col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def surrogate_key(df: DataFrame, order: Sequence[Column] | None = None, col: str = "sk") -> DataFrame:
    """Unique ids; consecutive from 0 in `order` when given, else only unique."""
    if order:
        return row_number_global(df, order, col=col, start=0)
    return df.withColumn(col, F.monotonically_increasing_id())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, col: str = "rno"
) -> DataFrame:
    """The first `n` rows of each group under `order`, numbered from 1.

    `row_number() <= n` is planned with a group limit before the shuffle, so a
    group holding many rows sends at most `n` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= n)


def nth_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The nth row of each group (not the nth distinct value)."""
    return top_n_per_group(df, keys, order, n, "_nth_rn").where(F.col("_nth_rn") == n).drop("_nth_rn")


def value_ranks(df: DataFrame, col: str, num_partitions: int | None = None) -> DataFrame:
    """Each distinct non-null value of `col` with `rows`, its number of rows, and `below`, that of smaller values.

    `below` + 1 is the value's rank among all rows. Rows are counted per value first, so a value
    that many share is one row from there on. Values are range-partitioned and summed within
    their range; the totals of the ranges before, one row per partition, are broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    staged = counts.repartitionByRange(n, col).withColumn("_vr_pid", F.spark_partition_id()).checkpoint(eager=True)

    def smaller(w):
        return F.coalesce(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = staged.groupBy("_vr_pid").agg(F.sum("rows").alias("rows"))
    before = totals.select("_vr_pid", smaller(Window.orderBy("_vr_pid")).alias("_vr_before"))
    local = staged.withColumn("below", smaller(Window.partitionBy("_vr_pid").orderBy(col)))
    return local.join(F.broadcast(before), "_vr_pid").select(col, "rows", (F.col("below") + F.col("_vr_before")).alias("below"))


def rank_filter(df: DataFrame, order: Sequence[Column], k: int, col: str = "rnk", keys: Sequence[str] = ()) -> DataFrame:
    """Rows ranked up to `k`; ties share a rank and leave gaps.

    Spark keeps only the rows ranked up to `k` of each input partition before it brings them
    together, for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`. For ranks of all rows
    without keys, take `value_ranks`.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(col, F.rank().over(w)).where(F.col(col) <= k)


def dense_rank_filter(
    df: DataFrame, order: Sequence[Column], k: int, col: str = "dense_rnk", keys: Sequence[str] = ()
) -> DataFrame:
    """Rows holding the first `k` distinct values."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(col, F.dense_rank().over(w)).where(F.col(col) <= k)


def lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    col: str,
    offset: int = 1,
    default=None,
    prev_col: str = "prev",
    next_col: str = "next",
) -> DataFrame:
    """Previous and next value of `col` within each group; `default` applies past the edges."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {prev_col: F.lag(col, offset, default).over(w), next_col: F.lead(col, offset, default).over(w)}
    )


def first_last_flags(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str = "position"
) -> DataFrame:
    """'first', 'last' or 'middle' by position in the group; a lone row is 'first'."""
    w = Window.partitionBy(*keys).orderBy(*order)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    return df.withColumn(
        col, F.when(~has_prev, "first").when(~has_next, "last").otherwise("middle")
    )


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Previous and next values of `cols` within each key, safe for very large keys.

    Adds `prev_<c>`, `next_<c>`, `_has_prev` and `_has_next`. `order` must make rows
    unique within a key. A plain `lag` over `partitionBy(keys)` sends every row of a
    key to one task; here rows are range-partitioned on (keys, order), so a key that
    holds a third of the data spans many partitions:

    1. range-partition and sort, tag each row with its partition and position, and
       checkpoint so later passes see the same partitions;
    2. take neighbours within (partition, key), a grouping no larger than a partition;
    3. fix each partition's first and last row from the last row of the previous
       non-empty partition and the first row of the next one, read from a table with
       one row per partition (a proven bound) that is broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    staged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_nb_pid", F.spark_partition_id())
        .withColumn("_nb_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_nb_pid", *keys).orderBy("_nb_mid")
    local = staged.withColumns(
        {
            **{f"_lp_{c}": F.lag(c).over(w) for c in cols},
            **{f"_ln_{c}": F.lead(c).over(w) for c in cols},
            "_l_has_prev": F.lag(F.lit(1)).over(w).isNotNull(),
            "_l_has_next": F.lead(F.lit(1)).over(w).isNotNull(),
        }
    )
    edge_row = F.struct(*[F.col(k).alias(k) for k in keys], *[F.col(c).alias(c) for c in cols])
    edges = staged.groupBy("_nb_pid").agg(
        F.min("_nb_mid").alias("_first_mid"),
        F.max("_nb_mid").alias("_last_mid"),
        F.min_by(edge_row, F.col("_nb_mid")).alias("_first"),
        F.max_by(edge_row, F.col("_nb_mid")).alias("_last"),
    )
    ew = Window.orderBy("_nb_pid")
    edges = edges.select(
        "_nb_pid", "_first_mid", "_last_mid",
        F.lag("_last").over(ew).alias("_before"),
        F.lead("_first").over(ew).alias("_after"),
    )
    joined = local.join(F.broadcast(edges), "_nb_pid")

    def same_key(side: str) -> Column:
        cond = F.col(side).isNotNull()
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"{side}.{k}"))
        return cond

    prev_cross = (F.col("_nb_mid") == F.col("_first_mid")) & same_key("_before")
    next_cross = (F.col("_nb_mid") == F.col("_last_mid")) & same_key("_after")
    out = joined.withColumns(
        {
            **{f"prev_{c}": F.when(prev_cross, F.col(f"_before.{c}")).otherwise(F.col(f"_lp_{c}")) for c in cols},
            **{f"next_{c}": F.when(next_cross, F.col(f"_after.{c}")).otherwise(F.col(f"_ln_{c}")) for c in cols},
            "_has_prev": F.col("_l_has_prev") | prev_cross,
            "_has_next": F.col("_l_has_next") | next_cross,
        }
    )
    helper = ["_nb_pid", "_nb_mid", "_first_mid", "_last_mid", "_before", "_after", "_l_has_prev", "_l_has_next"]
    helper += [f"_lp_{c}" for c in cols] + [f"_ln_{c}" for c in cols]
    return out.drop(*helper)


def purchase_trend(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    col: str,
    prev_col: str = "prev_amt",
    next_col: str = "next_amt",
    out: str = "pattern",
    skew_safe: bool = True,
) -> DataFrame:
    """Label rows 'First Trans', 'Last Trans', or a rise or fall against the previous value.

    Edges are found by position, not by sentinel values, so a real amount equal to a
    sentinel is never mislabelled. A rise includes equality; a missing amount on
    either side gives null. With `skew_safe` the neighbours come from `neighbours`,
    so one very large group never lands in a single task.
    """
    if skew_safe:
        withn = neighbours(df, keys, order, [col]).withColumnsRenamed(
            {f"prev_{col}": prev_col, f"next_{col}": next_col}
        )
    else:
        w = Window.partitionBy(*keys).orderBy(*order)
        withn = df.withColumns(
            {
                prev_col: F.lag(col).over(w),
                next_col: F.lead(col).over(w),
                "_has_prev": F.lag(F.lit(1)).over(w).isNotNull(),
                "_has_next": F.lead(F.lit(1)).over(w).isNotNull(),
            }
        )
    cur, prev = F.col(col), F.col(prev_col)
    label = (
        F.when(~F.col("_has_prev"), "First Trans")
        .when(~F.col("_has_next"), "Last Trans")
        .when(cur >= prev, "Purchase Capacity Increased")
        .when(cur < prev, "Purchase Capacity Decreased")
    )
    return withn.withColumn(out, label).drop("_has_prev", "_has_next")


def validity_ranges(
    df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str] = (), end: str = "end_dt"
) -> DataFrame:
    """End date of each version: the day before the next version's start; null for the last.

    The next start comes from `neighbours`, so a key with very many versions is spread over tasks.
    """
    order = [F.col(start).asc_nulls_first()] + [F.col(t).asc_nulls_first() for t in tiebreak]
    ended = neighbours(df, keys, order, [start]).withColumn(end, F.date_sub(F.col(f"next_{start}"), 1))
    return ended.select(*df.columns, end)
