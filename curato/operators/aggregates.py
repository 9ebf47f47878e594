"""Aggregation and statistics steps. All use partial (map-side) aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_group_metrics(df: DataFrame, keys: Sequence[str | Column], col: str, prefix: str = "") -> DataFrame:
    """Row count plus sum, mean, min and max of `col` (nulls ignored) per group."""
    c = F.col(col)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}txn_count"),
        F.sum(c).alias(f"{prefix}total_amt"),
        F.avg(c).alias(f"{prefix}avg_amt"),
        F.min(c).alias(f"{prefix}min_amt"),
        F.max(c).alias(f"{prefix}max_amt"),
    )


def agg_rollup(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], gid: str = "gid") -> DataFrame:
    """Subtotals along the key hierarchy and a grand total, with `grouping_id` telling
    a subtotal's null from a real null key."""
    return df.rollup(*keys).agg(F.grouping_id().cast("int").alias(gid), *aggs)


def agg_cube(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], gid: str = "gid") -> DataFrame:
    """Subtotals for every subset of the keys, with `grouping_id`."""
    return df.cube(*keys).agg(F.grouping_id().cast("int").alias(gid), *aggs)


def agg_pivot(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg: Column) -> DataFrame:
    """Values of `col` as columns; listing them saves Spark a distinct-values scan."""
    return df.groupBy(*keys).pivot(col, list(values)).agg(agg)


def agg_collect_set(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Ascending array of distinct non-null values per group (empty when none)."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(col)).alias(out))


def frequent_values(df: DataFrame, col: str, min_count: int, out_count: str = "cnt") -> DataFrame:
    """Values occurring more than `min_count` times, exactly."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out_count)).where(F.col(out_count) > min_count)


def frequent_items(df: DataFrame, cols: Sequence[str], support: float) -> DataFrame:
    """Approximate heavy hitters as (column_name, value) rows.

    Every value above `support` is reported; some below may be too. The sketch
    is a distributed aggregate whose size is bounded by 1/support per column.
    """
    row = df.stat.freqItems(list(cols), support)
    parts = [
        row.select(F.lit(c).alias("column_name"), F.explode(F.col(f"{c}_freqItems")).alias("value"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).select("column_name", F.col("value").cast("string").alias("value"))


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of one column in one typed aggregate."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias(f"min_{col}"),
        F.max(c).alias(f"max_{col}"),
    )


def summary_quantiles(df: DataFrame, col: str, ps: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) as (p, value) rows."""
    arr = df.agg(F.percentile_approx(col, list(ps), accuracy).alias("_q"))
    return arr.select(
        F.posexplode("_q").alias("_i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"), "value")


def stat_corr_cov(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pair count, Pearson correlation and sample covariance in one aggregate.

    The correlation is null when a variance is zero or there are fewer than 2 pairs.
    """
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
        F.col("cov") / (F.col("_sx") * F.col("_sy")),
    )
    return stats.select("n", corr.alias("corr"), F.when(F.col("n") >= 2, F.col("cov")).alias("cov"))


def word_count(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Occurrences of each token split on a literal separator, case-sensitively."""
    from curato.functions.text import split_plain

    return (
        df.where(F.col(col).isNotNull())
        .select(F.explode(split_plain(F.col(col), sep)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def agg_global(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Whole-table aggregates (count, sum, min, max, ...) in one pass."""
    return df.agg(*aggs)


def agg_group_count(df: DataFrame, keys: Sequence[str], col: str | None = None, out: str = "cnt") -> DataFrame:
    """Rows per group, or non-null values of `col` per group."""
    counted = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(counted.alias(out))


def agg_count_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str = "distinct_cnt") -> DataFrame:
    """Exact distinct count of `col` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def agg_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], condition: Column | str) -> DataFrame:
    """Groups whose aggregates satisfy `condition`."""
    return df.groupBy(*keys).agg(*aggs).where(condition)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of several columns in one typed aggregate,
    as one row per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).cast("double").alias(f"lo{i}"), F.max(x).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def stat_corr(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation; null (not an error) for a constant column or under 2 pairs."""
    return stat_corr_cov(df, a, b).select("corr")


def stat_cov(df: DataFrame, a: str, b: str) -> DataFrame:
    """Sample covariance of the non-null pairs."""
    return stat_corr_cov(df, a, b).select("cov")
