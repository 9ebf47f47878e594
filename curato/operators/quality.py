"""Data-quality measures and gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quality_percentages(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Per column: uniqueness (100 x distinct / non-null) and completeness
    (100 x non-null / rows), plus an 'overall' row of their unweighted means.

    One aggregate pass computes every figure; NaN counts as missing.
    """
    names = list(names or cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(c)
        present = col.isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            present = present & ~F.isnan(col)
        aggs.append(F.count_if(present).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.when(present, col)).alias(f"_nd{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, name in enumerate(names):
        nn, nd, total = F.col(f"_nn{i}"), F.col(f"_nd{i}"), F.col("_rows")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(nn > 0, F.lit(100.0) * nd / nn).alias("uniqueness_pct"),
                F.when(total > 0, F.lit(100.0) * nn / total).alias("completeness_pct"),
            )
        )
    per_col = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    overall = per_col.agg(
        F.lit("overall").alias("column_name"),
        F.avg("uniqueness_pct").alias("uniqueness_pct"),
        F.avg("completeness_pct").alias("completeness_pct"),
    )
    return per_col.unionByName(overall)


def uniqueness_pct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column 100 x distinct / non-null values, and their unweighted mean as 'overall'."""
    return quality_percentages(df, cols).select("column_name", "uniqueness_pct")


def completeness_pct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column 100 x non-null values / rows, and their unweighted mean as 'overall'."""
    return quality_percentages(df, cols).select("column_name", "completeness_pct")


def validate_schema(actual: Sequence[str], expected: Sequence[str]) -> str:
    """'valid' when the column names are the same set (any order, case-sensitive)."""
    return "valid" if set(actual) == set(expected) and len(actual) == len(expected) else "invalid"


def assert_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows pass through unchanged; a null in a required column fails the query.

    The check sits in a filter, so column pruning can never drop it.
    """
    bad = None
    for c in cols:
        cond = F.col(c).isNull()
        bad = cond if bad is None else (bad | cond)
    msg = F.lit(f"null in required column(s) {', '.join(cols)}")
    return df.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of nulls per column, in one aggregate."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with copies and surplus (copies - 1)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("surplus", F.col("copies") - 1)
    )
