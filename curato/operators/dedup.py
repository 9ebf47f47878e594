"""Deduplication steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep any one row per key; null keys form one group."""
    return df.dropDuplicates(list(keys))


def dedup_by_priority(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under `order`, which should be a total order.

    Written as `row_number() == 1`, which Spark plans with a group limit before
    the shuffle, so a key holding many rows is reduced on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dedup_rn", F.row_number().over(w)).where(F.col("_dedup_rn") == 1).drop("_dedup_rn")
