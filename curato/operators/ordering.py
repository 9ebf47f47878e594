"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort; every key carries its own direction and null placement."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first `k` rows under `order`; planned as a per-partition top-k and a merge,
    never a full sort."""
    return df.orderBy(*order).limit(k)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """`n` rows; deterministic only when an order is given."""
    return (df.orderBy(*order) if order else df).limit(n)
