"""Projection steps: choose, derive, rename, drop, cast and stamp columns."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep `cols` in the given order."""
    return df.select(*cols)


def select_expr(df: DataFrame, *exprs: str) -> DataFrame:
    """Project SQL expressions."""
    return df.selectExpr(*exprs)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns, or overwrite ones of the same name, in a single projection."""
    return df.withColumns(dict(exprs))


def add_audit_columns(
    df: DataFrame,
    source: str,
    as_of: _dt.datetime | None = None,
    source_col: str = "srcsystem",
    date_col: str = "curdt",
    ts_col: str = "curts",
) -> DataFrame:
    """Stamp the source system, load date and load time.

    `as_of` fixes the stamp so reruns are repeatable; without it the current
    time of the query is used.
    """
    if as_of is None:
        ts = F.current_timestamp()
    else:
        ts = F.lit(as_of).cast("timestamp")
    return df.withColumns({source_col: F.lit(source), date_col: ts.cast("date"), ts_col: ts})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in one projection, so swapping two names is safe."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert types; a value that does not convert becomes null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
