"""Row filters and partition-level layout steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    return df.where(condition)


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range."""
    return df.where(F.col(col).between(lo, hi))


def filter_nulls(df: DataFrame, cols: Sequence[str], how: str = "any") -> DataFrame:
    """Rows where any (or all) of `cols` are null."""
    conds = [F.col(c).isNull() for c in cols]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond | c) if how == "any" else (cond & c)
    return df.where(cond)


def filter_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows where a string is null or empty."""
    return df.where(F.coalesce(F.col(col), F.lit("")) == "")


def filter_regex(df: DataFrame, col: str, pattern: str, negate: bool = False) -> DataFrame:
    """Rows where an unanchored pattern matches (or does not)."""
    hit = F.col(col).rlike(pattern)
    return df.where(~hit if negate else hit)


def filter_has_letters(df: DataFrame, col: str, negate: bool = False) -> DataFrame:
    """Rows whose value holds a cased letter (`upper != lower`); not a numeric test."""
    c = F.col(col)
    has = F.upper(c) != F.lower(c)
    return df.where(~has if negate else has)


def filter_field_count(df: DataFrame, col: str, sep: str, predicate) -> DataFrame:
    """Rows whose number of `sep`-separated parts satisfies `predicate(Column)`."""
    from curato.functions.text import split_plain

    return df.where(predicate(F.size(split_plain(F.col(col), sep))))


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement; each row is kept independently."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def repartition_rows(
    df: DataFrame, n: int, shuffle: bool = True, keys: Sequence[str] = (), cache: bool = False
) -> DataFrame:
    """Change the partition count (hash on `keys` when given); rows are unchanged."""
    if shuffle:
        out = df.repartition(n, *keys) if keys else df.repartition(n)
    else:
        out = df.coalesce(n)
    return out.cache() if cache else out
