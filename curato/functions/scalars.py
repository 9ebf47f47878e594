"""Scalar expressions with the null and error behaviour the jobs rely on.

Spark runs in ANSI mode: a bad cast, an invalid date, an index past the end of an
array or a division by zero raise. These helpers return null instead, so one dirty
value never fails a whole job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curato.functions.dates import DATE_LAYOUTS, month_boundaries, month_edge_flags, parse_date_first_format


def str_case_trim(c: Column, case: str | None = None, trim: bool = True) -> Column:
    """Trim spaces and change case ('upper', 'lower' or None)."""
    out = F.trim(c) if trim else c
    if case == "upper":
        return F.upper(out)
    if case == "lower":
        return F.lower(out)
    return out


def str_concat(*cols: Column) -> Column:
    """Concatenate; any null part gives null (unlike `concat_ws`)."""
    return F.concat(*cols)


def str_substring(c: Column, pos: int, n: int | None = None) -> Column:
    """One-based slice; without `n`, to the end of the string."""
    if n is None:
        return c.substr(F.lit(pos), F.greatest(F.length(c) - pos + 1, F.lit(0)))
    return F.substring(c, pos, n)


def str_length_sql_server(c: Column) -> Column:
    """Length ignoring trailing spaces, as SQL Server's LEN counts."""
    return F.length(F.rtrim(c))


def str_replace(c: Column, old: str, new: str) -> Column:
    """Replace every occurrence of literal text."""
    return F.replace(c, F.lit(old), F.lit(new))


def str_regexp_replace(c: Column, pattern: str, new: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(c, pattern, new)


def array_split_get(c: Column, sep: str, i: int) -> tuple[Column, Column]:
    """(element `i`, zero-based, of `c` split on literal `sep`; number of elements).
    An index past the end gives null."""
    from curato.functions.text import split_plain

    parts = split_plain(c, sep)
    return F.get(parts, i), F.size(parts)


def case_when(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """The first true condition wins; null when none holds and there is no default."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def null_coalesce(*cols: Column) -> Column:
    """First non-null value (COALESCE, IFNULL, SQL Server ISNULL)."""
    return F.coalesce(*cols)


def math_arithmetic(a: Column, b: Column, op: str) -> Column:
    """+, -, * or /; division by zero gives null."""
    if op == "+":
        return a + b
    if op == "-":
        return a - b
    if op == "*":
        return a * b
    if op == "/":
        return F.try_divide(a, b)
    raise ValueError(f"unknown operator {op!r}")


def date_parse(c: Column, layouts: Sequence[str] | None = None) -> Column:
    """Date from the first layout that matches exactly and names a real day, else null."""
    chosen = DATE_LAYOUTS if layouts is None else tuple(l for l in DATE_LAYOUTS if l[0] in layouts)
    return parse_date_first_format(c, chosen)[0]


def date_parts(c: Column) -> dict[str, Column]:
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def date_shift(c: Column, days: int = 0, months: int = 0) -> Column:
    """Move by months (clamped to the last valid day) and then by days."""
    out = F.add_months(c, months) if months else c
    return F.date_add(out, days) if days else out


def date_boundaries(c: Column) -> dict[str, Column]:
    """First and last day of the month, first of the next, last of the previous, first of the year."""
    return month_boundaries(c)


def date_boundary_flags(c: Column) -> tuple[Column, Column]:
    """'Y'/'N' for the first and the last day of a month; a null date gives 'N'."""
    return month_edge_flags(c)
