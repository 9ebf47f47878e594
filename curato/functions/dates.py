"""Date expressions: strict parsing, month boundaries and edge-day flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted by the transaction feed, each with the exact shape it must have
# (year 0000 does not exist in the calendar and is rejected).
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    ("MM-dd-yyyy", r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"),
    ("yyyy/MM/dd", r"^(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
)
_SHAPES = dict(DATE_LAYOUTS)


def parse_date_exact(c: Column, layout: str = "MM-dd-yyyy") -> Column:
    """The date when `c` has exactly the shape of `layout` and names a real day, else null."""
    shape = _SHAPES.get(layout)
    parsed = F.try_to_date(c, layout)
    return parsed if shape is None else F.when(c.rlike(shape), parsed)


def parse_date_first_format(c: Column, layouts=DATE_LAYOUTS) -> tuple[Column, Column]:
    """(date, layout name) using the first layout that matches and parses, else nulls."""
    date_expr = None
    name_expr = None
    for name, shape in layouts:
        parsed = F.when(c.rlike(shape), F.try_to_date(c, name))
        date_expr = parsed if date_expr is None else F.coalesce(date_expr, parsed)
        ok = parsed.isNotNull()
        name_expr = F.when(ok, name) if name_expr is None else name_expr.when(ok, name)
    return date_expr, name_expr


def month_boundaries(d: Column) -> dict[str, Column]:
    """Derived days of a date: neighbours, month and year boundaries, a month later."""
    first = F.trunc(d, "month")
    return {
        "next_day": F.date_add(d, 1),
        "prev_day": F.date_sub(d, 1),
        "first_day_month": first,
        "last_day_month": F.last_day(d),
        "next_month_first_day": F.add_months(first, 1),
        "prev_month_last_day": F.date_sub(first, 1),
        "year_first_day": F.trunc(d, "year"),
        "month_plus_one": F.add_months(d, 1),
    }


def month_edge_flags(d: Column) -> tuple[Column, Column]:
    """'Y'/'N' flags for the first and the last day of a month; a null date gives 'N'."""
    first = F.when(d == F.trunc(d, "month"), "Y").otherwise("N")
    last = F.when(d == F.last_day(d), "Y").otherwise("N")
    return first, last
