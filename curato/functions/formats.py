"""Rendering dates and timestamps as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_render(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format with a Spark datetime pattern. Use `HH` (0-23): `hh` without `a` prints
    midnight and noon alike as 12."""
    return F.date_format(c, fmt)
