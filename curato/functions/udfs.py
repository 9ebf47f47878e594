"""Python functions as Spark UDFs: the slow path, kept for logic that has no native form.

The library's own jobs use native expressions; these helpers let a caller register
custom Python logic. Arrow-batched pandas UDFs are used, never row-at-a-time ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType


def udf_column(fn: Callable[[pd.Series], pd.Series], return_type: DataType = StringType()):
    """Wrap a Series -> Series function as a vectorized (Arrow) UDF."""
    return F.pandas_udf(fn, return_type)


def udf_sql(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: DataType = StringType()):
    """Register a vectorized UDF under `name` for use in SQL."""
    return spark.udf.register(name, F.pandas_udf(fn, return_type))


def udf_predicate(fn: Callable[[pd.Series], pd.Series]):
    """A vectorized boolean UDF for `where`. Spark cannot push it into the scan."""
    return F.pandas_udf(fn, BooleanType())


def age_band_series(bands: Sequence[tuple[int | None, str]]) -> Callable[[pd.Series], pd.Series]:
    """The age-band rule as a pandas function (same bands as `curato.functions.age_band`)."""

    def band(ages: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(ages), dtype=object)
        remaining = ages.notna()
        for bound, label in bands:
            hit = remaining if bound is None else remaining & (ages < bound)
            out[hit] = label
            remaining = remaining & ~hit
        return out

    return band


def age_band_udf(col: Column, bands=None) -> Column:
    from curato.functions.bands import AGE_BANDS_DEFAULT

    return udf_column(age_band_series(bands or AGE_BANDS_DEFAULT))(col)
