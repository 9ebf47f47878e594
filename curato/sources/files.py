"""Self-describing and line-oriented file readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

FORMATS = ("csv", "json", "json_multiline", "parquet", "orc", "text")


def json_scan(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """JSON lines, typed by `schema` or inferred; absent fields are null."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def json_multiline_scan(spark: SparkSession, path: str | Sequence[str], schema=None) -> DataFrame:
    """JSON documents that span lines (one document or array per file)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parquet_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def orc_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.orc(path)


def merge_schema_scan(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read batches with different columns as one table; conflicting types fail."""
    reader = spark.read.option("mergeSchema", True)
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        return reader.parquet(*paths)
    if fmt == "orc":
        return reader.orc(paths)
    raise ValueError(f"schema merging needs parquet or orc, not {fmt!r}")


def checked_scan(spark: SparkSession, fmt: str, path: str | Sequence[str], schema: StructType | str, **options) -> DataFrame:
    """CSV or JSON records of `schema`, all checked before the first one is returned.

    Spark's own FAILFAST mode fails when it meets a malformed record, so a query that stops early
    or needs few columns can pass over it. Here a first pass looks for one and raises.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.format(fmt).options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord="_malformed")
    records = reader.schema(StructType([*fields, StructField("_malformed", StringType())])).load(path)
    bad = records.where("_malformed is not null").first()  # whole records, or Spark would parse none of their columns
    if bad is not None:
        raise ValueError(f"malformed {fmt} record: {bad['_malformed'][:1000]}")
    return records.select(*fields.names)


def read_source(
    spark: SparkSession, fmt: str, path: str | Sequence[str], schema: StructType | str | None = None, **options
) -> DataFrame:
    """Choose a reader by format; an unknown one raises.

    The schema is honoured for every format. With it, malformed CSV and JSON fail the read before
    any row is returned; without it, CSV fails when a malformed record is met.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    if fmt == "json_multiline":
        fmt, options = "json", {"multiLine": True, **options}
    if schema is not None and fmt in ("csv", "json"):
        return checked_scan(spark, fmt, path, schema, **options)
    if fmt == "csv":
        options = {"mode": "FAILFAST", **options}
    reader = spark.read.format(fmt).options(**options)
    return (reader.schema(schema) if schema is not None else reader).load(path)
