"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from curato.session import ensure_checkpoint_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks that read the table.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
