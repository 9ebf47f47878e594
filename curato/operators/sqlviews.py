"""Chains of SQL steps over temporary views, and parameterized SQL."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_view_chain(
    spark: SparkSession, inputs: Mapping[str, DataFrame], steps: Sequence[tuple[str, str]]
) -> DataFrame:
    """Register `inputs` as views, then create each step's view from its SQL.

    Step SQL names earlier views as `{name}`; names are made unique per call, so
    concurrent chains never collide. Views move no data: Catalyst plans the final
    view as one query. Returns the last step.
    """
    run = f"v{uuid.uuid4().hex[:8]}"
    names = {}
    for name, df in inputs.items():
        names[name] = f"{run}_{name}"
        df.createOrReplaceTempView(names[name])
    for name, sql in steps:
        names[name] = f"{run}_{name}"
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {names[name]} AS " + sql.format(**names))
    return spark.table(names[steps[-1][0]])


def sql_parameters(spark: SparkSession, query: str, args: Mapping[str, object], **frames: DataFrame) -> DataFrame:
    """Run SQL with bound parameters; a column chosen at run time is bound with
    `IDENTIFIER(:name)`, never spliced into the text."""
    return spark.sql(query, args=dict(args), **frames)
