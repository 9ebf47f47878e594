"""Round trips through every reader and writer, and the plan shapes the jobs rely on."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from curato.sources import files as file_source


@pytest.fixture
def people(spark):
    # made-up rows with a space-padded name, a comma inside a value and a null
    rows = [(1, " Ana ", "Lee, Jr", 30), (2, "Bo", None, None), (3, "Cy", "Kim", 41)]
    return spark.createDataFrame(rows, "id int, fname string, lname string, age int")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_multiline_json(spark, tmp_path):
    # made-up document spanning lines
    (tmp_path / "doc.json").write_text('[{"a": 1,\n "b": "x"},\n {"a": 2}]')
    got = _rows(file_source.json_multiline_scan(spark, str(tmp_path / "doc.json")).select("a", "b"))
    assert got == [(1, "x"), (2, None)]


def test_merge_schema_and_conflicting_types(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "id int, x string").write.parquet(str(tmp_path / "m" / "d=1"))
    spark.createDataFrame([(2, 5)], "id int, y int").write.parquet(str(tmp_path / "m" / "d=2"))
    merged = file_source.merge_schema_scan(spark, str(tmp_path / "m"))
    assert set(merged.columns) == {"id", "x", "y", "d"}
    spark.createDataFrame([(3, 7)], "id int, x int").write.parquet(str(tmp_path / "m" / "d=3"))
    with pytest.raises(Exception):
        file_source.merge_schema_scan(spark, str(tmp_path / "m")).collect()


def test_current_transactions_plan_limits_groups_before_the_shuffle(spark, data_dir):
    from curato.plans.inputs import current_transactions, transaction_feed

    plan = current_transactions(transaction_feed(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dormant_customers_pushes_the_month_into_the_scan(spark, data_dir):
    from curato.plans.transactions import dormant_customers

    plan = dormant_customers(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(dt,12-)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    from curato.plans.transactions import txn_late_arrival_report

    plan = txn_late_arrival_report(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dt:string,landed_at:timestamp_ntz>" in plan
