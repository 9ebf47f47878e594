"""Daily-file, product, statement and document jobs checked against DuckDB restatements."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from curato.plans import daily as D
from curato.plans import statements as S


def test_dimension_merge_is_idempotent_and_matches_one_pass(spark, data_dir):
    from pyspark.sql import functions as F

    from curato.plans.inputs import typed_daily_records

    recs = typed_daily_records(spark, data_dir).where(F.col("custid").isNotNull())
    days = [r[0] for r in recs.select("batch_day").distinct().orderBy("batch_day").collect()]
    state = None
    for d in days:
        state = D.merge_dimension(state, recs.where(F.col("batch_day") == F.lit(d))).cache()
    again = D.merge_dimension(state, recs.where(F.col("batch_day") == F.lit(days[-1])))
    cols = ["custid", *D.DIMENSION_COLUMNS, "first_day", "last_day"]
    one_pass = D._dimension_state(recs).select(*cols)
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == sorted(map(tuple, state.select(*cols).collect()), key=str)
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, state.select(*cols).collect()), key=str)


def test_statement_job_writes_every_file_and_lists_unusual_headers(spark, tmp_path):
    # made-up statement rows: file a.csv is well formed, b.csv lost its header row
    rows = [
        ("a.csv", 1, "Date", "Transaction Details", "Type", "Amount"),
        ("a.csv", 2, "01/02/23", "UBER TRIP 1", "DEBIT", "10.00"),
        ("b.csv", 1, "02/02/23", "SALARY FEB", "CREDIT", "1,000.00"),
        ("b.csv", 2, "03/02/23", "FOOD COURT", "DEBIT", "5.00"),
    ]
    spark.createDataFrame(rows, "file_name string, row_no int, txn_date string, details string, txn_type string, "
                                "amount string").write.parquet(str(tmp_path / "data" / "bank_stmt.parquet"))
    out = str(tmp_path / "out")
    got = S.statement_categorize_job(spark, str(tmp_path / "data"), out_path=out)
    assert sorted((r.file_name, r.row_no, r.category) for r in got.collect()) == [
        ("a.csv", 2, "Transport"), ("b.csv", 2, "Dining")
    ]
    written = sorted(os.listdir(os.path.join(out, "categorized")))
    assert "file_name=a.csv" in written and "file_name=b.csv" in written
    assert [r.file_name for r in spark.read.option("header", True).csv(f"{out}/unusual_headers").collect()] == ["b.csv"]
    parts = [f for f in os.listdir(os.path.join(out, "categorized", "file_name=a.csv")) if f.endswith(".csv")]
    assert len(parts) == 1


# Made-up daily files: the second day's has a column that no earlier file had.
DAY_ONE = [(1, "a", 1, "custid,fname"), (2, "a", 2, "7,Ann")]
DAY_TWO = [(3, "b", 1, "custid,email"), (4, "b", 2, "7,ann@example.com"), (5, "b", 3, "8,bo@example.com")]


def _land(spark, folder, *days):
    rows = [(i, f, dt.date(2024, 1, n), no, v) for n, lines in enumerate(days, 1) for i, f, no, v in lines]
    spark.createDataFrame(rows, "line_id bigint, file_name string, batch_day date, line_no int, value string").write.parquet(f"{folder}/cust_daily_lines.parquet")
    return str(folder)


def test_new_columns_are_kept_and_published_after_each_day(spark, tmp_path):
    one, two, both = (_land(spark, tmp_path / n, *d) for n, d in (("one", [DAY_ONE]), ("two", [[], DAY_TWO]), ("both", [DAY_ONE, DAY_TWO])))
    stage = str(tmp_path / "stage")
    D.customer_schema_evolution_load(spark, one, "evolving_customers", stage)
    assert spark.table("evolving_customers").columns == ["line_id", "file_name", "batch_day", "custid", "fname"]
    D.customer_schema_evolution_load(spark, two, "evolving_customers", stage)
    rows = spark.table("evolving_customers").orderBy("line_id").select("custid", "fname", "email").collect()
    assert [tuple(r) for r in rows] == [(7, "Ann", None), (7, None, "ann@example.com"), (8, None, "bo@example.com")]
    assert D.customer_schema_evolution_load(spark, both).count() == 3


def test_dimension_store_takes_in_a_new_day(spark, tmp_path):
    store = str(tmp_path / "store")
    D.customer_dim_upsert(spark, _land(spark, tmp_path / "one", DAY_ONE), store)
    both = _land(spark, tmp_path / "both", DAY_ONE, DAY_TWO)
    want = [(7, "Ann", dt.date(2024, 1, 1), dt.date(2024, 1, 2)), (8, None, dt.date(2024, 1, 2), dt.date(2024, 1, 2))]
    for _ in range(2):
        got = D.customer_dim_upsert(spark, both, store).orderBy("custid").select("custid", "fname", "first_day", "last_day")
        assert [tuple(r) for r in got.collect()] == want
        assert len(os.listdir(store)) == 2


def test_late_files_and_reruns(spark, tmp_path):
    """A second file for a day that is already loaded counts once, however often the loads run."""
    late = [(6, "c", 1, "custid,fname"), (7, "c", 2, "7,Anna"), (8, "c", 3, "9,Cy")]
    first = _land(spark, tmp_path / "first", DAY_ONE, DAY_TWO)
    more = _land(spark, tmp_path / "more", DAY_ONE + late, DAY_TWO)
    store, stage = str(tmp_path / "store"), str(tmp_path / "stage")
    for data in (first, more, more):
        dimension = D.customer_dim_upsert(spark, data, store, merge_every=2)
        loaded = D.customer_schema_evolution_load(spark, data, "late_customers", stage)
    assert sorted((r.custid, r.fname) for r in dimension.collect()) == [(7, "Anna"), (8, None), (9, "Cy")]
    assert sorted(r.line_id for r in loaded.collect()) == [2, 4, 5, 7, 8]
    with pytest.raises(TypeError):
        D.evolve_table(spark, spark.createDataFrame([("x",)], "custid string"), stage, "late_customers")
    assert spark.table("late_customers").count() == 5


def test_schema_evolution_takes_no_more_jobs_for_more_days(spark, tmp_path):
    """Made-up days with one file each; one without records still brings its column, and one has no date."""
    def jobs(days):
        lines = [(10 * n + no, f"f{n}", None if n == 2 else dt.date(2024, 1, n + 1), no + 1, v) for n in range(days)
                 for no, v in enumerate(["custid,note"] if n == 1 else ["custid,fname", f"{n},Ann"])]
        kinds = "line_id bigint, file_name string, batch_day date, line_no int, value string"
        spark.createDataFrame(lines, kinds).write.parquet(f"{tmp_path}/{days}/cust_daily_lines.parquet")
        spark.sparkContext.setJobGroup(f"days-{days}", "")
        D.customer_schema_evolution_load(spark, f"{tmp_path}/{days}", f"days_{days}")
        spark.sparkContext.setJobGroup("", "")
        assert set(spark.table(f"days_{days}").columns) == {"line_id", "file_name", "batch_day", "custid", "fname", "note"}
        assert sorted(r.custid for r in spark.table(f"days_{days}").collect()) == [0, *range(2, days)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"days-{days}"))

    assert jobs(20) == jobs(5)
