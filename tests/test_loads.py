"""File gates and load accounts, checked against DuckDB restatements and on small made-up feeds."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_for
from curato.plans import loads as L
from curato.plans import transactions
from curato.plans.inputs import FEED_COLUMNS

CASES = [
    (L.txn_file_required_gate, L.TXN_FILE_REQUIRED_GATE_SQL),
    (L.txn_load_reconciliation, L.TXN_LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    want = duck_for(data_dir).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


@pytest.fixture
def feed_dir(spark, tmp_path):
    # made-up feed: b.csv has a row without an id; transaction 1 landed twice with different amounts
    rows = [("1", "12-01-2024", 5.0, "a.csv"), ("1", "12-01-2024", 7.0, "c.csv"), ("x", "12-01-2024", 1.0, "a.csv"),
            (None, "12-02-2024", 2.0, "b.csv"), ("2", "12-02-2024", 3.0, "b.csv"), ("3", "13-40-2024", None, "c.csv")]
    full = [(i, d, 9, a, "k", "p", "c", "s", "cash", f, None) for i, d, a, f in rows]
    kinds = "txnid string, dt string, custid bigint, amt double, category string, product string, city string, state string, spendby string, src_file string, landed_at timestamp"
    spark.createDataFrame(full, kinds).write.parquet(str(tmp_path / "txn_feed.parquet"))
    return tmp_path


def test_refused_files_are_kept_apart_whole(spark, feed_dir):
    got = L.txn_file_required_gate(spark, str(feed_dir), table="gated_feed", quarantine=str(feed_dir / "refused"))
    assert {r.src_file: (r.row_count, r.null_rows, r.status) for r in got.collect()} == {
        "a.csv": (2, 0, "loaded"), "b.csv": (2, 1, "refused"), "c.csv": (2, 0, "loaded")}
    stored, refused = spark.table("gated_feed"), spark.read.parquet(str(feed_dir / "refused"))
    assert stored.columns == refused.columns == list(FEED_COLUMNS)
    assert sorted(r.src_file for r in stored.collect()) == ["a.csv", "a.csv", "c.csv", "c.csv"]
    assert sorted(str(r.txnid) for r in refused.collect()) == ["2", "None"]
    spark.sql("DROP TABLE gated_feed")


def test_every_landed_row_is_accounted_for(spark, feed_dir):
    got = {r[0]: tuple(r)[1:] for r in L.txn_load_reconciliation(spark, str(feed_dir)).collect()}
    assert got == {"a.csv": (2, 1, 1, 0, 6.0, 0.0), "b.csv": (2, 1, 0, 1, 5.0, 3.0), "c.csv": (2, 1, 0, 1, 7.0, 7.0)}


def test_the_feed_is_not_shuffled_to_tell_its_files_apart(spark, feed_dir, capsys):
    verdicts = L.txn_file_required_gate(spark, str(feed_dir))
    rows = L.rows_of_files(L.transaction_feed(spark, str(feed_dir)), verdicts, "loaded")
    rows.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(r.src_file for r in rows.collect()) == ["a.csv", "a.csv", "c.csv", "c.csv"]


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_wide_transactions_are_compressed_and_whole(spark, feed_dir):
    spark.createDataFrame([(1, "9,Ann,Lee,30,Pilot")], "line_id bigint, value string").write.parquet(str(feed_dir / "cust_lines.parquet"))
    got = transactions.customer_txn_wide_export(spark, str(feed_dir), str(feed_dir / "wide"))
    assert sorted((r.sno, r.txnid, r.amt, r.fname) for r in got.collect()) == [(1, 1, 7.0, "Ann"), (2, 2, 3.0, "Ann")]
    assert all(f.name.endswith(".json.gz") for f in (feed_dir / "wide").glob("part-*"))
