"""Transaction-feed jobs checked against DuckDB restatements over the same tables."""

from __future__ import annotations

import math

import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from curato.plans import transactions as T

CASES = [
    (T.txn_dedup_by_priority, T.TXN_DEDUP_BY_PRIORITY_SQL),
    (T.txn_date_normalize, T.TXN_DATE_NORMALIZE_SQL),
    (T.txn_late_arrival_report, T.TXN_LATE_ARRIVAL_REPORT_SQL),
    (T.txn_month_edge_days, T.TXN_MONTH_EDGE_DAYS_SQL),
    (T.txn_summary_surrogate_key, T.TXN_SUMMARY_SURROGATE_KEY_SQL),
    (T.txn_spend_by_state_month, T.TXN_SPEND_BY_STATE_MONTH_SQL),
    (T.txn_rollup_state_city, T.TXN_ROLLUP_STATE_CITY_SQL),
    (T.txn_cube_category_spendby, T.TXN_CUBE_CATEGORY_SPENDBY_SQL),
    (T.txn_pivot_spendby, T.TXN_PIVOT_SPENDBY_SQL),
    (T.month_slice_compare, T.MONTH_SLICE_COMPARE_SQL),
    (T.txn_total_by_chosen_column, T.TXN_TOTAL_BY_CHOSEN_COLUMN_SQL),
    (T.top_txns_overall, T.TOP_TXNS_OVERALL_SQL),
    (T.top_spenders_ranked, T.TOP_SPENDERS_RANKED_SQL),
    (T.customer_top_txns, T.CUSTOMER_TOP_TXNS_SQL),
    (T.customer_nth_txn, T.CUSTOMER_NTH_TXN_SQL),
    (T.customer_purchase_trend, T.CUSTOMER_PURCHASE_TREND_SQL),
    (T.txn_max_per_customer, T.TXN_MAX_PER_CUSTOMER_SQL),
    (T.txn_orphans, T.TXN_ORPHANS_SQL),
    (T.dormant_customers, T.DORMANT_CUSTOMERS_SQL),
    (T.customer_activity_by_month, T.CUSTOMER_ACTIVITY_BY_MONTH_SQL),
    (T.customer_monthly_spend, T.CUSTOMER_MONTHLY_SPEND_SQL),
    (T.customer_txn_join_coverage, T.CUSTOMER_TXN_JOIN_COVERAGE_SQL),
    (T.customer_360_summary, T.CUSTOMER_360_SUMMARY_SQL),
    (T.age_spend_correlation, T.AGE_SPEND_CORRELATION_SQL),
    (T.customer_txn_wide_export, T.CUSTOMER_TXN_WIDE_EXPORT_SQL),
    (T.txn_correction_audit, T.TXN_CORRECTION_AUDIT_SQL),
    (T.txn_duplicate_report, T.TXN_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    want = duck_for(data_dir).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_sample_does_not_depend_on_how_files_are_split(spark, data_dir):
    whole = sorted(map(str, T.txn_sample(spark, data_dir).collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(map(str, T.txn_sample(spark, data_dir).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_ranking_keeps_all_that_tie(spark, tmp_path):
    # made-up feed: 15 customers share the greatest total, one comes after them
    rows = [(str(i), "12-01-2024", i, 50.0 if i < 15 else 7.0, "c", "p", "x", "s", "cash", "f", datetime.datetime(2024, 12, 2)) for i in range(16)]
    spark.createDataFrame(rows, "txnid string, dt string, custid bigint, amt double, category string, product string, city string, "
                                "state string, spendby string, src_file string, landed_at timestamp_ntz").write.parquet(str(tmp_path / "txn_feed.parquet"))
    got = T.top_spenders_ranked(spark, str(tmp_path)).collect()
    assert sorted(r.custid for r in got) == list(range(15)) and {(r.rnk, r.dense_rnk) for r in got} == {(1, 1)}
