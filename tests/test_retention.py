"""Erasure of customers, cohorts and the volume audit."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_for
from curato.plans import loads, retention
from curato.session import read_table, unique_table_name

CASES = [
    (retention.customer_retention_purge, retention.CUSTOMER_RETENTION_PURGE_SQL),
    (retention.customer_cohort_retention, retention.CUSTOMER_COHORT_RETENTION_SQL),
    (loads.source_volume_audit, loads.SOURCE_VOLUME_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    want = duck_for(data_dir).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_a_second_purge_erases_nothing(spark, data_dir, tmp_path):
    prefix = unique_table_name("kept")
    removed = retention.customer_retention_purge(spark, data_dir, since="2024-12-01", prefix=prefix)
    assert not removed.isEmpty()
    for name, table in (("customers", "cust_lines"), ("daily", "cust_daily_lines"), ("transactions", "txn_feed")):
        kept = spark.table(f"{prefix}_{name}")
        assert kept.schema == read_table(spark, data_dir, table).schema
        kept.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert spark.table(f"{prefix}_transactions").count() == read_table(spark, data_dir, "txn_feed").count()
    assert retention.customer_retention_purge(spark, str(tmp_path), since="2024-12-01").isEmpty()


def test_deviating_days_are_stored(spark, data_dir):
    prefix = unique_table_name("audit")
    audit = loads.source_volume_audit(spark, data_dir, prefix=prefix)
    stored = spark.table(f"{prefix}_deviations")
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in audit.where("status = 'deviates'").collect()])
