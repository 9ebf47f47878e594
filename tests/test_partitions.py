"""The date-partitioned current table: upserts write only changed dates and survive a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from curato.plans import partitions as P

COLS = "txnid string, dt string, custid bigint, amt double, category string, product string, city string, " \
       "state string, spendby string, src_file string, landed_at timestamp_ntz"


def _feed(spark, rows):
    # made-up feed rows: (txnid, dt, amount, landed day)
    data = [(t, d, 1, a, "c", "p", "x", "s", "cash", "f", dt.datetime(2024, 1, day, 12)) for t, d, a, day in rows]
    return P.valid_landed_rows(spark.createDataFrame(data, COLS))


def _rows(spark, table):
    rows = P.read_dates(spark, table, P.date_folders(spark, table)).collect()
    return sorted((r._txnid, r.txndt, r.amt) for r in rows)


FIRST = [("1", "01-01-2024", 10.0, 2), ("2", "01-02-2024", 20.0, 2), ("3", "01-03-2024", 30.0, 2)]
MOVED = [("2", "01-05-2024", 25.0, 4)]
AFTER = [(1, dt.date(2024, 1, 1), 10.0), (2, dt.date(2024, 1, 5), 25.0), (3, dt.date(2024, 1, 3), 30.0)]


def test_upsert_writes_only_changed_dates_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "t")
    assert P.upsert_by_date(spark, table, _feed(spark, [])) == []
    P.upsert_by_date(spark, table, _feed(spark, FIRST))
    before = P.date_folders(spark, table)
    assert P.upsert_by_date(spark, table, _feed(spark, MOVED)) == [dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
    after = P.date_folders(spark, table)
    assert {d: after.get(d) == f for d, f in before.items()} == {dt.date(2024, 1, 1): True, dt.date(2024, 1, 2): False, dt.date(2024, 1, 3): True}
    assert _rows(spark, table) == AFTER
    assert P.upsert_by_date(spark, table, _feed(spark, MOVED)) == []
    # a version landed before the stored one never replaces it
    assert P.upsert_by_date(spark, table, _feed(spark, [("3", "01-03-2024", 99.0, 1)])) == []
    assert P.date_folders(spark, table) == after


@pytest.mark.parametrize("step", [1, 2, 3])
def test_upsert_stopped_after_any_write_can_be_replayed(spark, tmp_path, monkeypatch, step):
    """The three writes are the changes, the new dates and the log entry."""
    table = str(tmp_path / "t")
    P.upsert_by_date(spark, table, _feed(spark, FIRST))
    before, writes, write = _rows(spark, table), [], DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        writes.append(path)
        if len(writes) == step:
            raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(InterruptedError):
            P.upsert_by_date(spark, table, _feed(spark, MOVED))
    assert _rows(spark, table) == (AFTER if step == 3 else before)
    P.upsert_by_date(spark, table, _feed(spark, MOVED))
    assert _rows(spark, table) == AFTER


def test_upsert_in_any_grouping_equals_one_load(spark, tmp_path):
    rows = [("1", "01-01-2024", 10.0, 1), ("1", "01-01-2024", 11.0, 2), ("2", "01-02-2024", None, 2),
            ("2", "01-06-2024", 5.0, 3), ("3", "01-03-2024", 1.0, 3), ("1", "01-07-2024", 3.0, 3)]
    P.upsert_by_date(spark, str(tmp_path / "one"), _feed(spark, rows))
    for r in rows:
        P.upsert_by_date(spark, str(tmp_path / "step"), _feed(spark, [r]))
    assert _rows(spark, str(tmp_path / "one")) == _rows(spark, str(tmp_path / "step"))
