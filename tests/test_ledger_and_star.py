"""The statement ledger, the star schema and as-of spend."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from curato.operators.asof import join_as_of
from curato.plans import ledger, star

CASES = [
    (ledger.statement_payee_directory, ledger.STATEMENT_PAYEE_DIRECTORY_SQL),
    (star.retail_star_schema_load, star.RETAIL_STAR_SCHEMA_LOAD_SQL),
    (star.spend_by_profession_at_purchase, star.SPEND_BY_PROFESSION_AT_PURCHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    want = duck_for(data_dir).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_ledger_keeps_every_entry_once_with_its_source(spark, data_dir, tmp_path):
    directory = ledger.statement_payee_directory(spark, data_dir, str(tmp_path / "ledger"))
    stored = spark.read.parquet(str(tmp_path / "ledger"))
    assert stored.count() == directory.agg(F.sum("entries")).first()[0] > 0
    assert {r[0] for r in stored.select("source").distinct().collect()} == set(ledger.LEDGER_SOURCES)


def test_as_of_join_across_partitions(spark):
    """Made-up records of one busy key, a quiet one and odd rows, in far more partitions than keys."""
    rng = random.Random(4)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    records = [(1, day(rng.randrange(300)), i, rng.choice(["a", "b", None])) for i in range(200)]
    records += [(2, day(150), 900, "late"), (None, day(1), 901, "no key"), (3, None, 902, "no time")]
    facts = [(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, *map(day, range(0, 320, 7))])) for i in range(1500)]
    facts += [facts[0]] * 3
    got = join_as_of(
        spark.createDataFrame(facts, "id int, k int, at date"), spark.createDataFrame(records, "k int, since date, line int, prof string"),
        ["k"], "at", "since", ["prof"], ["line"], num_partitions=40)
    assert got.columns == ["id", "k", "at", "prof"]

    def known(k, at):
        held = [(since, line, prof) for key, since, line, prof in records if None not in (k, at, since) and key == k and since <= at]
        return max(held, key=lambda r: r[:2])[2] if held else None

    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((*f, known(*f[1:]))) for f in facts)


def test_dimension_keys_are_null_safe(spark):
    fact = spark.createDataFrame([(1, None, "x"), (2, "a", None), (3, "a", "x"), (4, None, None), (4, None, None)], "id int, a string, b string")
    dim = star.keyed_dimension(fact.select("a", "b").distinct().where("not (a <=> 'a' and b <=> 'x')"), ["a", "b"], "k")
    assert sorted((r.a or "", r.b or "", r.k) for r in dim.collect()) == [("", "", 1), ("", "x", 2), ("a", "", 3)]
    assert sorted((r.id, r.k) for r in star.with_dimension_key(fact, dim, ["a", "b"], "k").collect()) == [(1, 2), (2, 3), (3, 0), (4, 1), (4, 1)]
