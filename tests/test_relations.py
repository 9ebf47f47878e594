"""Customer scores, mail addresses and the price feed."""

from __future__ import annotations

import random

import pytest

from compare import assert_same_rows
from conftest import duck_for
from curato.operators.windows import value_ranks
from curato.plans import relations

CASES = [
    (relations.customer_rfm_scores, relations.CUSTOMER_RFM_SCORES_SQL),
    (relations.customer_mail_directory, relations.CUSTOMER_MAIL_DIRECTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    want = duck_for(data_dir).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_value_ranks_over_many_ranges(spark):
    rng = random.Random(2)
    values = [rng.choice([5, 5, 5, None, rng.randrange(40)]) for _ in range(900)]
    got = value_ranks(spark.createDataFrame([(v,) for v in values], "v int"), "v", num_partitions=13)
    held = [v for v in values if v is not None]
    assert {tuple(r) for r in got.collect()} == {(v, held.count(v), sum(x < v for x in held)) for v in held}
    assert value_ranks(spark.createDataFrame([], "v int"), "v").isEmpty()


def test_names_in_plain_letters(spark, data_dir):
    """Made-up names, through the function that SQL queries call."""
    mail = relations.customer_mail_directory(spark, data_dir)
    assert mail.where("mailid is not null").groupBy("mailid").count().where("count > 1").isEmpty()
    names = {"Ček": "cek", "Bøn": "bn", "O'Neil-Ångström 3rd": "oneilangstromrd", "王": "", "": "", None: ""}
    rows = spark.createDataFrame([(n,) for n in names], "name string").selectExpr("name", "plain_letters(name)")
    assert dict(map(tuple, rows.collect())) == names
