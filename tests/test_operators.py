"""Operators on small made-up frames: joins, ranks, bands, cleansing and set operations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curato.functions import parse_date_first_format
from curato.operators import aggregates, dedup, quality, windows
from curato.operators.ordering import top_k


@pytest.fixture
def lr(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, lv string")
    right = spark.createDataFrame([(3, "x"), (4, "y"), (5, "z"), (6, "w")], "k int, rv string")
    return left, right


def test_rank_dense_rank_row_number_differ_on_ties(spark):
    df = spark.createDataFrame([("a", 10), ("b", 10), ("c", 5), ("d", 1)], "id string, amt int")
    order = [F.col("amt").desc(), F.col("id")]
    assert windows.rank_filter(df, [F.col("amt").desc()], 2).count() == 2
    assert windows.dense_rank_filter(df, [F.col("amt").desc()], 2).count() == 3
    assert top_k(df, order, 2).count() == 2


def test_dedup_by_priority_keeps_best_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 30, 2), (1, 40, 3), (1, None, 1), (2, None, 4)], "id int, age int, line int")
    order = [F.col("age").desc_nulls_last(), F.col("line")]
    once = dedup.dedup_by_priority(df, ["id"], order)
    twice = dedup.dedup_by_priority(once, ["id"], order)
    assert sorted(map(tuple, once.collect())) == [(1, 40, 3), (2, None, 4)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_decimal_comma_repair(spark):
    df = spark.createDataFrame([("30,02",)], "v string")
    assert df.select(F.replace("v", F.lit(","), F.lit(".")).cast("double").alias("x")).first().x == 30.02


def test_repair_numeric_examples(spark):
    from curato.functions.text import repair_numeric

    df = spark.createDataFrame([("4-2",), ("ten",), ("NA",), ("7~7",), ("",), (None,)], "v string")
    assert [r.x for r in df.select(repair_numeric(F.col("v")).alias("x")).collect()] == [42, 0, 0, 77, None, None]


def test_date_formats_take_the_first_that_parses(spark):
    df = spark.createDataFrame([("01-31-2024",), ("01/31/2024",), ("2024/01/31",), ("02-30-2023",), ("2024-01-31T10:00",)], "dt string")
    d, f = parse_date_first_format(F.col("dt"))
    got = [tuple(r) for r in df.select(d, f).collect()]
    assert got[:3] == [(dt.date(2024, 1, 31), "MM-dd-yyyy"), (dt.date(2024, 1, 31), "MM/dd/yyyy"), (dt.date(2024, 1, 31), "yyyy/MM/dd")]
    assert got[3:] == [(None, None), (None, None)]


def test_rollup_grouping_id_tells_subtotals_from_null_keys(spark):
    df = spark.createDataFrame([("s", None, 1.0), ("s", "c", 2.0)], "state string, city string, amt double")
    got = {(r.state, r.city, r.gid): r.t for r in aggregates.agg_rollup(df, ["state", "city"], [F.sum("amt").alias("t")]).collect()}
    assert got[("s", None, 0)] == 1.0 and got[("s", None, 1)] == 3.0 and got[(None, None, 3)] == 3.0


def test_quality_percentages_and_schema_gate(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a"), (None, "b")], "id int, p string")
    got = {r.column_name: (r.uniqueness_pct, r.completeness_pct) for r in quality.quality_percentages(df, ["id", "p"]).collect()}
    assert got["id"] == (pytest.approx(200 / 3), 75.0)
    assert got["p"] == (pytest.approx(200 / 3), 75.0)
    assert got["overall"] == (pytest.approx(200 / 3), 75.0)
    assert quality.validate_schema(["b", "a"], ["a", "b"]) == "valid"
    assert quality.validate_schema(["A", "b"], ["a", "b"]) == "invalid"


def test_assert_not_null_fails_even_when_counting(spark):
    df = spark.createDataFrame([(1,), (None,)], "a int")
    with pytest.raises(Exception):
        quality.assert_not_null(df, ["a"]).count()


def test_validity_ranges_end_the_day_before_next_start(spark):
    df = spark.createDataFrame(
        [("k", 1, dt.date(2024, 1, 1)), ("k", 2, dt.date(2024, 3, 1)), ("k", 3, dt.date(2024, 3, 1)), ("k", 4, None)],
        "key string, id int, start date",
    )
    got = {r.id: r.end_dt for r in windows.validity_ranges(df, ["key"], "start", ["id"]).collect()}
    assert got == {4: dt.date(2023, 12, 31), 1: dt.date(2024, 2, 29), 2: dt.date(2024, 2, 29), 3: None}


@pytest.mark.parametrize("parts", [1, 3, 7, 20])
def test_neighbours_match_plain_lag_lead_for_any_partition_count(spark, parts):
    from pyspark.sql import Window

    # made-up rows: one key holds most rows, plus small keys and a null key
    rows = [(1, i, float(i % 5)) for i in range(60)] + [(2, 0, 1.0), (3, 0, 2.0), (3, 1, None), (None, 0, 7.0)]
    df = spark.createDataFrame(rows, "k int, t int, v double")
    order = [F.col("t")]
    got = windows.neighbours(df, ["k"], order, ["v"], num_partitions=parts)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t", "v", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"), F.lead(F.lit(1)).over(w).isNotNull().alias("_has_next"),
    )
    cols = ["k", "t", "v", "prev_v", "next_v", "_has_prev", "_has_next"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_scalar_helpers_return_null_instead_of_failing(spark):
    from curato.functions import scalars as X

    df = spark.createDataFrame([(" ab ", "a,b,c", 6, 0, "01-31-2024")], "s string, csv string, a int, b int, d string")
    el, n = X.array_split_get(F.col("csv"), ",", 5)
    d = X.date_parse(F.col("d"))
    row = df.select(
        X.str_case_trim(F.col("s"), "upper").alias("t"),
        X.str_concat(F.col("s"), F.lit(None).cast("string")).alias("c"),
        X.str_substring(F.col("csv"), 3).alias("sub"),
        X.str_replace(F.col("csv"), ",", ";").alias("rep"),
        el.alias("el"), n.alias("n"),
        X.math_arithmetic(F.col("a"), F.col("b"), "/").alias("div"),
        X.case_when([(F.col("a") > 5, "big")], "small").alias("cw"),
        X.null_coalesce(F.lit(None).cast("int"), F.col("a")).alias("nc"),
        X.date_shift(d, days=1, months=1).alias("shift"),
        X.date_boundary_flags(d)[1].alias("last"),
    ).first()
    assert tuple(row) == ("AB", None, "b,c", "a;b;c", None, 3, None, "big", 6, dt.date(2024, 3, 1), "Y")


def test_sql_view_chain_and_bound_identifier(spark):
    from curato.operators.sqlviews import sql_parameters, sql_view_chain

    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "id int, g string")
    out = sql_view_chain(spark, {"t": df}, [("a", "SELECT * FROM {t} WHERE id > 1"), ("b", "SELECT g, count(*) AS n FROM {a} GROUP BY g")])
    assert sorted(map(tuple, out.collect())) == [("x", 1), ("y", 1)]
    got = sql_parameters(spark, "SELECT IDENTIFIER(:c) AS v FROM {t} WHERE id = 1", {"c": "g"}, t=df)
    assert got.first().v == "x"
