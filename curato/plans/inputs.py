"""Shared readers for the landed tables: customer lines, daily files and the transaction feed.

These are the silver-layer definitions every job builds on:

* a *good customer line* splits as CSV (comma, double-quote quoting) into exactly five
  fields, the first 1 to 18 ASCII digits and the fourth empty or 1 to 9 ASCII digits;
* a *dated feed row* has a `dt` that is a real date in the exact form MM-dd-yyyy;
* a *current transaction* is the one surviving row per numeric `txnid`: greatest date,
  then greatest amount (nulls last), remaining ties to the row least in column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.dates import parse_date_exact
from curato.functions.text import blank_to_null, csv_fields, digits_only, split_plain
from curato.session import read_table

CUSTOMER_FIELDS = ("custid", "fname", "lname", "age", "prof")
FEED_COLUMNS = (
    "txnid", "dt", "custid", "amt", "category", "product", "city", "state", "spendby", "src_file", "landed_at",
)
TXN_COLUMNS = ("txnid", "txndt", "custid", "amt", "category", "product", "city", "state", "spendby")


# ---------------------------------------------------------------- customers

def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_lines")


def with_csv_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add `_f`, the CSV fields of each line."""
    return lines.withColumn("_f", csv_fields(F.col(col)))


def good_customer_condition(fields: Column, age_digits: int = 9, age_max: int | None = None) -> Column:
    """Five fields, an id of 1-18 ASCII digits and an age that is empty or 1-`age_digits` digits."""
    age = F.get(fields, 3)
    age_ok = (age == "") | digits_only(age, 1, age_digits)
    if age_max is not None:
        age_ok = (age == "") | (digits_only(age, 1, age_digits) & (age.try_cast("int") <= age_max))
    return (F.size(fields) == 5) & digits_only(F.get(fields, 0), 1, 18) & age_ok


def customer_record(fields: Column, age_type: str = "int") -> list[Column]:
    """Typed columns of a five-field line; empty fields are null."""
    def f(i: int) -> Column:
        return F.get(fields, i)

    return [
        f(0).try_cast("bigint").alias("custid"),
        blank_to_null(f(1)).alias("fname"),
        blank_to_null(f(2)).alias("lname"),
        blank_to_null(f(3)).try_cast(age_type).alias("age"),
        blank_to_null(f(4)).alias("prof"),
    ]


def good_customers(lines: DataFrame, age_digits: int = 9, age_max: int | None = None, age_type: str = "int") -> DataFrame:
    """Typed good customer lines, repeats kept: line_id, custid, fname, lname, age, prof."""
    parsed = with_csv_fields(lines)
    return parsed.where(good_customer_condition(F.col("_f"), age_digits, age_max)).select(
        "line_id", *customer_record(F.col("_f"), age_type)
    )


def best_customer_per_id(good: DataFrame) -> DataFrame:
    """One row per custid: highest age (nulls last), then lowest line_id."""
    w = Window.partitionBy("custid").orderBy(F.col("age").desc_nulls_last(), F.col("line_id").asc())
    return good.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def known_customer_ids(good: DataFrame) -> DataFrame:
    return good.select("custid").distinct()


# ---------------------------------------------------------------- daily files

def daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the daily customer files aligned by each file's header.

    Line 1 of a file is its header; records split on commas without quoting; a
    record whose field count differs from its header's is dropped. Columns are
    matched by header name; a column absent from a file is null and carries
    `has_<col>` = false. The header is joined to its file's records on file_name;
    there is one header per file, so the join never fans out.
    """
    raw = read_table(spark, data_dir, "cust_daily_lines")
    headers = raw.where(F.col("line_no") == 1).select(
        "file_name", split_plain(F.col("value")).alias("_hdr")
    )
    recs = raw.where(F.col("line_no") > 1).select(
        "line_id", "file_name", "batch_day", "line_no", split_plain(F.col("value")).alias("_v")
    )
    joined = recs.join(headers, "file_name").where(F.size("_v") == F.size("_hdr"))
    out = [F.col(c) for c in ("line_id", "file_name", "batch_day", "line_no")]
    for name in ("custid", "fname", "lname", "age", "prof", "city"):
        pos = F.array_position(F.col("_hdr"), name)
        out.append(F.when(pos > 0, F.element_at(F.col("_v"), pos.cast("int"))).alias(f"_raw_{name}"))
        out.append((pos > 0).alias(f"has_{name}"))
    return joined.select(*out)


def typed_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records with a numeric id: custid bigint, age int (1-9 digits), empty fields null."""
    recs = daily_records(spark, data_dir)

    def raw(n: str) -> Column:
        return F.col(f"_raw_{n}")

    typed = recs.where(digits_only(raw("custid"), 1, 18)).select(
        "line_id",
        "file_name",
        "batch_day",
        "line_no",
        raw("custid").cast("bigint").alias("custid"),
        blank_to_null(raw("fname")).alias("fname"),
        blank_to_null(raw("lname")).alias("lname"),
        F.when(digits_only(raw("age"), 1, 9), raw("age").cast("int")).alias("age"),
        blank_to_null(raw("prof")).alias("prof"),
        blank_to_null(raw("city")).alias("city"),
        *[F.col(f"has_{n}") for n in ("fname", "lname", "age", "prof", "city")],
    )
    return typed


# ---------------------------------------------------------------- transactions

def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def txnid_ok(c: Column | None = None) -> Column:
    return digits_only(F.col("txnid") if c is None else c, 1, 18)


def dated_feed(feed: DataFrame) -> DataFrame:
    """Feed rows whose dt is a real MM-dd-yyyy date, with `txndt` added; repeats kept."""
    return feed.withColumn("txndt", parse_date_exact(F.col("dt"), "MM-dd-yyyy")).where(F.col("txndt").isNotNull())


def feed_tiebreak() -> list[Column]:
    """Remaining ties go to the row least in feed column order, nulls first."""
    return [F.col(c).asc_nulls_first() for c in FEED_COLUMNS]


def current_transactions(feed: DataFrame, latest_landing: bool = False) -> DataFrame:
    """One row per numeric txnid among dated rows with a numeric txnid.

    Preference: greatest date (or latest `landed_at` if `latest_landing`), then
    greatest amount (nulls last), then the feed-order tiebreak. Columns: txnid
    (bigint), txndt, then the remaining feed columns. Planned as `row_number() = 1`
    per txnid, which Spark limits per group before the shuffle.
    """
    rows = dated_feed(feed.where(txnid_ok())).withColumn("_txnid", F.col("txnid").cast("bigint"))
    first = F.col("landed_at").desc() if latest_landing else F.col("txndt").desc()
    order = [first, F.col("amt").desc_nulls_last(), *feed_tiebreak()]
    w = Window.partitionBy("_txnid").orderBy(*order)
    best = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select(
        F.col("_txnid").alias("txnid"),
        "txndt",
        *[c for c in FEED_COLUMNS if c not in ("txnid", "dt")],
    )


def current_transactions_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_transactions(transaction_feed(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Common table expressions restating the definitions above in DuckDB SQL, used by
# the tests to check each job against an independent engine. Tables are views
# named after the landed tables.

CUSTOMER_FIELDS_SQL = """
cust_fields AS (
  SELECT line_id, value,
         list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
  FROM cust_lines)"""

GOOD_CUSTOMERS_SQL = CUSTOMER_FIELDS_SQL + """,
good_cust AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS custid, NULLIF(f[2], '') AS fname, NULLIF(f[3], '') AS lname,
         TRY_CAST(NULLIF(f[4], '') AS INTEGER) AS age, NULLIF(f[5], '') AS prof
  FROM cust_fields
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{0,9}')),
best_cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY custid ORDER BY age DESC NULLS LAST, line_id) AS rn
    FROM good_cust) WHERE rn = 1)"""

DATED_FEED_SQL = """
dated_feed AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(dt, 4) <> '0000'
                 THEN CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) END AS txndt
  FROM txn_feed)"""

CURRENT_TRANSACTIONS_SQL = DATED_FEED_SQL + """,
cur_txn AS (
  SELECT txnid_n AS txnid, txndt, custid, amt, category, product, city, state, spendby, src_file, landed_at
  FROM (
    SELECT CAST(txnid AS BIGINT) AS txnid_n, *,
           row_number() OVER (PARTITION BY CAST(txnid AS BIGINT)
             ORDER BY txndt DESC, amt DESC NULLS LAST, txnid NULLS FIRST, dt NULLS FIRST, custid NULLS FIRST,
                      amt NULLS FIRST, category NULLS FIRST, product NULLS FIRST, city NULLS FIRST,
                      state NULLS FIRST, spendby NULLS FIRST, src_file NULLS FIRST, landed_at NULLS FIRST) AS rn
    FROM dated_feed
    WHERE txndt IS NOT NULL AND regexp_full_match(txnid, '[0-9]{1,18}'))
  WHERE rn = 1)"""
