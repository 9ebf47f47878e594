"""One ledger from bank statements, extracted statement tables and payment-app pages."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.masking import mask_digits
from curato.operators import setops
from curato.operators.statements import WALLET_DATE, statement_tables_to_rows
from curato.session import fresh_path, read_table

log = logging.getLogger(__name__)

LEDGER_SOURCES = ("bank_stmt", "stmt_tables", "wallet_pages")


def _entries(rows: DataFrame, source: str, date: Column) -> DataFrame:
    """Rows of date, details, type and amount as ledger entries; those that do not parse are left out."""
    kind = F.upper(F.trim("txn_type"))
    plain = F.regexp_replace("amount", "[₹,]", "")
    return rows.select(
        F.lit(source).alias("source"),
        date.alias("txn_date"),
        F.when(kind.isin("DEBIT", "DR"), "debit").when(kind.isin("CREDIT", "CR"), "credit").alias("kind"),
        F.when(plain.rlike(r"^[0-9]{1,12}(\.[0-9]{1,2})?\z"), plain.try_cast("decimal(14,2)")).alias("amount"),
        "details",
    ).dropna(subset=["txn_date", "kind", "amount"])


def _shaped_date(text: Column, shape: str, layout: str) -> Column:
    return F.when(text.rlike(rf"^{shape}\z"), F.try_to_date(text, layout))


def wallet_page_entries(pages: DataFrame) -> DataFrame:
    """One row per page: its last date, last payee line, and the ends of its last DEBIT or CREDIT line."""
    lines = F.transform(F.split("text", "\n", -1), lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    last = lambda test: F.try_element_at(F.filter("lines", test), F.lit(-1))
    either = lambda a, b: last(lambda s: s.contains(a) | s.contains(b))
    found = pages.select(lines.alias("lines")).select(
        F.regexp_extract(last(lambda s: s.rlike(WALLET_DATE)), WALLET_DATE, 0).alias("txn_date"),
        either("Transfer to", "Received from").alias("details"),
        F.split(either("DEBIT", "CREDIT"), " +", -1).alias("ends"))
    return found.select("txn_date", "details", F.get("ends", 0).alias("txn_type"), F.try_element_at("ends", F.lit(-1)).alias("amount"))


def statement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entries of the three sources with their source, appended by position, repeats kept."""
    bank, tables, pages = (read_table(spark, data_dir, t) for t in LEDGER_SOURCES)
    text = F.col("txn_date")
    short, long = (_shaped_date(text, "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{%d}" % n, f"d-MMM-{'y' * n}") for n in (2, 4))
    return setops.union_all(
        _entries(bank, "bank_stmt", _shaped_date(text, "[0-9]{2}/[0-9]{2}/[0-9]{2}", "dd/MM/yy")),
        _entries(statement_tables_to_rows(tables), "stmt_tables", _shaped_date(text, "[0-9]{2} [A-Za-z]{3} [0-9]{4}", "dd MMM yyyy")),
        _entries(wallet_page_entries(pages), "wallet_pages", F.coalesce(short, long)),
    )


def payee(details: Column) -> Column:
    """Details in upper case with numbers masked and white space evened out, so that repeated payees meet."""
    return F.trim(F.regexp_replace(mask_digits(F.upper(details)), r"(?U)\s+", " "))


def statement_payee_directory(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every payee's entries per kind over all statements, read from the ledger that this job stores."""
    out = out_path or fresh_path(spark, "statement_ledger")
    statement_ledger(spark, data_dir).withColumn("payee", payee(F.col("details"))).write.mode("error").parquet(out)
    log.info("statement ledger written to %s", out)
    named = [F.max(F.when(F.col("source") == s, 1).otherwise(0)) for s in LEDGER_SOURCES]
    return spark.read.parquet(out).groupBy("payee", "kind").agg(
        F.count(F.lit(1)).alias("entries"),
        (named[0] + named[1] + named[2]).alias("sources"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amt"),
    )


STATEMENT_PAYEE_DIRECTORY_SQL = r"""
WITH bank AS (
  SELECT 'bank_stmt' AS source, details, txn_type, amount,
         CASE WHEN regexp_full_match(txn_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
              THEN try_strptime(left(txn_date, 6) || '20' || right(txn_date, 2), '%d/%m/%Y') END AS d
  FROM bank_stmt),
cells AS (SELECT unnest(tbl) AS r FROM (SELECT unnest(tables) AS tbl FROM stmt_tables)),
extracted AS (
  SELECT 'stmt_tables' AS source, r[2] AS details, r[3] AS txn_type, r[4] AS amount,
         CASE WHEN regexp_full_match(r[1], '[0-9]{2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(r[1], '%d %b %Y') END AS d
  FROM cells),
pages AS (SELECT list_transform(string_split(text, chr(10)), lambda s: regexp_replace(s, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS l FROM wallet_pages),
lines AS (
  SELECT regexp_extract(list_filter(l, lambda s: regexp_matches(s, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2,4}'))[-1],
                        '([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2,4})', ['d', 'm', 'y']) AS p,
         list_filter(l, lambda s: contains(s, 'Transfer to') OR contains(s, 'Received from'))[-1] AS details,
         string_split(list_filter(l, lambda s: contains(s, 'DEBIT') OR contains(s, 'CREDIT'))[-1], ' ') AS ends
  FROM pages),
wallet AS (
  SELECT 'wallet_pages' AS source, details, ends[1] AS txn_type, ends[-1] AS amount,
         CASE WHEN length(p.y) IN (2, 4) THEN try_strptime(p.d || '-' || p.m || '-' || CASE WHEN length(p.y) = 2 THEN '20' ELSE '' END || p.y, '%d-%b-%Y') END AS d
  FROM lines),
ledger AS (
  SELECT source, CAST(d AS DATE) AS d,
         CASE WHEN upper(trim(txn_type)) IN ('DEBIT', 'DR') THEN 'debit' WHEN upper(trim(txn_type)) IN ('CREDIT', 'CR') THEN 'credit' END AS kind,
         CASE WHEN regexp_full_match(regexp_replace(amount, '[₹,]', '', 'g'), '[0-9]{1,12}(\.[0-9]{1,2})?')
              THEN CAST(regexp_replace(amount, '[₹,]', '', 'g') AS DECIMAL(14,2)) END AS amt,
         trim(regexp_replace(regexp_replace(upper(details), '\p{Nd}+', '@@@', 'g'), '[\s\pZ]+', ' ', 'g')) AS payee
  FROM (SELECT source, details, txn_type, amount, d FROM bank UNION ALL SELECT * FROM extracted UNION ALL SELECT * FROM wallet))
SELECT payee, kind, count(*) AS entries, CAST(count(DISTINCT source) AS INTEGER) AS sources, min(d) AS first_date, max(d) AS last_date,
       CAST(sum(amt) AS DECIMAL(18,2)) AS total_amt
FROM ledger WHERE d IS NOT NULL AND kind IS NOT NULL AND amt IS NOT NULL GROUP BY payee, kind"""
