"""Customer relations: scores of buying customers, and the mail directory."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.udfs import udf_sql
from curato.operators import joins, windows
from curato.plans.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    GOOD_CUSTOMERS_SQL,
    best_customer_per_id,
    current_transactions_in,
    customer_lines,
    good_customers,
)
from curato.session import ensure_checkpoint_dir, unique_table_name
from curato.sinks import catalog


# ------------------------------------------------------------------ recency, frequency, spend

RFM_MEASURES = {"recency_score": "last_txndt", "frequency_score": "txn_count", "spend_score": "total_amt"}


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buying customer from 1 to 5 on latest purchase, number of purchases and spend.

    A score tells which fifth of all customers has a smaller measure; equal measures score alike.
    """
    ensure_checkpoint_dir(spark)
    buying = current_transactions_in(spark, data_dir).where("custid is not null").groupBy("custid").agg(
        F.max("txndt").alias("last_txndt"),
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.col("amt").cast("decimal(18,2)")), F.lit(0)).cast("decimal(18,2)").alias("total_amt"),
    ).checkpoint()
    customers = buying.count()
    scored = buying
    for score, measure in RFM_MEASURES.items():
        fifth = F.expr(f"cast(1 + 5 * below div {max(customers, 1)} as int)").alias(score)
        scored = joins.join_salted(scored, windows.value_ranks(buying, measure).select(measure, fifth), measure)
    return scored.select(*buying.columns, *RFM_MEASURES)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
buying AS (
  SELECT custid, max(txndt) AS last_txndt, count(*) AS txn_count,
         CAST(COALESCE(sum(CAST(amt AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_amt
  FROM cur_txn WHERE custid IS NOT NULL GROUP BY custid)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_txndt) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amt) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buying"""


# ------------------------------------------------------------------ mail directory

def plain_letters(names: pd.Series) -> pd.Series:
    """Names in the letters a to z: accents are taken off, anything else is left out; null gives empty text."""
    return names.fillna("").str.lower().str.normalize("NFD").str.replace("[^a-z]+", "", regex=True)


def customer_mail_directory(spark: SparkSession, data_dir: str, domain: str = "example.com", table: str | None = None) -> DataFrame:
    """Publish a unique mail address for every customer, first name, dot, last name, as a catalog table.

    Of customers with the same plain name the one with the smallest id has the name alone, the
    next ones have 2, 3 and so on behind it; customers without a name have no address. SQL
    queries of the session can call the rule for names as `plain_letters`. Customers are numbered
    over all names at once, so a name that very many share is spread over tasks.
    """
    udf_sql(spark, "plain_letters", plain_letters)
    customers = best_customer_per_id(good_customers(customer_lines(spark, data_dir)))
    named = customers.selectExpr("custid", "plain_letters(fname) AS first", "plain_letters(lname) AS last").select(
        "custid", F.concat_ws(".", F.expr("nullif(first, '')"), F.expr("nullif(last, '')")).alias("base"))
    numbered = windows.row_number_global(named, [F.col("base"), F.col("custid")], col="place")
    starts = numbered.groupBy("base").agg(F.min("place").alias("start"))
    nth = F.col("place") - F.col("start") + 1
    mail = F.concat("base", F.when(nth > 1, nth.cast("string")).otherwise(""), F.lit("@" + domain))
    table = table or unique_table_name("customer_mail")
    catalog.table_sink(joins.join_salted(numbered, starts, "base").select("custid", F.when(F.col("base") != "", mail).alias("mailid")), table)
    return spark.table(table)


CUSTOMER_MAIL_DIRECTORY_SQL = f"""
WITH {GOOD_CUSTOMERS_SQL},
plain AS (
  SELECT custid, regexp_replace(strip_accents(lower(COALESCE(fname, ''))), '[^a-z]', '', 'g') AS a,
         regexp_replace(strip_accents(lower(COALESCE(lname, ''))), '[^a-z]', '', 'g') AS b
  FROM best_cust),
named AS (SELECT custid, a || CASE WHEN a <> '' AND b <> '' THEN '.' ELSE '' END || b AS base FROM plain),
numbered AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY custid) AS n FROM named)
SELECT custid, CASE WHEN base <> '' THEN base || CASE WHEN n > 1 THEN CAST(n AS VARCHAR) ELSE '' END || '@example.com' END AS mailid
FROM numbered"""
