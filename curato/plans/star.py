"""The retail star schema, and spend by what was known of a customer at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.text import blank_to_null
from curato.operators import asof, joins, windows
from curato.plans.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    GOOD_CUSTOMERS_SQL,
    best_customer_per_id,
    current_transactions_in,
    customer_lines,
    good_customers,
    typed_daily_records,
)
from curato.plans.daily import DAILY_RECORDS_SQL
from curato.sinks import catalog
from curato.session import unique_table_name


# ------------------------------------------------------------------ star schema

def keyed_dimension(rows: DataFrame, natural: Sequence[str], key: str) -> DataFrame:
    """`rows`, one per natural key, with consecutive keys from 1 in the order of the natural key, nulls first."""
    return windows.row_number_global(rows, [F.asc_nulls_first(c) for c in natural], col=key)


def with_dimension_key(fact: DataFrame, dimension: DataFrame, natural: Sequence[str], key: str, pieces: int = 16) -> DataFrame:
    """Every fact once, with its dimension's key, or 0 where the dimension has no such row.

    Nulls in the natural key are equal to each other. Facts of one natural key are spread over
    `pieces`, with a copy of the dimension's row for each, so a hot one is no single task's work.
    """
    salted = fact.withColumn("_piece", F.pmod(F.xxhash64(*fact.columns), F.lit(pieces)))
    own = dimension.select(*[F.col(c).alias(f"_own_{c}") for c in natural], F.col(key).alias("_key"))
    same = F.col("_piece") == F.col("_copy")
    for c in natural:
        same = same & F.col(c).eqNullSafe(F.col(f"_own_{c}"))
    return salted.join(joins.copied(own, pieces, "_copy"), same, "left").select(*fact.columns, F.coalesce("_key", F.lit(0)).cast("long").alias(key))


def retail_star_schema_load(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Publish customer, store and product dimensions and the fact table that refers to them.

    The catalog tables are named `<prefix>_customers`, `_stores`, `_products` and `_sales`. Facts
    look their keys up in the published dimensions. Returns the fact table.
    """
    prefix = prefix or unique_table_name("retail")
    sales = current_transactions_in(spark, data_dir)
    dimensions = {
        "customers": (best_customer_per_id(good_customers(customer_lines(spark, data_dir))).drop("line_id"), ["custid"], "customer_key"),
        "stores": (sales.select("state", "city").distinct(), ["state", "city"], "store_key"),
        "products": (sales.select("category", "product").distinct(), ["category", "product"], "product_key"),
    }
    for name, (rows, natural, key) in dimensions.items():
        catalog.table_sink(keyed_dimension(rows, natural, key), f"{prefix}_{name}")
        sales = with_dimension_key(sales, spark.table(f"{prefix}_{name}"), natural, key)
    catalog.table_sink(sales.select("txnid", "txndt", "customer_key", "store_key", "product_key", "amt"), f"{prefix}_sales")
    return spark.table(f"{prefix}_sales")


RETAIL_STAR_SCHEMA_LOAD_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + CURRENT_TRANSACTIONS_SQL + """,
customers AS (SELECT custid, row_number() OVER (ORDER BY custid) AS customer_key FROM best_cust),
stores AS (SELECT state, city, row_number() OVER (ORDER BY state NULLS FIRST, city NULLS FIRST) AS store_key
           FROM (SELECT DISTINCT state, city FROM cur_txn)),
products AS (SELECT category, product, row_number() OVER (ORDER BY category NULLS FIRST, product NULLS FIRST) AS product_key
             FROM (SELECT DISTINCT category, product FROM cur_txn))
SELECT txnid, txndt, COALESCE(customer_key, 0) AS customer_key, store_key, product_key, amt
FROM cur_txn t LEFT JOIN customers USING (custid)
JOIN stores s ON t.state IS NOT DISTINCT FROM s.state AND t.city IS NOT DISTINCT FROM s.city
JOIN products p ON t.category IS NOT DISTINCT FROM p.category AND t.product IS NOT DISTINCT FROM p.product"""


# ------------------------------------------------------------------ spend as it was

def spend_by_profession_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly transactions, customers and spend by the profession that customers had on the day of purchase.

    A customer's latest daily record up to that day counts, also when it has no profession. Later
    records change nothing. Sums are taken per customer first, so no group lands in one task.
    """
    records = typed_daily_records(spark, data_dir).select(
        "custid", "batch_day", "line_id", blank_to_null(F.trim("prof")).alias("profession"))
    sales = current_transactions_in(spark, data_dir).select("custid", "txndt", "amt")
    known = asof.join_as_of(sales, records, ["custid"], "txndt", "batch_day", ["profession"], tiebreak=["line_id"])
    each = known.groupBy("profession", F.year("txndt").alias("year"), "custid").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))
    return each.groupBy("profession", "year").agg(
        F.sum("n").alias("txn_count"),
        F.count("custid").alias("customers"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("total_amt"),
    )


SPEND_BY_PROFESSION_AT_PURCHASE_SQL = "WITH " + DAILY_RECORDS_SQL + "," + CURRENT_TRANSACTIONS_SQL + """,
recs AS (SELECT custid, batch_day, line_id, NULLIF(trim(prof), '') AS profession FROM typed WHERE custid IS NOT NULL),
known AS (
  SELECT t.txnid, t.custid, year(t.txndt) AS year, t.amt,
         first(r.profession ORDER BY r.batch_day DESC, r.line_id DESC) AS profession
  FROM cur_txn t LEFT JOIN recs r ON r.custid = t.custid AND r.batch_day <= t.txndt
  GROUP BY ALL)
SELECT profession, CAST(year AS INTEGER) AS year, count(*) AS txn_count, count(DISTINCT custid) AS customers, COALESCE(sum(amt), 0.0) AS total_amt
FROM known GROUP BY profession, year"""
