"""Erasure of customers who no longer buy, and how long customers stay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.dates import parse_date_exact
from curato.functions.text import csv_fields, digits_only, split_plain
from curato.operators import joins
from curato.plans.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    CUSTOMER_FIELDS_SQL,
    DATED_FEED_SQL,
    current_transactions_in,
    customer_lines,
    transaction_feed,
)
from curato.session import ensure_checkpoint_dir, read_table, unique_table_name
from curato.sinks import catalog

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ erasure

def _with_id(lines: DataFrame, field) -> DataFrame:
    """Lines with the number in `field` as `custid`; null where it is not an id."""
    return lines.withColumn("custid", F.when(digits_only(field, 1, 18), field.try_cast("bigint")))


def daily_lines_with_id(daily: DataFrame) -> DataFrame:
    """Lines of the daily files with the `custid` that stands where their file's header says."""
    header = F.array_position(split_plain(F.col("value")), "custid").cast("int")
    headers = daily.where("line_no = 1").groupBy("file_name").agg(F.min(header).alias("_at"))
    placed = joins.join_salted(daily, headers, "file_name", "left")
    return _with_id(placed, F.get(split_plain(F.col("value")), F.col("_at") - 1)).select(*daily.columns, "custid")


def customer_retention_purge(spark: SparkSession, data_dir: str, since: str = "2024-01-01", prefix: str | None = None) -> DataFrame:
    """Erase customers without a purchase on or after `since`, and return what was removed of each.

    A purchase without a valid date may be recent, so it keeps its customer. Publishes the catalog
    tables `<prefix>_customers` and `<prefix>_daily` without the lines of erased customers,
    `<prefix>_transactions` with all transactions, those of erased customers without the id, and
    `<prefix>_log`, the table returned. Lines that name no customer stay. The landed tables are
    left as they are; whoever owns them replaces them by the published ones.
    """
    ensure_checkpoint_dir(spark)
    prefix = prefix or unique_table_name("retained")
    full, daily, feed = customer_lines(spark, data_dir), read_table(spark, data_dir, "cust_daily_lines"), transaction_feed(spark, data_dir)
    full_ids, daily_ids = _with_id(full, F.get(csv_fields(F.col("value")), 0)), daily_lines_with_id(daily)
    day = parse_date_exact(F.col("dt"), "MM-dd-yyyy")
    buying = feed.where(day.isNull() | (day >= F.lit(since).cast("date"))).select("custid")
    known = full_ids.select("custid").union(daily_ids.select("custid")).where("custid is not null").distinct()
    erased = known.join(buying.distinct(), "custid", "left_anti").withColumn("erased", F.lit(True)).checkpoint()

    marked = {name: joins.join_salted(rows, erased, "custid", "left")
              for name, rows in (("customers", full_ids), ("daily", daily_ids), ("transactions", feed))}
    for name, columns in (("customers", full.columns), ("daily", daily.columns)):
        catalog.table_sink(marked[name].where("erased is null").select(*columns), f"{prefix}_{name}")
    anonymous = marked["transactions"].withColumn("custid", F.when(F.col("erased").isNull(), F.col("custid")))
    catalog.table_sink(anonymous.select(*feed.columns), f"{prefix}_transactions")

    counts = {"customers": "full_lines", "daily": "daily_lines", "transactions": "txn_rows"}
    removed = None
    for name, rows in marked.items():
        part = rows.where("erased").select("custid", *[F.lit(int(n == name)).cast("long").alias(c) for n, c in counts.items()])
        removed = part if removed is None else removed.union(part)
    catalog.table_sink(removed.groupBy("custid").agg(*[F.sum(c).alias(c) for c in counts.values()]), f"{prefix}_log")
    log.info("retained data published as %s_*", prefix)
    return spark.table(f"{prefix}_log")


CUSTOMER_RETENTION_PURGE_SQL = f"""
WITH {CUSTOMER_FIELDS_SQL}, {DATED_FEED_SQL},
full_ids AS (SELECT CAST(f[1] AS BIGINT) AS custid FROM cust_fields WHERE regexp_full_match(f[1], '[0-9]{{1,18}}')),
headers AS (SELECT file_name, list_position(string_split(value, ','), 'custid') AS place FROM cust_daily_lines WHERE line_no = 1),
daily_fields AS (SELECT string_split(value, ',')[place] AS id FROM cust_daily_lines JOIN headers USING (file_name) WHERE place > 0),
daily_ids AS (SELECT CAST(id AS BIGINT) AS custid FROM daily_fields WHERE regexp_full_match(id, '[0-9]{{1,18}}')),
erased AS (
  SELECT custid FROM (SELECT custid FROM full_ids UNION SELECT custid FROM daily_ids) ids
  WHERE NOT EXISTS (SELECT 1 FROM dated_feed t WHERE t.custid = ids.custid AND (txndt IS NULL OR txndt >= DATE '2024-01-01')))
SELECT custid, COALESCE(a.n, 0) AS full_lines, COALESCE(b.n, 0) AS daily_lines, COALESCE(c.n, 0) AS txn_rows
FROM erased
LEFT JOIN (SELECT custid, count(*) AS n FROM full_ids GROUP BY 1) a USING (custid)
LEFT JOIN (SELECT custid, count(*) AS n FROM daily_ids GROUP BY 1) b USING (custid)
LEFT JOIN (SELECT custid, count(*) AS n FROM txn_feed GROUP BY 1) c USING (custid)"""


# ------------------------------------------------------------------ cohorts

def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each month after.

    A customer is reduced to the set of months with a purchase before anything is compared, so
    the number of purchases does not matter. In the first month all of a cohort are active.
    """
    month = F.trunc("txndt", "month")
    customers = current_transactions_in(spark, data_dir).where("custid is not null").groupBy("custid").agg(
        F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort and month from here on.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
months AS (SELECT DISTINCT custid, CAST(date_trunc('month', txndt) AS DATE) AS month FROM cur_txn WHERE custid IS NOT NULL),
won AS (SELECT custid, min(month) AS cohort FROM months GROUP BY custid),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM won GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM months JOIN won USING (custid) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size"""
