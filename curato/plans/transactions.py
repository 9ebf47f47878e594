"""Transaction-feed jobs: dedup, dates, numbering, rollups, rankings and customer lookups.

Most start from the *current transactions* of `curato.plans.inputs`: one row per
numeric txnid among rows with a real MM-dd-yyyy date.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.bands import age_band
from curato.functions.dates import month_boundaries, month_edge_flags, parse_date_first_format
from curato.operators import aggregates, joins, windows
from curato.plans.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    DATED_FEED_SQL,
    FEED_COLUMNS,
    GOOD_CUSTOMERS_SQL,
    best_customer_per_id,
    current_transactions,
    customer_lines,
    dated_feed,
    feed_tiebreak,
    good_customers,
    known_customer_ids,
    transaction_feed,
    txnid_ok,
)
from curato.session import ensure_checkpoint_dir, fresh_path

log = logging.getLogger(__name__)

DEFAULT_MONTH = (2024, 12)
DEFAULT_PREVIOUS_MONTH = (2024, 11)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_transactions(transaction_feed(spark, data_dir))


def _in_month(date_col: Column, month: tuple[int, int]) -> Column:
    """A range predicate on the parsed date."""
    y, m = month
    start = F.make_date(F.lit(y), F.lit(m), F.lit(1))
    return (date_col >= start) & (date_col < F.add_months(start, 1))


def _landed_in_month(month: tuple[int, int]) -> Column:
    """Prefilter on the landed MM-dd-yyyy text of `dt` for one month.

    Prefix and suffix tests are pushed into the Parquet scan, so row groups of other
    months are skipped before any date is parsed; the exact date test still follows.
    """
    y, m = month
    dt = F.col("dt")
    return dt.startswith(f"{m:02d}-") & dt.endswith(f"-{y:04d}")


# ------------------------------------------------------------------ dedup and dates

def txn_dedup_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per txnid: latest date, then largest amount, then feed order."""
    return _current(spark, data_dir)


TXN_DEDUP_BY_PRIORITY_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT * FROM cur_txn"""


def txn_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed dt with the date it names, the layout used and its row count."""
    feed = transaction_feed(spark, data_dir)
    counts = feed.where(F.col("dt").isNotNull()).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    txndt, layout = parse_date_first_format(F.col("dt"))
    return counts.select("dt", txndt.alias("txndt"), layout.alias("format"), "rows")


TXN_DATE_NORMALIZE_SQL = """
WITH d AS (SELECT dt, count(*) AS rows FROM txn_feed WHERE dt IS NOT NULL GROUP BY dt),
p AS (SELECT dt, rows,
        CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(dt, 4) <> '0000'
             THEN CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) END AS d1,
        CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND right(dt, 4) <> '0000'
             THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END AS d2,
        CASE WHEN regexp_full_match(dt, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND left(dt, 4) <> '0000'
             THEN CAST(try_strptime(dt, '%Y/%m/%d') AS DATE) END AS d3
      FROM d)
SELECT dt, COALESCE(d1, d2, d3) AS txndt,
       CASE WHEN d1 IS NOT NULL THEN 'MM-dd-yyyy' WHEN d2 IS NOT NULL THEN 'MM/dd/yyyy'
            WHEN d3 IS NOT NULL THEN 'yyyy/MM/dd' END AS format, rows
FROM p"""


def txn_late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = 2) -> DataFrame:
    """Per landing day: rows, rows landed more than `late_days` after their date, worst lag."""
    rows = dated_feed(transaction_feed(spark, data_dir)).select(
        F.to_date("landed_at").alias("landing_day"), "txndt"
    )
    lag = F.datediff(F.col("landing_day"), F.col("txndt"))
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min("txndt").alias("oldest_txndt"),
    )


TXN_LATE_ARRIVAL_REPORT_SQL = "WITH " + DATED_FEED_SQL + """
SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - txndt > 2) AS late_rows,
       CAST(max(CAST(landed_at AS DATE) - txndt) AS INTEGER) AS max_lag_days, min(txndt) AS oldest_txndt
FROM dated_feed WHERE txndt IS NOT NULL GROUP BY 1"""


def txn_month_edge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month boundaries and first/last-day flags of each current transaction."""
    cur = _current(spark, data_dir)
    d = F.col("txndt")
    first, last = month_edge_flags(d)
    return cur.select(
        "txnid",
        "txndt",
        *[c.alias(n) for n, c in month_boundaries(d).items()],
        first.alias("firstday_ind"),
        last.alias("lastday_ind"),
    )


TXN_MONTH_EDGE_DAYS_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT txnid, txndt, CAST(txndt + 1 AS DATE) AS next_day, CAST(txndt - 1 AS DATE) AS prev_day,
       CAST(date_trunc('month', txndt) AS DATE) AS first_day_month, last_day(txndt) AS last_day_month,
       CAST(date_trunc('month', txndt) + INTERVAL 1 MONTH AS DATE) AS next_month_first_day,
       CAST(date_trunc('month', txndt) - INTERVAL 1 DAY AS DATE) AS prev_month_last_day,
       CAST(date_trunc('year', txndt) AS DATE) AS year_first_day,
       CAST(txndt + INTERVAL 1 MONTH AS DATE) AS month_plus_one,
       CASE WHEN txndt = date_trunc('month', txndt) THEN 'Y' ELSE 'N' END AS firstday_ind,
       CASE WHEN txndt = last_day(txndt) THEN 'Y' ELSE 'N' END AS lastday_ind
FROM cur_txn"""


# ------------------------------------------------------------------ numbering

GLOBAL_ORDER = ("txndt", "landed_at", "src_file", "txnid", "custid", "amt", "category", "product", "city",
                "state", "spendby")


def txn_global_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated feed row numbered 1..N by date, then the remaining columns."""
    rows = dated_feed(transaction_feed(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in GLOBAL_ORDER]
    numbered = windows.row_number_global(rows, order, "sno")
    return numbered.select("sno", "txndt", *FEED_COLUMNS)


def txn_summary_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, category): count and amount, with a consecutive id from 0 in key order."""
    summary = _current(spark, data_dir).groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt")
    )
    keyed = windows.surrogate_key(summary, [F.col("state").asc_nulls_first(), F.col("category").asc_nulls_first()])
    return keyed.select("sk", "state", "category", "txn_count", "total_amt")


TXN_SUMMARY_SURROGATE_KEY_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """,
s AS (SELECT state, category, count(*) AS txn_count, sum(amt) AS total_amt FROM cur_txn GROUP BY ALL)
SELECT row_number() OVER (ORDER BY state NULLS FIRST, category NULLS FIRST) - 1 AS sk, * FROM s"""


# ------------------------------------------------------------------ grouped summaries

def txn_spend_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, min and max amount per (state, year, month)."""
    cur = _current(spark, data_dir)
    keys = [F.col("state"), F.year("txndt").alias("year"), F.month("txndt").alias("month")]
    return aggregates.agg_group_metrics(cur, keys, "amt")


TXN_SPEND_BY_STATE_MONTH_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT state, CAST(year(txndt) AS INTEGER) AS year, CAST(month(txndt) AS INTEGER) AS month, count(*) AS txn_count,
       sum(amt) AS total_amt, avg(amt) AS avg_amt, min(amt) AS min_amt, max(amt) AS max_amt
FROM cur_txn GROUP BY ALL"""


def _count_and_sum() -> list[Column]:
    return [F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt")]


def txn_rollup_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and amounts by (state, city), state subtotals and a grand total."""
    out = aggregates.agg_rollup(_current(spark, data_dir), ["state", "city"], _count_and_sum())
    return out.select("state", "city", "gid", "txn_count", "total_amt")


TXN_ROLLUP_STATE_CITY_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT state, city, CAST(grouping(state, city) AS INTEGER) AS gid, count(*) AS txn_count, sum(amt) AS total_amt
FROM cur_txn GROUP BY ROLLUP (state, city)"""


def txn_cube_category_spendby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and amounts for every subset of (category, spendby)."""
    out = aggregates.agg_cube(_current(spark, data_dir), ["category", "spendby"], _count_and_sum())
    return out.select("category", "spendby", "gid", "txn_count", "total_amt")


TXN_CUBE_CATEGORY_SPENDBY_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT category, spendby, CAST(grouping(category, spendby) AS INTEGER) AS gid, count(*) AS txn_count,
       sum(amt) AS total_amt
FROM cur_txn GROUP BY CUBE (category, spendby)"""

PAYMENT_KINDS = ("credit", "cash", "debit", "wallet")


def txn_pivot_spendby(spark: SparkSession, data_dir: str, kinds: Sequence[str] = PAYMENT_KINDS) -> DataFrame:
    """Amount per category with one column per payment kind (exact, case-sensitive)."""
    return aggregates.agg_pivot(_current(spark, data_dir), ["category"], "spendby", kinds, F.sum("amt"))


TXN_PIVOT_SPENDBY_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT category, sum(amt) FILTER (WHERE spendby = 'credit') AS credit, sum(amt) FILTER (WHERE spendby = 'cash') AS cash,
       sum(amt) FILTER (WHERE spendby = 'debit') AS debit, sum(amt) FILTER (WHERE spendby = 'wallet') AS wallet
FROM cur_txn GROUP BY category"""


def month_slice_compare(
    spark: SparkSession,
    data_dir: str,
    first: tuple[int, int] = DEFAULT_PREVIOUS_MONTH,
    second: tuple[int, int] = DEFAULT_MONTH,
) -> DataFrame:
    """Distinct (city, category, spendby) of two months: in both, only the first, only the second.

    One aggregate over both months replaces the intersect and the two excepts;
    grouping treats nulls as equal, as the set operations do.
    """
    feed = transaction_feed(spark, data_dir).where(_landed_in_month(first) | _landed_in_month(second))
    rows = dated_feed(feed)
    in1, in2 = _in_month(F.col("txndt"), first), _in_month(F.col("txndt"), second)
    flags = rows.where(in1 | in2).groupBy("city", "category", "spendby").agg(
        F.max(in1).alias("_in1"), F.max(in2).alias("_in2")
    )
    membership = F.when(F.col("_in1") & F.col("_in2"), "both").when(F.col("_in1"), "first_only").otherwise(
        "second_only"
    )
    return flags.select("city", "category", "spendby", membership.alias("membership"))


MONTH_SLICE_COMPARE_SQL = "WITH " + DATED_FEED_SQL + """,
a AS (SELECT DISTINCT city, category, spendby FROM dated_feed WHERE txndt >= DATE '2024-11-01' AND txndt < DATE '2024-12-01'),
b AS (SELECT DISTINCT city, category, spendby FROM dated_feed WHERE txndt >= DATE '2024-12-01' AND txndt < DATE '2025-01-01')
SELECT *, 'both' AS membership FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT *, 'first_only' FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT *, 'second_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""


def txn_total_by_chosen_column(spark: SparkSession, data_dir: str, col: str = "category") -> DataFrame:
    """Rows and amount per value of a column chosen at run time, bound as an identifier."""
    allowed = ("category", "city", "state", "spendby")
    if col not in allowed:
        raise ValueError(f"column {col!r} is not one of {allowed}")
    feed = transaction_feed(spark, data_dir)
    return spark.sql(
        "SELECT CAST(IDENTIFIER(:col) AS STRING) AS group_value, count(*) AS txn_count, sum(amt) AS total_amt "
        "FROM {feed} GROUP BY IDENTIFIER(:col)",
        args={"col": col},
        feed=feed,
    )


TXN_TOTAL_BY_CHOSEN_COLUMN_SQL = """
SELECT category AS group_value, count(*) AS txn_count, sum(amt) AS total_amt FROM txn_feed GROUP BY category"""


def txn_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 10) -> DataFrame:
    """A Bernoulli sample of the feed: each row kept independently with `fraction`.

    A hash of the row's place (file name and position in the file) and the seed decides, so the
    same rows stay however the files are split, and repeated rows are decided one by one.
    """
    feed = transaction_feed(spark, data_dir)
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return feed.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40))).select(*FEED_COLUMNS)


def txn_amount_quantiles(
    spark: SparkSession, data_dir: str, ps: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of the current amounts; rank error about 1/`accuracy`."""
    return aggregates.summary_quantiles(_current(spark, data_dir), "amt", ps, accuracy)


# ------------------------------------------------------------------ rankings

def top_txns_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The `k` largest current transactions (amount descending, then txnid)."""
    order = [F.col("amt").desc_nulls_last(), F.col("txnid").asc()]
    top = _current(spark, data_dir).orderBy(*order).limit(k)
    ranked = top.withColumn("rno", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rno", "txnid", "custid", "txndt", "amt")


TOP_TXNS_OVERALL_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY amt DESC NULLS LAST, txnid) AS INTEGER) AS rno,
                      txnid, custid, txndt, amt FROM cur_txn) WHERE rno <= 10"""


def top_spenders_ranked(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Customers by exact total spend with rank and dense rank, keeping ranks up to `k`.

    Customers are first counted per total, and only the `k` greatest totals are ranked, in
    one task; customers with those totals take their ranks from that table, however many tie.
    """
    ensure_checkpoint_dir(spark)
    cur = _current(spark, data_dir).where(F.col("custid").isNotNull() & F.col("amt").isNotNull())
    totals = cur.groupBy("custid").agg(
        F.sum(F.col("amt").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_amt")
    ).checkpoint(eager=True)
    top = totals.groupBy("total_amt").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("total_amt").desc()).limit(k)
    w = Window.orderBy(F.col("total_amt").desc())
    before = F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = top.select("total_amt", (before + 1).cast("int").alias("rnk"), F.row_number().over(w).cast("int").alias("dense_rnk"))
    ranked = totals.join(F.broadcast(ranks.where(F.col("rnk") <= k)), "total_amt")
    return ranked.select("custid", "total_amt", "rnk", "dense_rnk")


TOP_SPENDERS_RANKED_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """,
t AS (SELECT custid, CAST(sum(CAST(amt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amt FROM cur_txn
      WHERE custid IS NOT NULL AND amt IS NOT NULL GROUP BY custid)
SELECT * FROM (SELECT custid, total_amt, CAST(rank() OVER (ORDER BY total_amt DESC) AS INTEGER) AS rnk,
                      CAST(dense_rank() OVER (ORDER BY total_amt DESC) AS INTEGER) AS dense_rnk FROM t)
WHERE rnk <= 10"""


def _customer_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).where(F.col("custid").isNotNull())


def customer_top_txns(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each customer's `n` largest transactions, numbered from 1."""
    order = [F.col("amt").desc_nulls_last(), F.col("txnid").asc()]
    top = windows.top_n_per_group(_customer_txns(spark, data_dir), ["custid"], order, n, "rno")
    return top.select("custid", F.col("rno").cast("int").alias("rno"), "txnid", "txndt", "amt")


CUSTOMER_TOP_TXNS_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT * FROM (SELECT custid, CAST(row_number() OVER (PARTITION BY custid ORDER BY amt DESC NULLS LAST, txnid) AS INTEGER) AS rno,
                      txnid, txndt, amt FROM cur_txn WHERE custid IS NOT NULL) WHERE rno <= 3"""


def customer_nth_txn(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each customer's nth transaction in time (by date, then txnid)."""
    order = [F.col("txndt").asc(), F.col("txnid").asc()]
    nth = windows.nth_per_group(_customer_txns(spark, data_dir), ["custid"], order, n)
    return nth.select("custid", "txnid", "txndt", "amt")


CUSTOMER_NTH_TXN_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT custid, txnid, txndt, amt FROM (
  SELECT *, row_number() OVER (PARTITION BY custid ORDER BY txndt, txnid) AS rn FROM cur_txn WHERE custid IS NOT NULL)
WHERE rn = 2"""


def customer_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction as a customer's first, last, or a rise or fall against the previous one."""
    order = [F.col("txndt").asc(), F.col("txnid").asc()]
    txns = _customer_txns(spark, data_dir).select("txnid", "custid", "txndt", "amt")
    trend = windows.purchase_trend(txns, ["custid"], order, "amt")
    return trend.select("txnid", "custid", "txndt", "amt", "prev_amt", "next_amt", "pattern")


CUSTOMER_PURCHASE_TREND_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """,
n AS (SELECT txnid, custid, txndt, amt,
             lag(amt) OVER w AS prev_amt, lead(amt) OVER w AS next_amt,
             lag(1) OVER w IS NULL AS no_prev, lead(1) OVER w IS NULL AS no_next
      FROM cur_txn WHERE custid IS NOT NULL WINDOW w AS (PARTITION BY custid ORDER BY txndt, txnid))
SELECT txnid, custid, txndt, amt, prev_amt, next_amt,
       CASE WHEN no_prev THEN 'First Trans' WHEN no_next THEN 'Last Trans'
            WHEN amt >= prev_amt THEN 'Purchase Capacity Increased'
            WHEN amt < prev_amt THEN 'Purchase Capacity Decreased' END AS pattern
FROM n"""


def txn_max_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole current transactions holding their customer's largest amount; ties all stay."""
    best = joins.join_group_max(_customer_txns(spark, data_dir), ["custid"], "amt")
    return best.select("txnid", "custid", "txndt", "amt", "category", "product")


TXN_MAX_PER_CUSTOMER_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """
SELECT txnid, custid, txndt, amt, category, product FROM (
  SELECT *, max(amt) OVER (PARTITION BY custid) AS m FROM cur_txn WHERE custid IS NOT NULL) WHERE amt = m"""


# ------------------------------------------------------------------ customers meet transactions

def _known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_customer_ids(good_customers(customer_lines(spark, data_dir)))


def txn_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per custid that matches no known customer (null custids excluded).

    The feed is reduced to one row per custid before the anti join.
    """
    per_id = transaction_feed(spark, data_dir).where(F.col("custid").isNotNull()).groupBy("custid").agg(
        F.count(F.lit(1)).alias("txn_rows")
    )
    return per_id.join(_known_ids(spark, data_dir), "custid", "left_anti")


TXN_ORPHANS_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT custid, count(*) AS txn_rows FROM txn_feed
WHERE custid IS NOT NULL AND custid NOT IN (SELECT custid FROM good_cust) GROUP BY custid"""


def dormant_customers(spark: SparkSession, data_dir: str, month: tuple[int, int] = DEFAULT_MONTH) -> DataFrame:
    """Known customers with no dated feed row in `month`; null custids change nothing."""
    active = (
        dated_feed(transaction_feed(spark, data_dir).where(_landed_in_month(month)))
        .where(_in_month(F.col("txndt"), month) & F.col("custid").isNotNull())
        .select("custid")
        .distinct()
    )
    return _known_ids(spark, data_dir).join(active, "custid", "left_anti")


DORMANT_CUSTOMERS_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + DATED_FEED_SQL + """
SELECT DISTINCT custid FROM good_cust g
WHERE NOT EXISTS (SELECT 1 FROM dated_feed t WHERE t.custid = g.custid
                  AND t.txndt >= DATE '2024-12-01' AND t.txndt < DATE '2025-01-01')"""


def customer_activity_by_month(
    spark: SparkSession, data_dir: str, month: tuple[int, int] = DEFAULT_MONTH
) -> DataFrame:
    """Active and dormant customers per profession in `month`, with their count and spend.

    The month's transactions are deduplicated by txnid, reduced to one row per
    customer, then left-joined to the customers: a join that cannot fan out.
    """
    good = good_customers(customer_lines(spark, data_dir))
    first_line = Window.partitionBy("custid").orderBy("line_id")
    prof = F.upper(F.trim(F.col("prof")))
    customers = (
        good.withColumn("_rn", F.row_number().over(first_line))
        .where(F.col("_rn") == 1)
        .select("custid", F.when(prof != "", prof).alias("profession"))
    )
    feed = transaction_feed(spark, data_dir).where(_landed_in_month(month) & txnid_ok())
    rows = dated_feed(feed).where(_in_month(F.col("txndt"), month))
    w = Window.partitionBy(F.col("txnid").cast("bigint")).orderBy(F.col("amt").desc_nulls_last(), *feed_tiebreak())
    month_txns = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    per_cust = month_txns.where(F.col("custid").isNotNull()).groupBy("custid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amt").alias("_amt")
    )
    joined = joins.lookup_activity(customers, per_cust, "custid")
    return joined.groupBy("profession").agg(
        F.count("_n").alias("active"),
        F.count_if(F.col("_n").isNull()).alias("dormant"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("txns"),
        F.coalesce(F.sum("_amt"), F.lit(0.0)).alias("sum_amt"),
    )


CUSTOMER_ACTIVITY_BY_MONTH_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + DATED_FEED_SQL + """,
c AS (SELECT custid, NULLIF(upper(trim(prof)), '') AS profession FROM (
        SELECT *, row_number() OVER (PARTITION BY custid ORDER BY line_id) AS rn FROM good_cust) WHERE rn = 1),
m AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY CAST(txnid AS BIGINT)
          ORDER BY amt DESC NULLS LAST, txnid NULLS FIRST, dt NULLS FIRST, custid NULLS FIRST, amt NULLS FIRST,
                   category NULLS FIRST, product NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                   spendby NULLS FIRST, src_file NULLS FIRST, landed_at NULLS FIRST) AS rn
        FROM dated_feed WHERE regexp_full_match(txnid, '[0-9]{1,18}')
          AND txndt >= DATE '2024-12-01' AND txndt < DATE '2025-01-01') WHERE rn = 1),
a AS (SELECT custid, count(*) AS n, sum(amt) AS amt FROM m WHERE custid IS NOT NULL GROUP BY custid)
SELECT profession, count(a.custid) AS active, count(*) - count(a.custid) AS dormant,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS txns, COALESCE(sum(amt), 0.0) AS sum_amt
FROM c LEFT JOIN a USING (custid) GROUP BY profession"""


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer and calendar month: count, sum, mean, min and max amount.

    The transactions are aggregated first, so the semi join with the known ids sees one
    row per customer and month and a customer holding many transactions cannot skew it.
    """
    keys = [F.col("custid"), F.year("txndt").alias("year"), F.month("txndt").alias("month")]
    monthly = aggregates.agg_group_metrics(_current(spark, data_dir), keys, "amt")
    return monthly.join(_known_ids(spark, data_dir), "custid", "left_semi")


CUSTOMER_MONTHLY_SPEND_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + CURRENT_TRANSACTIONS_SQL + """
SELECT custid, CAST(year(txndt) AS INTEGER) AS year, CAST(month(txndt) AS INTEGER) AS month, count(*) AS txn_count,
       sum(amt) AS total_amt, avg(amt) AS avg_amt, min(amt) AS min_amt, max(amt) AS max_amt
FROM cur_txn WHERE custid IN (SELECT custid FROM good_cust) GROUP BY ALL"""


def customer_txn_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of inner, left, right, full, semi and anti joins of known ids with the feed.

    The counts follow from one aggregate of the feed per custid joined to the ids,
    so no join result is ever materialized. The null custid forms its own group,
    which matches no id and so counts among the unmatched feed rows.
    """
    ids = _known_ids(spark, data_dir).withColumn("_l", F.lit(1))
    per_id = transaction_feed(spark, data_dir).groupBy("custid").agg(F.count(F.lit(1)).alias("_r"))
    both = ids.join(per_id, "custid", "full")
    s = both.agg(
        F.coalesce(F.sum(F.when(F.col("_l").isNotNull(), F.col("_r"))), F.lit(0)).alias("inner"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("l_only"),
        F.coalesce(F.sum(F.when(F.col("_l").isNull(), F.col("_r"))), F.lit(0)).alias("r_only_ids"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("semi"),
    ).withColumn("r_only", F.col("r_only_ids"))
    pairs = [
        ("inner", F.col("inner")),
        ("left", F.col("inner") + F.col("l_only")),
        ("right", F.col("inner") + F.col("r_only")),
        ("full", F.col("inner") + F.col("l_only") + F.col("r_only")),
        ("left_semi", F.col("semi")),
        ("left_anti", F.col("l_only")),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("join_type"), c.cast("long").alias("row_count")) for n, c in pairs])
    return s.select(F.explode(rows).alias("r")).select("r.*")


CUSTOMER_TXN_JOIN_COVERAGE_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """,
ids AS (SELECT DISTINCT custid FROM good_cust)
SELECT 'inner' AS join_type, (SELECT count(*) FROM ids JOIN txn_feed t ON ids.custid = t.custid) AS row_count
UNION ALL SELECT 'left', (SELECT count(*) FROM ids LEFT JOIN txn_feed t ON ids.custid = t.custid)
UNION ALL SELECT 'right', (SELECT count(*) FROM ids RIGHT JOIN txn_feed t ON ids.custid = t.custid)
UNION ALL SELECT 'full', (SELECT count(*) FROM ids FULL JOIN txn_feed t ON ids.custid = t.custid)
UNION ALL SELECT 'left_semi', (SELECT count(*) FROM ids SEMI JOIN txn_feed t ON ids.custid = t.custid)
UNION ALL SELECT 'left_anti', (SELECT count(*) FROM ids ANTI JOIN txn_feed t ON ids.custid = t.custid)"""


def customer_360_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per known customer: band, profession, activity and favourite category.

    The current transactions are reduced once, to one row per (customer, category);
    the customer totals and the favourite category both come from that.
    """
    best = best_customer_per_id(good_customers(customer_lines(spark, data_dir)))
    cur = _current(spark, data_dir).where(F.col("custid").isNotNull())
    per_cat = cur.groupBy("custid", "category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amt").alias("_amt"),
        F.min("txndt").alias("_first"),
        F.max("txndt").alias("_last"),
    )
    named = F.col("category").isNotNull()
    activity = per_cat.groupBy("custid").agg(
        F.sum("_n").alias("txn_count"),
        F.sum("_amt").alias("total_amt"),
        F.min("_first").alias("first_txndt"),
        F.max("_last").alias("last_txndt"),
        F.min_by(F.when(named, F.col("category")), F.when(named, F.struct(-F.col("_n"), F.col("category")))).alias(
            "top_category"
        ),
    )
    out = best.join(activity, "custid", "left")
    return out.select(
        "custid",
        "age",
        age_band(F.col("age")).alias("agegroup"),
        "prof",
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("total_amt", F.lit(0.0)).alias("total_amt"),
        "first_txndt",
        "last_txndt",
        "top_category",
    )


CUSTOMER_360_SUMMARY_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + CURRENT_TRANSACTIONS_SQL + """,
a AS (SELECT custid, count(*) AS n, sum(amt) AS t, min(txndt) AS f, max(txndt) AS l FROM cur_txn
      WHERE custid IS NOT NULL GROUP BY custid),
pc AS (SELECT custid, category, count(*) AS n FROM cur_txn WHERE custid IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
fav AS (SELECT custid, category FROM (SELECT *, row_number() OVER (PARTITION BY custid ORDER BY n DESC, category) AS rn
        FROM pc) WHERE rn = 1)
SELECT b.custid, b.age, CASE WHEN age < 13 THEN 'Children' WHEN age < 19 THEN 'Teen' WHEN age IS NOT NULL THEN 'Adults' END AS agegroup,
       b.prof, COALESCE(a.n, 0) AS txn_count, COALESCE(a.t, 0.0) AS total_amt, a.f AS first_txndt, a.l AS last_txndt,
       fav.category AS top_category
FROM best_cust b LEFT JOIN a USING (custid) LEFT JOIN fav USING (custid)"""


def age_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of customer age and total spend."""
    best = best_customer_per_id(good_customers(customer_lines(spark, data_dir))).where(F.col("age").isNotNull())
    spend = _current(spark, data_dir).where(F.col("amt").isNotNull()).groupBy("custid").agg(
        F.sum("amt").alias("spend")
    )
    pairs = best.select("custid", "age").join(spend, "custid")
    return aggregates.stat_corr_cov(pairs, "age", "spend")


AGE_SPEND_CORRELATION_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + CURRENT_TRANSACTIONS_SQL + """,
s AS (SELECT custid, sum(amt) AS spend FROM cur_txn WHERE amt IS NOT NULL GROUP BY custid),
p AS (SELECT CAST(b.age AS DOUBLE) AS x, s.spend AS y FROM best_cust b JOIN s USING (custid) WHERE b.age IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr,
       CASE WHEN count(*) >= 2 THEN covar_samp(x, y) END AS cov
FROM p"""


WIDE_COLUMNS = ("sno", "txnid", "txndt", "custid", "fname", "lname", "age", "prof", "amt", "category", "product",
                "city", "state", "spendby")


def customer_txn_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions of known customers with the customer's details, numbered by date."""
    best = best_customer_per_id(good_customers(customer_lines(spark, data_dir))).drop("line_id")
    current = _current(spark, data_dir).drop("src_file", "landed_at")
    wide = joins.denormalize(best, current, "custid")
    numbered = windows.row_number_global(wide, [F.col("txndt").asc(), F.col("txnid").asc()], "sno")
    return numbered.select(*WIDE_COLUMNS)


def customer_txn_wide_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The wide table written as gzip JSON lines; returns the table as read back."""
    target = out_path or fresh_path(spark, "customer_txn_wide")
    customer_txn_wide(spark, data_dir).write.mode("error").json(target, compression="gzip")
    log.info("wide customer transactions written to %s", target)
    schema = ", ".join(
        f"{c} {t}" for c, t in (
            ("sno", "bigint"), ("txnid", "bigint"), ("txndt", "date"), ("custid", "bigint"), ("fname", "string"),
            ("lname", "string"), ("age", "int"), ("prof", "string"), ("amt", "double"), ("category", "string"),
            ("product", "string"), ("city", "string"), ("state", "string"), ("spendby", "string"),
        )
    )
    return spark.read.schema(schema).json(target)


CUSTOMER_TXN_WIDE_EXPORT_SQL = "WITH " + GOOD_CUSTOMERS_SQL + "," + CURRENT_TRANSACTIONS_SQL + """
SELECT row_number() OVER (ORDER BY t.txndt, t.txnid) AS sno, t.txnid, t.txndt, t.custid, b.fname, b.lname, b.age, b.prof,
       t.amt, t.category, t.product, t.city, t.state, t.spendby
FROM cur_txn t JOIN best_cust b USING (custid)"""


TXN_GLOBAL_SEQUENCE_SQL = "WITH " + DATED_FEED_SQL + """
SELECT row_number() OVER (ORDER BY txndt, landed_at NULLS FIRST, src_file NULLS FIRST, txnid NULLS FIRST,
                                   custid NULLS FIRST, amt NULLS FIRST, category NULLS FIRST, product NULLS FIRST,
                                   city NULLS FIRST, state NULLS FIRST, spendby NULLS FIRST) AS sno,
       txndt, txnid, dt, custid, amt, category, product, city, state, spendby, src_file, landed_at
FROM dated_feed WHERE txndt IS NOT NULL"""


# ------------------------------------------------------------------ feed audits

def txn_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions landed in more than one version: how many, and how the amount moved.

    Per numeric txnid among dated rows: distinct versions landed (distinct row
    contents), total rows, first and last landing time, the amount of the earliest
    landed version (ties to the greatest amount) and of the surviving current one.
    One aggregate keyed by txnid; the survivor comes from the same preference as the
    current transactions.
    """
    rows = dated_feed(transaction_feed(spark, data_dir).where(txnid_ok())).withColumn(
        "_txnid", F.col("txnid").cast("bigint")
    )
    version = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    first_key = F.struct(F.col("landed_at"), (-F.coalesce(F.col("amt"), F.lit(float("-inf")))))
    stats = rows.groupBy("_txnid").agg(
        F.count_distinct(version).alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("amt", first_key).alias("first_amt"),
    ).where(F.col("versions") > 1)
    current = current_transactions(transaction_feed(spark, data_dir)).select(
        F.col("txnid").alias("_txnid"), F.col("amt").alias("current_amt")
    )
    out = stats.join(current, "_txnid", "left")
    return out.select(
        F.col("_txnid").alias("txnid"),
        "versions",
        "rows",
        "first_landed_at",
        "last_landed_at",
        "first_amt",
        "current_amt",
        (F.col("current_amt") - F.col("first_amt")).alias("amt_change"),
    )


TXN_CORRECTION_AUDIT_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """,
v AS (SELECT CAST(txnid AS BIGINT) AS t, * FROM dated_feed WHERE txndt IS NOT NULL AND regexp_full_match(txnid, '[0-9]{1,18}')),
s AS (SELECT t, count(DISTINCT (txnid, dt, custid, amt, category, product, city, state, spendby, src_file, landed_at)) AS versions,
             count(*) AS rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
             arg_min_null(amt, (landed_at, -COALESCE(amt, '-inf'::DOUBLE))) AS first_amt
      FROM v GROUP BY t HAVING versions > 1)
SELECT s.t AS txnid, versions, rows, first_landed_at, last_landed_at, first_amt, c.amt AS current_amt,
       c.amt - first_amt AS amt_change
FROM s LEFT JOIN cur_txn c ON c.txnid = s.t"""


def txn_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows landed more than once with identical content.

    One row per repeated row content: copies and surplus (copies - 1), so the sum of
    surplus is what an exact deduplication removes. A partial aggregation on the whole row.
    """
    feed = transaction_feed(spark, data_dir)
    return (
        feed.groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("surplus", F.col("copies") - 1)
    )


TXN_DUPLICATE_REPORT_SQL = """
SELECT txnid, dt, custid, amt, category, product, city, state, spendby, src_file, landed_at,
       count(*) AS copies, count(*) - 1 AS surplus
FROM txn_feed GROUP BY ALL HAVING count(*) > 1"""


def month_slices(spark: SparkSession, data_dir: str, month: tuple[int, int]) -> DataFrame:
    """Distinct (city, category, spendby) of the dated feed rows in `month`."""
    feed = transaction_feed(spark, data_dir).where(_landed_in_month(month))
    rows = dated_feed(feed).where(_in_month(F.col("txndt"), month))
    return rows.select("city", "category", "spendby").distinct()


def month_slice_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations sold in both November and December 2024 (SQL INTERSECT)."""
    from curato.operators.setops import intersect_rows

    first = month_slices(spark, data_dir, DEFAULT_PREVIOUS_MONTH)
    return intersect_rows(first, month_slices(spark, data_dir, DEFAULT_MONTH))


def month_slice_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations sold in November 2024 but not in December (SQL EXCEPT / MINUS)."""
    from curato.operators.setops import except_rows

    first = month_slices(spark, data_dir, DEFAULT_PREVIOUS_MONTH)
    return except_rows(first, month_slices(spark, data_dir, DEFAULT_MONTH))


_SLICES_SQL = "WITH " + DATED_FEED_SQL + """,
a AS (SELECT DISTINCT city, category, spendby FROM dated_feed
      WHERE txndt >= DATE '2024-11-01' AND txndt < DATE '2024-12-01'),
b AS (SELECT DISTINCT city, category, spendby FROM dated_feed
      WHERE txndt >= DATE '2024-12-01' AND txndt < DATE '2025-01-01')"""
MONTH_SLICE_INTERSECTION_SQL = _SLICES_SQL + "\nSELECT * FROM a INTERSECT SELECT * FROM b"
MONTH_SLICE_DIFFERENCE_SQL = _SLICES_SQL + "\nSELECT * FROM a EXCEPT SELECT * FROM b"
