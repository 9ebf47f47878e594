"""Gates and accounts of transaction loads, file by file."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.dates import parse_date_exact
from curato.plans.inputs import CURRENT_TRANSACTIONS_SQL, current_transactions, transaction_feed, txnid_ok
from curato.session import ensure_checkpoint_dir, fresh_path, read_table, unique_table_name

log = logging.getLogger(__name__)


def rows_of_files(feed: DataFrame, verdicts: DataFrame, status: str) -> DataFrame:
    """The feed's rows from files of one status.

    Read `verdicts` from files: Spark then knows how small it is and leaves the feed where it is,
    where a checkpoint of unknown size would have the whole feed shuffled.
    """
    files = verdicts.where(F.col("status") == status).select(F.col("src_file").alias("file"))
    return feed.join(files, F.col("src_file").eqNullSafe(F.col("file")), "left_semi")


def txn_file_required_gate(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("txnid",),
    table: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Load each transaction file whole or not at all; returns the verdict on every file.

    A file with a null in one of the `required` columns is refused. Rows of the other files
    are stored in `table`, rows of refused files go unchanged to `quarantine` as Parquet.
    """
    feed = transaction_feed(spark, data_dir)
    missing = F.exists(F.array(*[F.col(c).isNull() for c in required]), lambda m: m)
    counts = feed.groupBy("src_file").agg(F.count(F.lit(1)).alias("row_count"), F.count_if(missing).alias("null_rows"))
    verdicts = counts.withColumn("status", F.when(F.col("null_rows") > 0, "refused").otherwise("loaded"))
    stored = f"{ensure_checkpoint_dir(spark)}/{unique_table_name('file-verdicts')}"
    verdicts.write.parquet(stored)
    verdicts = spark.read.schema(verdicts.schema).parquet(stored)
    table = table or unique_table_name("txn_gated")
    quarantine = quarantine or fresh_path(spark, "refused-files")

    rows_of_files(feed, verdicts, "loaded").write.saveAsTable(table)
    rows_of_files(feed, verdicts, "refused").write.parquet(quarantine)
    log.info("accepted files stored in %s, refused files in %s", table, quarantine)
    return verdicts


TXN_FILE_REQUIRED_GATE_SQL = """
SELECT src_file, count(*) AS row_count, count(*) FILTER (txnid IS NULL) AS null_rows,
       CASE WHEN count(*) = count(txnid) THEN 'loaded' ELSE 'refused' END AS status
FROM txn_feed GROUP BY src_file"""


def txn_load_reconciliation(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Account for every landed row of each transaction file: rejected, superseded or current.

    The counts and the landed and current amounts are stored in an audit table and returned.
    """
    feed = transaction_feed(spark, data_dir)
    valid = F.coalesce(txnid_ok() & parse_date_exact(F.col("dt"), "MM-dd-yyyy").isNotNull(), F.lit(False))
    landed = feed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(~valid).alias("rejected_rows"), F.sum("amt").alias("landed_amt")
    )
    current = current_transactions(feed).groupBy(F.col("src_file").alias("file")).agg(
        F.count(F.lit(1)).alias("kept"), F.sum("amt").alias("current_amt")
    )
    kept = F.coalesce("kept", F.lit(0))
    account = landed.join(current, F.col("src_file").eqNullSafe(F.col("file")), "left").select(
        "src_file",
        "landed_rows",
        "rejected_rows",
        (F.col("landed_rows") - F.col("rejected_rows") - kept).alias("superseded_rows"),
        kept.alias("current_rows"),
        F.coalesce("landed_amt", F.lit(0.0)).alias("landed_amt"),
        F.coalesce("current_amt", F.lit(0.0)).alias("current_amt"),
    )
    table = table or unique_table_name("txn_load_audit")
    account.write.saveAsTable(table)
    return spark.table(table)


TXN_LOAD_RECONCILIATION_SQL = "WITH " + CURRENT_TRANSACTIONS_SQL + """,
landed AS (SELECT src_file, count(*) AS landed_rows,
                  count(*) FILTER (NOT COALESCE(txndt IS NOT NULL AND regexp_full_match(txnid, '[0-9]{1,18}'), false)) AS rejected_rows,
                  COALESCE(sum(amt), 0) AS landed_amt FROM dated_feed GROUP BY src_file),
kept AS (SELECT src_file AS file, count(*) AS n, COALESCE(sum(amt), 0) AS amt FROM cur_txn GROUP BY src_file)
SELECT src_file, landed_rows, rejected_rows, landed_rows - rejected_rows - COALESCE(n, 0) AS superseded_rows,
       COALESCE(n, 0) AS current_rows, landed_amt, COALESCE(amt, 0) AS current_amt
FROM landed LEFT JOIN kept ON src_file IS NOT DISTINCT FROM file"""


def source_volume_audit(spark: SparkSession, data_dir: str, threshold: float = 10, prefix: str | None = None) -> DataFrame:
    """Compare each day's rows of the transaction feed and the daily customer files with what was expected.

    The mean of a source's last seven earlier days with rows is expected. These figures are stored
    as `<prefix>_expected`, and days that deviate by more than `threshold` percent as `<prefix>_deviations`.
    """
    landed = transaction_feed(spark, data_dir).select(F.lit("txn_feed").alias("source"), F.to_date("landed_at").alias("day"))
    daily = read_table(spark, data_dir, "cust_daily_lines").where("line_no <> 1").select(F.lit("cust_daily_lines"), "batch_day")
    days = landed.union(daily).groupBy("source", "day").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per source and day, so a source's whole history fits one task.
    week = Window.partitionBy("source").orderBy("day").rowsBetween(-7, -1)
    deviation = 100 * (F.col("row_count") - F.col("expected")) / F.col("expected")
    status = F.when(F.col("expected").isNull(), "no history").when(F.abs("deviation_pct") <= threshold, "ok").otherwise("deviates")
    ensure_checkpoint_dir(spark)
    audit = days.withColumn("expected", F.avg("row_count").over(week)).withColumn("deviation_pct", deviation).withColumn("status", status).checkpoint()
    prefix = prefix or unique_table_name("volume")
    audit.select("source", "day", "expected").write.saveAsTable(f"{prefix}_expected")
    audit.where("status = 'deviates'").write.saveAsTable(f"{prefix}_deviations")
    return audit


SOURCE_VOLUME_AUDIT_SQL = """
WITH days AS (
  SELECT 'txn_feed' AS source, CAST(landed_at AS DATE) AS day, count(*) AS row_count FROM txn_feed GROUP BY ALL
  UNION ALL SELECT 'cust_daily_lines', batch_day, count(*) FROM cust_daily_lines WHERE line_no <> 1 GROUP BY ALL),
history AS (SELECT *, avg(row_count) OVER (PARTITION BY source ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS expected FROM days),
deviation AS (SELECT *, 100 * (row_count - expected) / expected AS deviation_pct FROM history)
SELECT *, CASE WHEN expected IS NULL THEN 'no history' WHEN deviation_pct BETWEEN -10 AND 10 THEN 'ok' ELSE 'deviates' END AS status
FROM deviation"""
