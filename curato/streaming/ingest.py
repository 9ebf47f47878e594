"""Stream landed transaction files into the current-transaction table.

The stream reads landed files in arrival order (file modification time) with a
checkpoint that records which files each micro-batch took, so a restart neither
skips nor repeats a file. Each micro-batch:

* is kept on memory and disk while it feeds its two outputs (a micro-batch is
  bounded by `files_per_trigger`);
* quarantines rows with a non-numeric txnid or an invalid MM-dd-yyyy date, with a
  reason, into `quarantine/epoch=<id>` (rewritten whole if the batch is replayed);
* upserts the rest into the date-partitioned current table
  (`curato.plans.partitions.upsert_by_date`): only the dates whose content changes are
  written, and the upsert takes effect in one step, so a stop at any point loses nothing.

The upsert keeps, per txnid, the row landed last; a survivor depends only on the set
of rows, so a replayed micro-batch changes nothing and the final table equals a
batch run over all landed rows however the stream is stopped and restarted.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curato.functions.dates import parse_date_exact
from curato.plans.inputs import FEED_COLUMNS, TXN_COLUMNS, txnid_ok
from curato.plans.partitions import date_folders, read_dates, upsert_by_date

log = logging.getLogger(__name__)


def split_landed(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with `_txnid` and `txndt`, quarantined rows with a `reason`)."""
    with_dt = batch.withColumn("txndt", parse_date_exact(F.col("dt")))
    good_id = F.coalesce(txnid_ok(), F.lit(False))
    reason = F.when(~good_id, "txnid is not 1-18 ASCII digits").when(
        F.col("txndt").isNull(), "dt is not a valid MM-dd-yyyy date"
    )
    tagged = with_dt.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).withColumn("_txnid", F.col("txnid").cast("bigint"))
    bad = tagged.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    return valid.drop("reason"), bad


def make_upsert(table_dir: str, quarantine_dir: str):
    """The foreachBatch function applying one micro-batch."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, bad = split_landed(kept)
            bad.write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/epoch={epoch_id}")
            dates = upsert_by_date(spark, table_dir, valid)
        finally:
            kept.unpersist()
        log.info("micro-batch %d rewrote %d date partitions", epoch_id, len(dates))

    return upsert


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    files_per_trigger: int = 100,
) -> DataFrame:
    """Process every landed file not yet ingested, then stop; returns the current table.

    Runs as an `availableNow` trigger: call it again when more files have landed (or
    after a crash) and it resumes from the checkpoint.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )
    query = (
        stream.select(*FEED_COLUMNS)
        .writeStream.foreachBatch(make_upsert(table_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_transactions_view(read_dates(spark, table_dir, date_folders(spark, table_dir)))


def current_transactions_view(table: DataFrame) -> DataFrame:
    return table.select(F.col("_txnid").alias("txnid"), *[c for c in TXN_COLUMNS if c != "txnid"])


TXN_INCREMENTAL_INGEST_SQL = """
WITH d AS (SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(dt, 4) <> '0000'
                          THEN CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) END AS txndt
           FROM txn_feed WHERE regexp_full_match(txnid, '[0-9]{1,18}'))
SELECT txnid_n AS txnid, txndt, custid, amt, category, product, city, state, spendby FROM (
  SELECT CAST(txnid AS BIGINT) AS txnid_n, *, row_number() OVER (PARTITION BY CAST(txnid AS BIGINT)
    ORDER BY landed_at DESC, amt DESC NULLS LAST, txnid NULLS FIRST, dt NULLS FIRST, custid NULLS FIRST, amt NULLS FIRST,
             category NULLS FIRST, product NULLS FIRST, city NULLS FIRST, state NULLS FIRST, spendby NULLS FIRST,
             src_file NULLS FIRST, landed_at NULLS FIRST) AS rn
  FROM d WHERE txndt IS NOT NULL) WHERE rn = 1"""
