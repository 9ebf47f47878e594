"""A current-transaction table partitioned by business date, maintained by upserts.

The table holds one row per txnid: the row landed last (then the greatest amount,
then the feed-order tiebreak). An upsert of newly landed rows writes only the dates
whose content changes, including the date a corrected transaction moves away from.

Layout: `data/<id>/day=<date>` holds the dates that one upsert wrote, and `log/<n>-<id>`
lists which folder holds each date as of upsert n. Nothing is ever overwritten or deleted,
and an upsert counts once its log entry is complete. Stopped at any point before, it leaves
the table as it was; applied again afterwards, it changes nothing, because a survivor
depends only on the set of rows.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.dates import parse_date_exact
from curato.plans.inputs import FEED_COLUMNS, feed_tiebreak, txnid_ok
from curato.session import committed_versions, fresh_path

_ROW_COLUMNS = ("_txnid", *FEED_COLUMNS, "txndt")
_ROW_SCHEMA = (
    "_txnid bigint, txnid string, dt string, custid bigint, amt double, category string, product string, "
    "city string, state string, spendby string, src_file string, landed_at timestamp_ntz, txndt date"
)


def latest_per_txnid(rows: DataFrame) -> DataFrame:
    """One row per `_txnid`: latest `landed_at`, then greatest amount, then feed order."""
    from pyspark.sql import Window

    order = [F.col("landed_at").desc(), F.col("amt").desc_nulls_last(), *feed_tiebreak()]
    w = Window.partitionBy("_txnid").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def valid_landed_rows(feed: DataFrame) -> DataFrame:
    """Rows with a numeric txnid and a real MM-dd-yyyy date, with their landing day."""
    rows = feed.where(txnid_ok()).withColumn("txndt", parse_date_exact(F.col("dt"))).where(F.col("txndt").isNotNull())
    return rows.withColumn("_txnid", F.col("txnid").cast("bigint")).withColumn(
        "landing_day", F.to_date("landed_at")
    )


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    cond = None
    for c in _ROW_COLUMNS:
        eq = a[c].eqNullSafe(b[c])
        cond = eq if cond is None else (cond & eq)
    return cond


def date_folders(spark: SparkSession, table: str) -> dict[datetime.date, str]:
    """The folder that holds each date of the table now: one entry per business date."""
    done = committed_versions(spark, f"{table}/log")
    if not done:
        return {}
    return {r.txndt: r.folder for r in spark.read.schema("txndt date, folder string").parquet(f"{table}/log/{done[-1]}").collect()}


def read_dates(spark: SparkSession, table: str, folders: dict, dates: Iterable[datetime.date] | None = None) -> DataFrame:
    """The table's rows of `dates` (default: all). Only their files are listed and read."""
    paths = [f"{table}/data/{folders[d]}/day={d.isoformat()}" for d in (folders if dates is None else dates) if d in folders]
    return spark.read.schema(_ROW_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _ROW_SCHEMA)


def upsert_by_date(spark: SparkSession, table: str, landed: DataFrame) -> list[datetime.date]:
    """Upsert landed rows into the table, made if absent; returns the dates it wrote or emptied.

    Stored versions of the incoming txnids compete with the new rows; survivors that differ
    from what is stored are the changes, and the dates they land on or leave are written anew.
    """
    folders = date_folders(spark, table)
    new = landed.select(*_ROW_COLUMNS)
    ids = new.select("_txnid").distinct()
    known = read_dates(spark, table, folders).select("_txnid", "txndt").join(ids, "_txnid", "left_semi")
    touched = read_dates(spark, table, folders, [r[0] for r in known.select("txndt").distinct().collect()])
    touched = touched.join(ids, "_txnid", "left_semi")
    winners = latest_per_txnid(touched.unionByName(new))
    changes = winners.alias("w").join(touched.alias("t"), _same_row(winners.alias("w"), touched.alias("t")), "left_anti")
    stage = fresh_path(spark, "changed_txns")
    changes.select(*_ROW_COLUMNS).write.parquet(stage)
    changed = spark.read.schema(_ROW_SCHEMA).parquet(stage)
    left = touched.join(changed.select("_txnid"), "_txnid", "left_semi").select("txndt")
    dates = sorted(r[0] for r in changed.select("txndt").union(left).distinct().collect())
    if not dates:
        return []
    content = read_dates(spark, table, folders, dates).join(changed.select("_txnid"), "_txnid", "left_anti").unionByName(changed)
    name = uuid.uuid4().hex[:12]
    # Neighbouring dates share a task, so files stay few; a large date is split by txnid.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = content.repartitionByRange(parts, "txndt", "_txnid").withColumn("day", F.col("txndt"))
    content.write.partitionBy("day").parquet(f"{table}/data/{name}")
    written = {r[0] for r in spark.read.schema(_ROW_SCHEMA).parquet(f"{table}/data/{name}").select("txndt").distinct().collect()}
    after = {d: f for d, f in folders.items() if d not in set(dates)} | dict.fromkeys(written, name)
    turn = len(committed_versions(spark, f"{table}/log"))
    log = spark.createDataFrame(sorted(after.items()), "txndt date, folder string")
    log.coalesce(1).write.parquet(f"{table}/log/{turn:08d}-{name}")
    return dates
