"""As-of joins: each fact with the record that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.session import ensure_checkpoint_dir


def join_as_of(
    facts: DataFrame, records: DataFrame, keys: Sequence[str], fact_time: str, record_time: str,
    cols: Sequence[str], tiebreak: Sequence[str] = (), num_partitions: int | None = None,
) -> DataFrame:
    """Every fact with `cols` of the latest record of its keys at or before its time, else nulls.

    Of records with equal times the last by `tiebreak` counts. A null key or time matches
    nothing. `cols` must not be names of fact columns.

    Facts and records are range-partitioned together on keys and time, so one key may span many
    tasks. Within a partition the last record is carried forward. What a partition inherits from
    those before it comes from a table with at most two rows per partition, which is broadcast.
    """
    spark = facts.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]).alias("_key")
    known = records.dropna(subset=[*keys, record_time]).select(
        own, F.col(record_time).alias("_at"), F.struct(F.lit(0), *tiebreak).alias("_order"), F.struct(*cols).alias("_record"))
    # Facts follow the records of their time; their hash lets equal times be split.
    asked = facts.select(own, F.col(fact_time).alias("_at"), F.xxhash64(*facts.columns).alias("_spread"), F.struct(*facts.columns).alias("_fact"))
    order = [F.asc_nulls_first("_key"), F.asc_nulls_first("_at"), F.asc_nulls_first("_spread"), F.asc_nulls_first("_order")]
    rows = (
        known.unionByName(asked, allowMissingColumns=True)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    carried = lambda w: F.last("_record", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_record", carried(Window.partitionBy("_part", "_key").orderBy("_place"))).where("_fact is not null")
    heads = rows.groupBy("_part").agg(F.min_by("_key", "_place").alias("_key")).withColumn("_gives", F.lit(0))
    last = F.when(F.col("_record").isNotNull(), F.col("_place"))
    tails = rows.groupBy("_part").agg(F.max_by("_key", last).alias("_key"), F.max_by("_record", last).alias("_record")).withColumn("_gives", F.lit(1))
    edges = heads.unionByName(tails.where("_record is not null"), allowMissingColumns=True)
    inherited = edges.withColumn("_record", carried(Window.partitionBy("_key").orderBy("_part", "_gives"))).where("_gives = 0")
    inherited = inherited.select("_part", F.col("_key").alias("_head"), F.col("_record").alias("_before"))
    record = F.coalesce("_record", F.when(F.col("_key").eqNullSafe(F.col("_head")), F.col("_before")))
    found = local.join(F.broadcast(inherited), "_part").withColumn("_record", record)
    return found.select("_fact.*", *[F.col("_record")[c].alias(c) for c in cols])
