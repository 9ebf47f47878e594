"""Daily customer files: header checks, schema evolution, profession history, dimension merge.

Each daily file has its own header at line 1; records split on commas without quoting.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curato.functions.text import blank_to_null, digits_only, split_plain
from curato.operators import setops, windows
from curato.plans.inputs import typed_daily_records
from curato.session import committed_versions, fresh_path, path_exists, publish_folder, read_table, unique_table_name

log = logging.getLogger(__name__)

DEFAULT_DAILY_HEADER = ("custid", "fname", "lname", "age", "prof")
DIMENSION_COLUMNS = ("fname", "lname", "age", "prof", "city")


def daily_file_schema_check(
    spark: SparkSession, data_dir: str, expected: Sequence[str] = DEFAULT_DAILY_HEADER
) -> DataFrame:
    """Per daily file: number of header names and 'valid' when they equal `expected` as sets
    (any order, case-sensitive)."""
    raw = read_table(spark, data_dir, "cust_daily_lines")
    hdr = split_plain(F.col("value"))
    want = F.array_sort(F.array_distinct(F.array(*[F.lit(c) for c in expected])))
    same = F.array_sort(F.array_distinct(hdr)) == want
    return raw.where(F.col("line_no") == 1).select(
        "file_name",
        "batch_day",
        F.size(hdr).cast("int").alias("columns"),
        F.when(same, "valid").otherwise("invalid").alias("status"),
    )


DAILY_FILE_SCHEMA_CHECK_SQL = """
SELECT file_name, batch_day, CAST(len(string_split(value, ',')) AS INTEGER) AS columns,
       CASE WHEN list_sort(list_distinct(string_split(value, ','))) = ['age', 'custid', 'fname', 'lname', 'prof']
            THEN 'valid' ELSE 'invalid' END AS status
FROM cust_daily_lines WHERE line_no = 1"""


# ------------------------------------------------------------------ profession history

def customer_profession_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each customer's profession with validity start and end days.

    Consecutive records (by batch_day, then line_id) with an equal profession, null
    equal to null, form one version. Neighbours and numbers come from range-partitioned
    rows, so a customer with a very long history is spread over tasks.
    """
    recs = typed_daily_records(spark, data_dir).select(
        "custid", "batch_day", "line_id", blank_to_null(F.trim(F.col("prof"))).alias("prof")
    )
    order = [F.col("batch_day").asc(), F.col("line_id").asc()]
    linked = windows.neighbours(recs, ["custid"], order, ["prof"])
    starts = linked.where(~F.col("_has_prev") | ~F.col("prof").eqNullSafe(F.col("prev_prof"))).select(
        "custid", "batch_day", "line_id", "prof"
    )
    followed = windows.neighbours(starts, ["custid"], order, ["batch_day"])
    numbered = windows.row_number_global(followed, [F.col("custid").asc(), *order], col="n")
    first = numbered.groupBy("custid").agg(F.min("n").alias("first_n"))
    return numbered.join(first, "custid").select(
        "custid",
        (F.col("n") - F.col("first_n") + 1).cast("int").alias("version"),
        "prof",
        F.col("batch_day").alias("valid_from"),
        F.date_sub("next_batch_day", 1).alias("valid_to"),
    )


DAILY_RECORDS_SQL = """
hdr AS (SELECT file_name, string_split(value, ',') AS h FROM cust_daily_lines WHERE line_no = 1),
rec AS (SELECT r.line_id, r.file_name, r.batch_day, string_split(r.value, ',') AS v, hdr.h
        FROM cust_daily_lines r JOIN hdr USING (file_name) WHERE r.line_no > 1),
aligned AS (
  SELECT line_id, file_name, batch_day,
         CASE WHEN list_position(h, 'custid') > 0 THEN v[list_position(h, 'custid')] END AS custid_raw,
         CASE WHEN list_position(h, 'fname') > 0 THEN v[list_position(h, 'fname')] END AS fname_raw,
         CASE WHEN list_position(h, 'lname') > 0 THEN v[list_position(h, 'lname')] END AS lname_raw,
         CASE WHEN list_position(h, 'age') > 0 THEN v[list_position(h, 'age')] END AS age_raw,
         CASE WHEN list_position(h, 'prof') > 0 THEN v[list_position(h, 'prof')] END AS prof_raw,
         CASE WHEN list_position(h, 'city') > 0 THEN v[list_position(h, 'city')] END AS city_raw,
         list_position(h, 'fname') > 0 AS has_fname, list_position(h, 'lname') > 0 AS has_lname,
         list_position(h, 'age') > 0 AS has_age, list_position(h, 'prof') > 0 AS has_prof,
         list_position(h, 'city') > 0 AS has_city
  FROM rec WHERE len(v) = len(h)),
typed AS (
  SELECT line_id, file_name, batch_day,
         CASE WHEN regexp_full_match(custid_raw, '[0-9]{1,18}') THEN CAST(custid_raw AS BIGINT) END AS custid,
         NULLIF(fname_raw, '') AS fname, NULLIF(lname_raw, '') AS lname,
         CASE WHEN regexp_full_match(age_raw, '[0-9]{1,9}') THEN CAST(age_raw AS INTEGER) END AS age,
         NULLIF(prof_raw, '') AS prof, NULLIF(city_raw, '') AS city,
         has_fname, has_lname, has_age, has_prof, has_city
  FROM aligned)"""

CUSTOMER_PROFESSION_HISTORY_SQL = "WITH " + DAILY_RECORDS_SQL + """,
r AS (SELECT custid, batch_day, line_id, NULLIF(trim(prof), '') AS prof FROM typed WHERE custid IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(1) OVER w IS NULL THEN 1
                     WHEN prof IS NOT DISTINCT FROM lag(prof) OVER w THEN 0 ELSE 1 END AS nv
      FROM r WINDOW w AS (PARTITION BY custid ORDER BY batch_day, line_id)),
v AS (SELECT *, CAST(sum(nv) OVER (PARTITION BY custid ORDER BY batch_day, line_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM s),
g AS (SELECT custid, version, first(prof ORDER BY batch_day, line_id) AS prof, min(batch_day) AS valid_from FROM v GROUP BY ALL)
SELECT custid, version, prof, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY custid ORDER BY version) - 1 AS DATE) AS valid_to
FROM g"""


# ------------------------------------------------------------------ dimension merge

def _dimension_state(records: DataFrame) -> DataFrame:
    """Reduce records to one state row per custid.

    For each column the state keeps the value of the last applied record whose
    file had that column, with that record's (batch_day, line_id) as its key, so
    states merge with the same aggregate: the merge is associative and a repeated
    batch changes nothing.
    """
    key = F.struct(F.col("batch_day"), F.col("line_id"))
    aggs = [F.min("batch_day").alias("first_day"), F.max("batch_day").alias("last_day")]
    for c in DIMENSION_COLUMNS:
        has = F.col(f"has_{c}")
        aggs.append(F.max_by(F.when(has, F.col(c)), F.when(has, key)).alias(c))
        aggs.append(F.max(F.when(has, key)).alias(f"{c}_key"))
    return records.groupBy("custid").agg(*aggs)


def merge_dimension(current: DataFrame | None, batch_records: DataFrame) -> DataFrame:
    """Upsert one batch of daily records into the stored dimension state."""
    incoming = _dimension_state(batch_records)
    return incoming if current is None else merged_states(current.unionByName(incoming))


def merged_states(states: DataFrame) -> DataFrame:
    """One state per custid from any number of them."""
    aggs = [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
    for c in DIMENSION_COLUMNS:
        k = F.col(f"{c}_key")
        aggs.append(F.max_by(F.col(c), k).alias(c))
        aggs.append(F.max(k).alias(f"{c}_key"))
    return states.groupBy("custid").agg(*aggs)


def customer_dim_upsert(spark: SparkSession, data_dir: str, store: str | None = None, merge_every: int = 20) -> DataFrame:
    """Merge the daily files that `store` does not have yet into a stored customer dimension.

    A run adds one version: the state of the customers in its files, and the names of those files.
    A file that arrives late for an old day is merged like any other, and a rerun finds nothing
    to add. Versions are merged on reading. Every `merge_every` versions the run stores the whole
    dimension instead, so reads stay short. A version left unfinished is ignored and made anew.
    """
    root = store or fresh_path(spark, "customer_dim")
    versions = committed_versions(spark, root, part="files")
    recs = typed_daily_records(spark, data_dir)
    if versions:
        merged = spark.read.parquet(*[f"{root}/{v}/files" for v in versions])
        recs = recs.join(merged, "file_name", "left_anti")

    def stored() -> DataFrame | None:
        whole = max((i for i, v in enumerate(versions) if "_all_" in v), default=0)
        parts = [spark.read.parquet(f"{root}/{v}/state") for v in versions[whole:]]
        return setops.union_by_name(*parts) if parts else None

    if not recs.isEmpty():
        whole = len(versions) % merge_every == merge_every - 1
        version = unique_table_name(f"{len(versions):06d}_{'all' if whole else 'new'}")
        state = merge_dimension(stored(), recs) if whole else _dimension_state(recs)
        state.write.parquet(f"{root}/{version}/state")
        recs.select("file_name").distinct().write.parquet(f"{root}/{version}/files")
        versions.append(version)
    log.info("customer dimension in %s has %d versions", root, len(versions))
    current = stored()
    current = _dimension_state(recs) if current is None else merged_states(current)
    return current.select("custid", *DIMENSION_COLUMNS, "first_day", "last_day")


CUSTOMER_DIM_UPSERT_SQL = "WITH " + DAILY_RECORDS_SQL + """
SELECT custid,
       arg_max_null(fname, struct_pack(d := batch_day, l := line_id)) FILTER (WHERE has_fname) AS fname,
       arg_max_null(lname, struct_pack(d := batch_day, l := line_id)) FILTER (WHERE has_lname) AS lname,
       arg_max_null(age, struct_pack(d := batch_day, l := line_id)) FILTER (WHERE has_age) AS age,
       arg_max_null(prof, struct_pack(d := batch_day, l := line_id)) FILTER (WHERE has_prof) AS prof,
       arg_max_null(city, struct_pack(d := batch_day, l := line_id)) FILTER (WHERE has_city) AS city,
       min(batch_day) AS first_day, max(batch_day) AS last_day
FROM typed WHERE custid IS NOT NULL GROUP BY custid"""


# ------------------------------------------------------------------ schema evolution

EVOLVED_TYPES = {"custid": "bigint", "fname": "string", "lname": "string", "age": "int", "prof": "string",
                 "city": "string"}


def _aligned(name: str) -> Column:
    """The field under header `name`, typed if the name is known and text otherwise."""
    at = F.array_position(F.col("_hdr"), name)
    raw = F.when(at > 0, F.element_at(F.col("_v"), at.cast("int")))
    if name == "custid":
        return F.when(digits_only(raw, 1, 18), raw.cast("bigint")).alias(name)
    if name == "age":
        return F.when(digits_only(raw, 1, 9), raw.cast("int")).alias(name)
    return blank_to_null(raw).alias(name)


def evolve_table(
    spark: SparkSession, batches: DataFrame | Sequence[tuple[StructType, str]], stage: str, table: str
) -> DataFrame:
    """Add one batch after another to `table`, which gains the columns that it lacks.

    `batches` is one batch, which is staged here with its own columns, or the columns and folders of
    batches that are staged already, in folders below `stage` that readers skip. A batch without a
    folder has no rows and only brings its columns.

    The table is defined over the staged files and is never absent: its columns are extended
    first, then the batch appears in one step. A batch whose column types conflict with the
    table's fails before it is published; cast it first.
    """
    single = isinstance(batches, DataFrame)
    waiting = [(batches.schema, f"{stage}/_{unique_table_name('batch')}")] if single else batches
    if not spark.catalog.tableExists(table):
        first = waiting[0][0]
        spark.createDataFrame([], first).write.parquet(f"{stage}/{unique_table_name('columns')}")
        spark.catalog.createTable(table, path=stage, source="parquet", schema=first, recursiveFileLookup="true")
    known = {f.name: f.dataType for f in spark.table(table).schema}
    try:
        for columns, folder in waiting:
            wrong = [f.name for f in columns if known.get(f.name, f.dataType) != f.dataType]
            if wrong:
                raise TypeError(f"columns of other types than in {table}: {', '.join(wrong)}")
            if single:
                batches.write.parquet(folder)
            new = [f for f in columns if f.name not in known]
            if new:
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
                known |= {f.name: f.dataType for f in new}
            if path_exists(spark, folder):
                publish_folder(spark, folder, f"{stage}/{unique_table_name('batch')}")
    finally:
        spark.catalog.refreshTable(table)  # lists all files, so once for all batches
    return spark.table(table)


def staged_days(records: DataFrame, days: Sequence[datetime.date | None], stage: str) -> dict[datetime.date | None, str]:
    """Write `records` to one folder for each `batch_day` in a single pass; returns the folder of each of `days`."""
    root, label = f"{stage}/_{unique_table_name('days')}", unique_table_name("day")
    day = F.coalesce(F.col("batch_day").cast("string"), F.lit("none"))
    records.repartitionByRange("batch_day", "line_id").withColumn(label, day).write.partitionBy(label).parquet(root)
    return {d: f"{root}/{label}={'none' if d is None else d}" for d in days}


def customer_schema_evolution_load(
    spark: SparkSession, data_dir: str, table: str | None = None, stage: str | None = None
) -> DataFrame:
    """Daily files with differing columns loaded into one table with the union of columns.

    Each day's files are staged on their own with the columns that their headers name, all days with
    the same columns in one pass. The table then takes in one day after another. Files that it
    already holds are left out, so a rerun adds nothing and a late file is still loaded. Columns without a known type are kept as
    text in the table; the returned rows have the known ones. The driver sees a day's column names.
    """
    table = table or unique_table_name("customer_daily")
    stage = stage or fresh_path(spark, "customer_daily_stage")
    raw = read_table(spark, data_dir, "cust_daily_lines")
    result = None
    if spark.catalog.tableExists(table):
        result = spark.table(table)
        raw = raw.join(spark.read.option("recursiveFileLookup", True).parquet(stage).select("file_name").distinct(), "file_name", "left_anti")
    headers = raw.where("line_no = 1").select(
        F.col("file_name").alias("_file"), F.col("batch_day").alias("_day"), split_plain(F.col("value")).alias("_hdr"))
    days = headers.groupBy("_day").agg(F.array_distinct(F.flatten(F.collect_set("_hdr"))).alias("names")).orderBy("_day").collect()
    alike: dict[tuple[str, ...], list] = {}
    for day, found in days:
        names = set(found) - {"", "line_id", "file_name", "batch_day"}
        alike.setdefault((*[c for c in EVOLVED_TYPES if c in names], *sorted(names - set(EVOLVED_TYPES))), []).append(day)
    batches = {}
    for names, own in alike.items():
        dated = F.col("batch_day").isin([d for d in own if d is not None])
        fields = raw.where((dated | F.col("batch_day").isNull() if None in own else dated) & (F.col("line_no") > 1))
        same = (F.col("file_name") == F.col("_file")) & F.col("batch_day").eqNullSafe(F.col("_day"))
        records = fields.withColumn("_v", split_plain(F.col("value"))).join(headers, same).where(F.size("_v") == F.size("_hdr"))
        records = records.select("line_id", "file_name", "batch_day", *map(_aligned, names))
        batches |= {day: (records.schema, folder) for day, folder in staged_days(records, own, stage).items()}
    if days:
        result = evolve_table(spark, [batches[day] for day, _ in days], stage, table)
    if result is None:
        result = spark.createDataFrame([], "line_id bigint, file_name string, batch_day date")
    for c, kind in EVOLVED_TYPES.items():
        if c not in result.columns:
            result = result.withColumn(c, F.lit(None).cast(kind))
    return result.select("line_id", "file_name", "batch_day", *EVOLVED_TYPES)


CUSTOMER_SCHEMA_EVOLUTION_LOAD_SQL = "WITH " + DAILY_RECORDS_SQL + """
SELECT line_id, file_name, batch_day, custid, fname, lname, age, prof, city FROM typed"""
