"""Customer-file jobs: parsing modes, cleansing, deduplication, profiling and masking.

All of them start from `cust_lines`, one row per landed line of the customer CSV files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.bands import age_band
from curato.functions.masking import mask_hash
from curato.functions.text import blank_to_null, number_if_digits, repair_numeric
from curato.operators import aggregates, cleanse, quality
from curato.plans.inputs import (
    GOOD_CUSTOMERS_SQL,
    CUSTOMER_FIELDS_SQL,
    best_customer_per_id,
    customer_lines,
    good_customer_condition,
    good_customers,
    with_csv_fields,
)
from curato.session import fresh_path

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ suspect rows

def customer_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-field lines to look at before loading: a missing value, a blank profession or letters in the id."""
    fields = with_csv_fields(customer_lines(spark, data_dir)).where(F.size("_f") == 5)
    values = F.transform("_f", blank_to_null)
    custid, prof = F.get(values, 0), F.get(values, 4)
    checked = fields.select(
        "line_id",
        "file_name",
        custid.alias("custid"),
        F.size(F.filter(values, lambda v: v.isNull())).alias("null_fields"),
        F.coalesce(prof.rlike(r"^ *\z"), F.lit(True)).alias("blank_prof"),
        F.coalesce(F.upper(custid) != F.lower(custid), F.lit(False)).alias("letters_in_id"),
    )
    return checked.where((F.col("null_fields") > 0) | F.col("blank_prof") | F.col("letters_in_id"))


CUSTOMER_SUSPECT_ROWS_SQL = "WITH " + CUSTOMER_FIELDS_SQL + """,
v AS (SELECT line_id, file_name, list_transform(f, lambda x: NULLIF(x, '')) AS f
      FROM cust_fields JOIN cust_lines USING (line_id) WHERE len(f) = 5)
SELECT * FROM (
  SELECT line_id, file_name, f[1] AS custid, CAST(5 - list_count(f) AS INTEGER) AS null_fields,
         f[5] IS NULL OR replace(f[5], ' ', '') = '' AS blank_prof,
         COALESCE(upper(f[1]) <> lower(f[1]), false) AS letters_in_id FROM v)
WHERE null_fields > 0 OR blank_prof OR letters_in_id"""


# ------------------------------------------------------------------ bands and describe

def customer_age_bands(spark: SparkSession, data_dir: str, bands=None) -> DataFrame:
    """Every good line's age with its band (Children under 13, Teen to 18, Adults)."""
    good = good_customers(customer_lines(spark, data_dir))
    band = age_band(F.col("age")) if bands is None else age_band(F.col("age"), bands)
    return good.select("line_id", "age", band.alias("agegroup"))


CUSTOMER_AGE_BANDS_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT line_id, age, CASE WHEN age < 13 THEN 'Children' WHEN age < 19 THEN 'Teen'
                          WHEN age IS NOT NULL THEN 'Adults' END AS agegroup
FROM good_cust"""


def customer_age_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of age over good lines."""
    good = good_customers(customer_lines(spark, data_dir))
    return aggregates.describe_column(good, "age")


CUSTOMER_AGE_DESCRIBE_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT count(age) AS n, avg(age) AS mean, stddev_samp(age) AS stddev, min(age) AS min_age, max(age) AS max_age
FROM good_cust"""


# ------------------------------------------------------------------ repairs and fills

def five_field_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that split into exactly five CSV fields, with the raw fields in `_f`."""
    return with_csv_fields(customer_lines(spark, data_dir)).where(F.size("_f") == 5)


def customer_age_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages with stray characters repaired: letters become 0, - , ~ . # ! are dropped."""
    lines = five_field_lines(spark, data_dir)
    raw = blank_to_null(F.get(F.col("_f"), 3))
    return lines.select("line_id", raw.alias("age_raw"), repair_numeric(raw).alias("age"))


CUSTOMER_AGE_REPAIR_SQL = "WITH " + CUSTOMER_FIELDS_SQL + """,
r AS (SELECT line_id, NULLIF(f[4], '') AS age_raw FROM cust_fields WHERE len(f) = 5),
s AS (SELECT line_id, age_raw,
             regexp_replace(regexp_replace(age_raw, '[A-Za-z]', '0', 'g'), '[-,~.#!]', '', 'g') AS fixed FROM r)
SELECT line_id, age_raw, CASE WHEN regexp_full_match(fixed, '[0-9]{1,9}') THEN CAST(fixed AS INTEGER) END AS age
FROM s"""


# Professions recoded by their first three letters, case-insensitively.
PROFESSION_PREFIXES = {"THE": "Physio Therapist", "DOC": "Physician"}


def customer_blank_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing names and professions become 'NA'; professions recoded by prefix."""
    lines = five_field_lines(spark, data_dir)
    typed = lines.select(
        "line_id",
        blank_to_null(F.get(F.col("_f"), 1)).alias("fname"),
        blank_to_null(F.get(F.col("_f"), 2)).alias("lname"),
        blank_to_null(F.get(F.col("_f"), 4)).alias("prof"),
    )
    filled = cleanse.fill_blanks(typed, ["fname"], "NA", space_only=False)
    filled = cleanse.fill_nulls(filled, {"lname": "NA", "prof": "NA"})
    return cleanse.replace_by_prefix(filled, "prof", PROFESSION_PREFIXES)


CUSTOMER_BLANK_FILL_SQL = "WITH " + CUSTOMER_FIELDS_SQL + """,
r AS (SELECT line_id, COALESCE(NULLIF(f[2], ''), 'NA') AS fname, COALESCE(NULLIF(f[3], ''), 'NA') AS lname,
             COALESCE(NULLIF(f[5], ''), 'NA') AS prof FROM cust_fields WHERE len(f) = 5)
SELECT line_id, fname, lname,
       CASE upper(substr(prof, 1, 3)) WHEN 'THE' THEN 'Physio Therapist' WHEN 'DOC' THEN 'Physician' ELSE prof END AS prof
FROM r"""


def customer_null_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows, rows missing age or first name, and rows with under 3 of 4 details."""
    lines = five_field_lines(spark, data_dir)
    f = F.col("_f")
    typed = lines.select(
        "line_id",
        number_if_digits(F.get(f, 0), "bigint").alias("custid"),
        blank_to_null(F.get(f, 1)).alias("fname"),
        blank_to_null(F.get(f, 2)).alias("lname"),
        number_if_digits(F.get(f, 3), "int").alias("age"),
        blank_to_null(F.get(f, 4)).alias("prof"),
    )
    out = cleanse.drop_null_all(typed, ["custid", "fname", "lname", "age", "prof"])
    out = cleanse.drop_null_any(out, ["age", "fname"])
    return cleanse.drop_null_threshold(out, 3, ["fname", "lname", "age", "prof"])


CUSTOMER_NULL_THRESHOLD_SQL = "WITH " + CUSTOMER_FIELDS_SQL + """,
t AS (SELECT line_id,
             CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS custid,
             NULLIF(f[2], '') AS fname, NULLIF(f[3], '') AS lname,
             CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS age,
             NULLIF(f[5], '') AS prof
      FROM cust_fields WHERE len(f) = 5)
SELECT * FROM t
WHERE NOT (custid IS NULL AND fname IS NULL AND lname IS NULL AND age IS NULL AND prof IS NULL)
  AND age IS NOT NULL AND fname IS NOT NULL
  AND (CAST(fname IS NOT NULL AS INT) + CAST(lname IS NOT NULL AS INT) + CAST(age IS NOT NULL AS INT)
       + CAST(prof IS NOT NULL AS INT)) >= 3"""


# ------------------------------------------------------------------ dedup and duplicates

def customer_dedup_best_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """One good row per custid: highest age (nulls last), then lowest line_id."""
    good = good_customers(customer_lines(spark, data_dir))
    return best_customer_per_id(good).select("custid", "line_id", "fname", "lname", "age", "prof")


CUSTOMER_DEDUP_BEST_AGE_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT custid, line_id, fname, lname, age, prof FROM best_cust"""


def customer_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines occurring more than once, with copies and surplus."""
    lines = customer_lines(spark, data_dir)
    return quality.duplicate_report(lines.select("value"), ["value"])


CUSTOMER_DUPLICATE_REPORT_SQL = """
SELECT value, count(*) AS copies, count(*) - 1 AS surplus FROM cust_lines GROUP BY value HAVING count(*) > 1"""


# ------------------------------------------------------------------ parse modes

def customer_quarantine_load(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Typed good lines; malformed non-empty lines are written unchanged to quarantine.

    The raw lines are read once: every line is classified and written to a stage
    partitioned by status (good, malformed, empty). The quarantine is the malformed
    partition; the good rows are read back from the stage. Counts come from the
    stage, which is columnar and cheap to count.
    """
    stage = quarantine_path or fresh_path(spark, "customer_quarantine")
    parsed = with_csv_fields(customer_lines(spark, data_dir))
    good = good_customer_condition(F.col("_f"))
    status = F.when(F.col("value") == "", "empty").when(good, "good").otherwise("malformed")
    rec = [c for c in _good_record_columns()]
    staged = parsed.select(
        "line_id",
        "value",
        *[F.when(good, c).alias(name) for c, name in rec],
        status.alias("status"),
    )
    staged.write.mode("error").partitionBy("status").parquet(stage)
    stored = spark.read.parquet(stage)
    counts = {r["status"]: r["n"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("customer lines: %d good, %d malformed, %d empty; quarantine at %s/status=malformed",
             counts.get("good", 0), counts.get("malformed", 0), counts.get("empty", 0), stage)
    return stored.where(F.col("status") == "good").select("line_id", "custid", "fname", "lname", "age", "prof")


def _good_record_columns():
    f = F.col("_f")
    return [
        (F.get(f, 0).try_cast("bigint"), "custid"),
        (blank_to_null(F.get(f, 1)), "fname"),
        (blank_to_null(F.get(f, 2)), "lname"),
        (blank_to_null(F.get(f, 3)).try_cast("int"), "age"),
        (blank_to_null(F.get(f, 4)), "prof"),
    ]


GOOD_CUSTOMER_LINES_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT line_id, custid, fname, lname, age, prof FROM good_cust"""


def customer_read_failfast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines, or a failure if any non-empty line is malformed.

    All lines are checked before the first one is returned, so a caller who takes only some
    rows never gets part of a malformed input.
    """
    parsed = with_csv_fields(customer_lines(spark, data_dir)).where(F.col("value") != "")
    bad = parsed.where(~good_customer_condition(F.col("_f"))).select("line_id", "value").first()
    if bad is not None:
        raise ValueError(f"malformed customer line {bad['line_id']}: {bad['value'][:1000]}")
    return parsed.select("line_id", *[c.alias(n) for c, n in _good_record_columns()])


def customer_read_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty line by position; unparsable numbers null; the raw line kept when malformed."""
    parsed = with_csv_fields(customer_lines(spark, data_dir)).where(F.col("value") != "")
    f = F.col("_f")
    id_raw, age_raw = blank_to_null(F.get(f, 0)), blank_to_null(F.get(f, 3))
    custid = number_if_digits(id_raw, "bigint")
    age = number_if_digits(age_raw, "int")
    corrupt = (F.size(f) != 5) | (id_raw.isNotNull() & custid.isNull()) | (age_raw.isNotNull() & age.isNull())
    return parsed.select(
        "line_id",
        custid.alias("custid"),
        blank_to_null(F.get(f, 1)).alias("fname"),
        blank_to_null(F.get(f, 2)).alias("lname"),
        age.alias("age"),
        blank_to_null(F.get(f, 4)).alias("prof"),
        F.when(corrupt, F.col("value")).alias("corrupt_record"),
    )


CUSTOMER_READ_PERMISSIVE_SQL = "WITH " + CUSTOMER_FIELDS_SQL + """,
t AS (SELECT line_id, value, len(f) AS n, NULLIF(f[1], '') AS id_raw, NULLIF(f[2], '') AS fname,
             NULLIF(f[3], '') AS lname, NULLIF(f[4], '') AS age_raw, NULLIF(f[5], '') AS prof
      FROM cust_fields WHERE value <> ''),
u AS (SELECT *, CASE WHEN regexp_full_match(id_raw, '[0-9]+') THEN TRY_CAST(id_raw AS BIGINT) END AS custid,
             CASE WHEN regexp_full_match(age_raw, '[0-9]+') THEN TRY_CAST(age_raw AS INTEGER) END AS age FROM t)
SELECT line_id, custid, fname, lname, age, prof,
       CASE WHEN n <> 5 OR (id_raw IS NOT NULL AND custid IS NULL) OR (age_raw IS NOT NULL AND age IS NULL)
            THEN value END AS corrupt_record
FROM u"""


# ------------------------------------------------------------------ self join, frequencies

def customer_referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer with the referrer whose id is one less."""
    best = best_customer_per_id(good_customers(customer_lines(spark, data_dir))).select("custid", "fname")
    referrers = best.select(F.col("custid").alias("referrer_id"), F.col("fname").alias("referrer_fname"))
    pairs = best.join(referrers, F.col("custid") - 1 == F.col("referrer_id"), "inner")
    return pairs.select("custid", "fname", "referrer_id", "referrer_fname")


CUSTOMER_REFERRAL_PAIRS_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT c.custid, c.fname, r.custid AS referrer_id, r.fname AS referrer_fname
FROM best_cust c JOIN best_cust r ON c.custid - 1 = r.custid"""


def frequent_ages(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Ages on more than `min_count` good lines (lines with an age), exactly."""
    good = good_customers(customer_lines(spark, data_dir)).where(F.col("age").isNotNull())
    return aggregates.frequent_values(good, "age", min_count)


FREQUENT_AGES_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT age, count(*) AS cnt FROM good_cust WHERE age IS NOT NULL GROUP BY age HAVING count(*) > 100"""


def customer_frequent_items(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """Approximate frequent professions and age groups at `support` (no false negatives)."""
    good = good_customers(customer_lines(spark, data_dir))
    banded = good.select(F.col("prof").alias("profession"), age_band(F.col("age")).alias("agegroup"))
    return aggregates.frequent_items(banded, ["profession", "agegroup"], support)


def profession_age_having(spark: SparkSession, data_dir: str, threshold: float = 49) -> DataFrame:
    """Professions whose deduplicated customers' mean age is above `threshold`."""
    best = best_customer_per_id(good_customers(customer_lines(spark, data_dir)))
    avg = best.groupBy(F.col("prof").alias("profession")).agg(F.avg("age").alias("avgage"))
    return avg.where(F.col("avgage") > threshold)


PROFESSION_AGE_HAVING_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT prof AS profession, avg(age) AS avgage FROM best_cust GROUP BY prof HAVING avg(age) > 49"""


def profession_age_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct ages seen per profession (empty array when none)."""
    good = good_customers(customer_lines(spark, data_dir))
    return aggregates.agg_collect_set(good.withColumnRenamed("prof", "profession"), ["profession"], "age", "ages")


PROFESSION_AGE_SETS_SQL = "WITH " + GOOD_CUSTOMERS_SQL + """
SELECT prof AS profession,
       COALESCE(list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))), []) AS ages
FROM good_cust GROUP BY prof"""


# ------------------------------------------------------------------ quality and masking

EXPECTED_LOAD_COLUMNS = ("id", "custfname", "custlname", "custage", "custprofession")


def _small_age_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines under the packaged job's schema: age a smallint (1-5 digits, at most 32767)."""
    return good_customers(customer_lines(spark, data_dir), age_digits=5, age_max=32767, age_type="smallint")


def customer_quality_report(
    spark: SparkSession, data_dir: str, names=EXPECTED_LOAD_COLUMNS, expected=EXPECTED_LOAD_COLUMNS
) -> DataFrame:
    """Uniqueness and completeness of custid and profession after a drop-malformed read.

    The files have no header, so the load names its five columns `names`. Whether these are the
    `expected` ones (any order, case-sensitive) is logged as 'valid' or 'invalid'; the
    figures, taken by position, come either way.
    """
    loaded = _small_age_customers(spark, data_dir).select("custid", "fname", "lname", "age", "prof").toDF(*names)
    status = quality.validate_schema(loaded.columns, expected)
    log.log(logging.INFO if status == "valid" else logging.WARNING, "customer load schema check: %s", status)
    return quality.quality_percentages(loaded, [names[0], names[4]], ["custid", "custprofession"])


SMALL_AGE_CUSTOMERS_SQL = CUSTOMER_FIELDS_SQL + """,
good_small AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS custid, NULLIF(f[2], '') AS fname, NULLIF(f[3], '') AS lname,
         TRY_CAST(NULLIF(f[4], '') AS SMALLINT) AS age, NULLIF(f[5], '') AS prof
  FROM cust_fields
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}')
    AND (f[4] = '' OR (regexp_full_match(f[4], '[0-9]{1,5}') AND CAST(f[4] AS INTEGER) <= 32767)))"""

CUSTOMER_QUALITY_REPORT_SQL = "WITH " + SMALL_AGE_CUSTOMERS_SQL + """,
s AS (SELECT count(*) AS total, count(custid) AS nn_id, count(DISTINCT custid) AS nd_id,
             count(prof) AS nn_prof, count(DISTINCT prof) AS nd_prof FROM good_small),
p AS (SELECT 'custid' AS column_name, CASE WHEN nn_id > 0 THEN 100.0 * nd_id / nn_id END AS uniqueness_pct,
             CASE WHEN total > 0 THEN 100.0 * nn_id / total END AS completeness_pct FROM s
      UNION ALL
      SELECT 'custprofession', CASE WHEN nn_prof > 0 THEN 100.0 * nd_prof / nn_prof END,
             CASE WHEN total > 0 THEN 100.0 * nn_prof / total END FROM s)
SELECT * FROM p UNION ALL SELECT 'overall', avg(uniqueness_pct), avg(completeness_pct) FROM p"""


def masked_customer_rows(good: DataFrame) -> DataFrame:
    """First and last names replaced by their MD5 digest; null stays null."""
    return good.select(
        "line_id", "custid", mask_hash(F.col("fname")).alias("fname"), mask_hash(F.col("lname")).alias("lname"), "age", "prof"
    )


def masked_customer_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Good lines with names masked by MD5, written as CSV; returns the masked rows."""
    masked = masked_customer_rows(_small_age_customers(spark, data_dir))
    target = out_path or fresh_path(spark, "masked_customers")
    (
        masked.write.mode("error")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    log.info("masked customers written to %s", target)
    return masked


MASKED_CUSTOMER_EXPORT_SQL = "WITH " + SMALL_AGE_CUSTOMERS_SQL + """
SELECT line_id, custid, md5(fname) AS fname, md5(lname) AS lname, age, prof FROM good_small"""
