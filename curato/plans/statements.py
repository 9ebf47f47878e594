"""Statement jobs: bank statement rows, extracted statement tables and payment-app pages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.masking import mask_digits
from curato.functions.text import categorize_description
from curato.operators import statements as S
from curato.session import fresh_path, read_table

log = logging.getLogger(__name__)

STATEMENT_HEADER = ("Date", "Transaction Details", "Type", "Amount")


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


# ------------------------------------------------------------------ bank statement rows

def categorized_statement_rows(bank: DataFrame) -> DataFrame:
    """Rows after each file's first row, with a cleaned description and a category."""
    rows = bank.where(F.col("row_no") > 1)
    return S.categorize_transactions(rows, "details", "category").select(
        "file_name", "row_no", "txn_date", "description", "txn_type", "amount", "category"
    )


def statement_file_status(bank: DataFrame) -> DataFrame:
    """Per statement file: rows, and whether row 1 is the expected header."""
    is_header = None
    for c, v in zip(("txn_date", "details", "txn_type", "amount"), STATEMENT_HEADER):
        cond = F.trim(F.col(c)) == v
        is_header = cond if is_header is None else (is_header & cond)
    return bank.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("row_no") == 1, is_header)).alias("header_ok"),
    )


def statement_categorize_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None, k: int = 20
) -> DataFrame:
    """Categorize every statement file's rows and write one CSV file per statement file.

    Row 1 of a file is its header, whatever it holds, and every file is written: each
    file's rows go to one task, so each statement file yields exactly one output CSV. Files
    whose first row is missing or does not read as the expected header are listed in
    `unusual_headers` beside the output, and so are the top `k` keywords of each file.
    """
    bank = read_table(spark, data_dir, "bank_stmt")
    out = out_path or fresh_path(spark, "categorized_statements")
    unusual = statement_file_status(bank).where(~F.coalesce(F.col("header_ok"), F.lit(False)))
    unusual.write.mode("error").option("header", True).csv(f"{out}/unusual_headers")
    (
        categorized_statement_rows(bank).repartition("file_name")
        .sortWithinPartitions("file_name", "row_no")
        .write.mode("error")
        .partitionBy("file_name")
        .option("header", True)
        .csv(f"{out}/categorized")
    )
    keywords = statement_top_keywords_from(bank, k)
    keywords.write.mode("error").option("header", True).csv(f"{out}/keywords")
    log.info("categorized statements written to %s", out)
    return categorized_statement_rows(bank)


STATEMENT_CATEGORIZE_JOB_SQL = """
WITH r AS (SELECT *, CASE WHEN details IS NULL OR details = '' THEN 'nan'
                         ELSE regexp_replace(details, '[^A-Za-z0-9\\s]', '', 'g') END AS description
           FROM bank_stmt WHERE row_no > 1)
SELECT file_name, row_no, txn_date, description, txn_type, amount,
       CASE WHEN lower(description) LIKE '%amazon%' THEN 'Shopping'
            WHEN lower(description) LIKE '%uber%' THEN 'Transport'
            WHEN lower(description) LIKE '%salary%' THEN 'Income'
            WHEN lower(description) LIKE '%restaurant%' OR lower(description) LIKE '%food%' THEN 'Dining'
            WHEN lower(description) LIKE '%electricity%' OR lower(description) LIKE '%bill%' THEN 'Utilities'
            ELSE 'Others' END AS category
FROM r"""


def statement_top_keywords_from(bank: DataFrame, k: int = 20, stop_words: Sequence[str] | None = None) -> DataFrame:
    rows = bank.where(F.col("row_no") > 1).select("file_name", S.clean_description(F.col("details")).alias("d"))
    stops = english_stop_words() if stop_words is None else stop_words
    top = S.top_keywords(rows, "file_name", "d", k, stops)
    return top.select("file_name", F.col("rank").cast("int").alias("rank"), "term", "cnt")


def statement_top_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The `k` most frequent terms of each statement file, English stop words removed."""
    return statement_top_keywords_from(read_table(spark, data_dir, "bank_stmt"), k)


def statement_digit_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with every run of digits (Unicode digits included) replaced by '@@@'."""
    bank = read_table(spark, data_dir, "bank_stmt")
    return bank.select("file_name", "row_no", mask_digits(F.col("details")).alias("details_masked"))


# ------------------------------------------------------------------ monthly spend

def _kind(txn_type: Column) -> Column:
    t = F.upper(F.trim(txn_type))
    return F.when(t.isin("DEBIT", "DR"), "debit").when(t.isin("CREDIT", "CR"), "credit")


def statement_monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly debit and credit totals per statement file and spending category (exact decimals)."""
    bank = read_table(spark, data_dir, "bank_stmt")
    day = F.when(F.col("txn_date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"), F.try_to_date("txn_date", "dd/MM/yy"))
    plain = F.regexp_replace("amount", ",", "")
    amount = F.when(plain.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), plain.try_cast("decimal(18,2)"))
    desc = S.clean_description(F.col("details"))
    rows = bank.select(
        "file_name",
        F.date_format(day, "yyyy-MM").alias("month"),
        categorize_description(desc).alias("category"),
        _kind(F.col("txn_type")).alias("kind"),
        amount.alias("amt"),
    ).where(F.col("month").isNotNull() & F.col("amt").isNotNull() & F.col("kind").isNotNull())
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.groupBy("file_name", "month", "category").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "debit", F.col("amt"))), zero).cast("decimal(18,2)").alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("kind") == "credit", F.col("amt"))), zero).cast("decimal(18,2)").alias("credit_total"),
    )


STATEMENT_MONTHLY_CATEGORY_SPEND_SQL = """
WITH r AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(txn_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
              THEN strftime(try_strptime('20' || right(txn_date, 2) || '-' || substr(txn_date, 4, 2) || '-' || left(txn_date, 2), '%Y-%m-%d'), '%Y-%m') END AS month,
         CASE WHEN details IS NULL OR details = '' THEN 'nan' ELSE lower(regexp_replace(details, '[^A-Za-z0-9\\s]', '', 'g')) END AS d,
         CASE WHEN upper(trim(txn_type)) IN ('DEBIT', 'DR') THEN 'debit' WHEN upper(trim(txn_type)) IN ('CREDIT', 'CR') THEN 'credit' END AS kind,
         CASE WHEN regexp_full_match(replace(amount, ',', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(18,2)) END AS amt
  FROM bank_stmt),
c AS (SELECT *, CASE WHEN d LIKE '%amazon%' THEN 'Shopping' WHEN d LIKE '%uber%' THEN 'Transport'
                     WHEN d LIKE '%salary%' THEN 'Income' WHEN d LIKE '%restaurant%' OR d LIKE '%food%' THEN 'Dining'
                     WHEN d LIKE '%electricity%' OR d LIKE '%bill%' THEN 'Utilities' ELSE 'Others' END AS category
      FROM r WHERE month IS NOT NULL AND amt IS NOT NULL AND kind IS NOT NULL)
SELECT file_name, month, category,
       CAST(COALESCE(sum(amt) FILTER (WHERE kind = 'debit'), 0) AS DECIMAL(18,2)) AS debit_total,
       CAST(COALESCE(sum(amt) FILTER (WHERE kind = 'credit'), 0) AS DECIMAL(18,2)) AS credit_total
FROM c GROUP BY ALL"""


# ------------------------------------------------------------------ extracted tables and pages

def statement_table_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every row of every extracted table; written as CSV with the statement header."""
    rows = S.statement_tables_to_rows(read_table(spark, data_dir, "stmt_tables"))
    out = out_path or fresh_path(spark, "statement_tables")
    csv_cols = [F.col(c).alias(h) for c, h in zip(("txn_date", "details", "txn_type", "amount"), STATEMENT_HEADER)]
    rows.select(*csv_cols).write.mode("error").option("header", True).option("multiLine", True).csv(out)
    log.info("statement table rows written to %s", out)
    return rows


STATEMENT_TABLE_EXTRACT_SQL = """
WITH t AS (SELECT page_id, file_name, page_no, unnest(tables) AS tbl, generate_subscripts(tables, 1) AS table_no FROM stmt_tables),
r AS (SELECT page_id, file_name, page_no, table_no, unnest(tbl) AS rw, generate_subscripts(tbl, 1) AS row_no FROM t)
SELECT page_id, file_name, page_no, CAST(table_no AS INTEGER) AS table_no, CAST(row_no AS INTEGER) AS row_no,
       rw[1] AS txn_date, rw[2] AS details, rw[3] AS txn_type, rw[4] AS amount
FROM r"""

WALLET_COLUMNS = ("page_id", "doc_id", "page_no", "txn_date", "transaction_id", "utr", "bank", "txn_type", "amount",
                  "details")


def wallet_statement_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One transaction row per payment-app page from its classified lines; written as CSV."""
    rows = S.statement_pages_to_rows(read_table(spark, data_dir, "wallet_pages")).select(*WALLET_COLUMNS)
    out = out_path or fresh_path(spark, "wallet_transactions")
    rows.write.mode("error").option("header", True).csv(out)
    log.info("wallet transactions written to %s", out)
    return rows


def wallet_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly debit and credit totals per payment-app statement (exact decimals).

    Per page the last line with a date gives the day and the last line with DEBIT or
    CREDIT gives the type and amount; pages lacking either, or that do not parse,
    are skipped.
    """
    pages = read_table(spark, data_dir, "wallet_pages")
    lines = pages.select("doc_id", "page_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    has_date = F.col("line").rlike(S.WALLET_DATE)
    has_kind = F.col("line").contains("DEBIT") | F.col("line").contains("CREDIT")
    per_page = lines.groupBy("doc_id", "page_id").agg(
        F.max_by(F.when(has_date, F.col("line")), F.when(has_date, F.col("pos"))).alias("date_line"),
        F.max_by(F.when(has_kind, F.col("line")), F.when(has_kind, F.col("pos"))).alias("kind_line"),
    )
    m = F.regexp_extract("date_line", r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2,4})", 0)
    year = F.regexp_extract("date_line", r"[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2,4})", 1)
    day = F.when(F.length(year) == 2, F.try_to_date(m, "d-MMM-yy")).when(
        F.length(year) == 4, F.try_to_date(m, "d-MMM-yyyy")
    )
    tokens = F.split(F.regexp_replace("kind_line", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", -1)
    kind = F.get(tokens, 0)
    plain = F.regexp_replace(F.element_at(tokens, -1), "[₹,]", "")
    amount = F.when(plain.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), plain.try_cast("decimal(18,2)"))
    used = per_page.select(
        "doc_id", F.date_format(day, "yyyy-MM").alias("month"), kind.alias("kind"), amount.alias("amt")
    ).where(F.col("month").isNotNull() & F.col("amt").isNotNull())
    zero = F.lit(0).cast("decimal(18,2)")
    return used.groupBy("doc_id", "month").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "DEBIT", F.col("amt"))), zero).cast("decimal(18,2)").alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("kind") == "CREDIT", F.col("amt"))), zero).cast("decimal(18,2)").alias("credit_total"),
        F.count(F.lit(1)).alias("pages"),
    )
