"""Bank and payment-app statement steps: cleaning, categorizing, keywords, parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.text import categorize_description, keep_ascii_words, word_terms


def clean_description(details) -> F.Column:
    """Details reduced to ASCII letters, digits and white space; null or empty as 'nan'."""
    cleaned = keep_ascii_words(details)
    return F.when(details.isNull() | (details == ""), F.lit("nan")).otherwise(cleaned)


def categorize_transactions(df: DataFrame, col: str = "details", out: str = "category") -> DataFrame:
    """Add a cleaned `description` and a spending `category` from keyword rules."""
    desc = clean_description(F.col(col))
    return df.withColumn("description", desc).withColumn(out, categorize_description(F.col("description")))


def top_keywords(
    df: DataFrame,
    group: str,
    col: str,
    k: int = 20,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """The `k` most frequent terms per group, minus stop words; ties by term.

    Counting is a partial aggregation on (group, term); ranking keeps `k` rows
    per group with a group limit applied before the shuffle.
    """
    terms = df.select(F.col(group), F.explode(word_terms(F.col(col))).alias("term"))
    if stop_words:
        stops = df.sparkSession.createDataFrame([(w,) for w in sorted(set(stop_words))], "term string")
        terms = terms.join(F.broadcast(stops), "term", "left_anti")
    counts = terms.groupBy(group, "term").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(group).orderBy(F.col("cnt").desc(), F.col("term").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# A date such as 5-Jan-24 or 05-Jan-2024 anywhere in a line.
WALLET_DATE = r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2,4}"


def wallet_line_fields(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Classify each line of page text; the first matching rule sets one field."""
    line = F.col(text_col)
    trimmed = F.regexp_replace(line, r"(?U)^\s+|\s+$", "")
    tokens = F.split(trimmed, r"(?U)\s+", -1)
    rule = (
        F.when(line.rlike(WALLET_DATE), "txn_date")
        .when(line.contains("Transaction ID"), "transaction_id")
        .when(line.contains("UTR No."), "utr")
        .when(line.contains("Transfer to") | line.contains("Received from"), "details")
        .when(line.contains("Paid by") | line.rlike(r"(?<![A-Za-z0-9_])to(?![A-Za-z0-9_])"), "bank")
        .when(line.contains("DEBIT") | line.contains("CREDIT"), "type_amount")
    )
    return lines.withColumn("_rule", rule).withColumn("_trimmed", trimmed).withColumn(
        "_first_tok", F.get(tokens, 0)
    ).withColumn("_last_tok", F.element_at(tokens, -1))


def statement_pages_to_rows(pages: DataFrame, keys: Sequence[str] = ("page_id", "doc_id", "page_no")) -> DataFrame:
    """One transaction row per page: per field, the last line its rule matched.

    Lines are numbered with `posexplode`; `max_by` over the line position picks the
    last match per field within a page, a partial aggregation keyed by page.
    """
    lines = pages.select(*keys, F.posexplode(F.split(F.col("text"), "\n", -1)).alias("_pos", "line"))
    classified = wallet_line_fields(lines)
    pos = F.col("_pos")

    def last(rule: str, value):
        return F.max_by(F.when(F.col("_rule") == rule, value), F.when(F.col("_rule") == rule, pos))

    out = classified.where(F.col("_rule").isNotNull()).groupBy(*keys).agg(
        last("txn_date", F.col("_trimmed")).alias("txn_date"),
        last("transaction_id", F.col("_trimmed")).alias("transaction_id"),
        last("utr", F.col("_trimmed")).alias("utr"),
        last("bank", F.col("_trimmed")).alias("bank"),
        last("type_amount", F.col("_first_tok")).alias("txn_type"),
        last("type_amount", F.col("_last_tok")).alias("amount"),
        last("details", F.col("_trimmed")).alias("details"),
    )
    return out


def statement_tables_to_rows(pages: DataFrame) -> DataFrame:
    """Flatten page tables into (table_no, row_no, date, details, type, amount) rows.

    Header rows stay; missing cells are null and cells after the fourth are ignored.
    """
    tables = pages.select(
        "page_id", "file_name", "page_no", F.posexplode("tables").alias("_t", "_table")
    )
    rows = tables.select(
        "page_id",
        "file_name",
        "page_no",
        (F.col("_t") + 1).alias("table_no"),
        F.posexplode("_table").alias("_r", "_row"),
    )
    return rows.select(
        "page_id",
        "file_name",
        "page_no",
        F.col("table_no").cast("int").alias("table_no"),
        (F.col("_r") + 1).cast("int").alias("row_no"),
        F.get("_row", 0).alias("txn_date"),
        F.get("_row", 1).alias("details"),
        F.get("_row", 2).alias("txn_type"),
        F.get("_row", 3).alias("amount"),
    )
