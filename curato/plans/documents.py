"""Free-text jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curato.operators import aggregates
from curato.session import read_table


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token split on single spaces, case-sensitively (empty token included)."""
    return aggregates.word_count(read_table(spark, data_dir, "documents"), "text", " ")


DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word"""
