"""curato: batch ETL building blocks and jobs on Spark DataFrames.

Subpackages:
  sources    readers for delimited text, JSON, Parquet, ORC, catalog tables and JDBC
  sinks      writers for files, catalog tables and JDBC, including bulk loads
  functions  column expressions (CSV splitting, dates, bands, masking, text rules)
  operators  DataFrame -> DataFrame steps (cleansing, dedup, joins, aggregates, windows,
             set operations, quality checks, statement parsing)
  plans      the jobs and reports built from those steps, each a function of
             (spark, data_dir) returning a DataFrame
  streaming  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
