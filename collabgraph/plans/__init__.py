"""Predefined queries. Each takes a SparkSession and a data directory (see `sources.tables`) and returns a DataFrame.

Queries that write tables use a new directory under `spark.checkpoint.dir`; to keep the tables, call the underlying
job with your own output root. A constant named `<QUERY>_SQL` holds the equivalent DuckDB query over views named
after the tables, and the tests compare the two results.
"""
