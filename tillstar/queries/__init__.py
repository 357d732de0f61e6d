"""Predefined queries for every job and report. Each takes a SparkSession and a directory of Parquet tables.

Queries that write data use a new directory under `spark.checkpoint.dir` and never modify their input.
Where a result can be expressed in SQL, a constant next to the query holds the DuckDB equivalent, and the
tests compare the two results.
"""
