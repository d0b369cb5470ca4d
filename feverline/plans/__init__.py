"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A data directory contains Parquet tables with fixed names; see `dataset.Dataset`. Queries that run a
job or a stream write to a new output directory under `spark.checkpoint.dir`. The `sql` directory
contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
