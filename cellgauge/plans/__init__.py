"""Predefined jobs. Each takes a Spark session and the input directory, and returns a DataFrame.

Jobs that write output accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each companion ``_sql`` module defines equivalent DuckDB queries that the
tests use as reference results.
"""
