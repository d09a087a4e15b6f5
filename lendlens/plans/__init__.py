"""Batch jobs for loan data.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables or
reports accept ``output_dir``, which defaults to a new directory under the session's shared
checkpoint directory. Each ``*_sql`` module provides DuckDB reference queries for the matching
job module, which the tests use as an independent check.
"""
