"""Predefined queries over a directory of Parquet tables.

Each query is a self-contained function that takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that need a model train and save it first, and those that write tables use a new directory
under ``spark.checkpoint.dir``. To train once and score many times, use :mod:`gamereach.jobs`.

The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
