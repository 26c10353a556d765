"""Runnable jobs, each a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` holds the input tables. Jobs that write tables also take ``out_dir``, which defaults to
a new scratch directory kept for the lifetime of the application.

Each ``*_sql`` module provides DuckDB SQL reference queries for the corresponding job module.
These queries are only run by tests.
"""
