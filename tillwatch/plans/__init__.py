"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

The input directory is treated as read-only. Queries that write create a new store under the
session's shared directory and return the results read back from it.

Each ``_SQL`` constant is the DuckDB reference implementation of the query above it. The library
never executes this SQL; the tests use it to verify each query's output.
"""
