"""Batch jobs, one module per area of the mill.

Each module defines transformations (DataFrames in, DataFrame out), entry points (``spark, source, target, ...``) and,
last, the standard queries (``spark, data_dir``), which run on a directory of the tables in ``millrace.schemas``.
The matching ``*_sql`` module provides DuckDB SQL reference implementations of those queries for the tests.
"""
