"""Structured Streaming jobs that incrementally update stored tables.

Every ``start_*`` function returns the running query. With ``poll_seconds=None`` it processes all available data and
stops; when restarted on the same target, it resumes from its checkpoint. Each job's ``*_sql`` module provides a DuckDB
SQL reference implementation of its final result for the tests.
"""
