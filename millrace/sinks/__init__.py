"""Sinks for Parquet tables with upsert support and for CSV exports, both published atomically."""
