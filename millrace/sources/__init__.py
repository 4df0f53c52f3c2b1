"""Readers for tables, text exports, workbooks and bus messages."""
