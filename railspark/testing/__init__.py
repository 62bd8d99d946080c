"""Helpers for checking jobs against plain-SQL statements in DuckDB."""
