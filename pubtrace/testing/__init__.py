"""Helpers for checking queries against reference SQL in DuckDB."""
