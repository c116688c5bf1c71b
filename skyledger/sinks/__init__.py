"""Idempotent writers for JSON snapshots and Parquet tables, safe to rerun after a failure."""
