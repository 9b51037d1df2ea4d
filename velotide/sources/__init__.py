"""Readers: stored Parquet tables, landed JSON feed documents, trip archives."""
