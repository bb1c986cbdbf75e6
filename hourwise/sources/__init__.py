"""Parquet tables, their layouts and the shared scratch space."""
