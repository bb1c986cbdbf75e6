"""Batch jobs that write tables: refresh, backfill, repair, maintenance and ingestion."""
