"""Structured Streaming jobs.

Each job takes streaming DataFrames and tables and returns a ``DataStreamWriter``. The caller sets
the checkpoint location and the trigger; ``delivery.run_available_now`` does both for a scheduled run.
"""
