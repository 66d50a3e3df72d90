"""Structured Streaming jobs.

Each `start_...` function takes a `StreamJob` with its locations and returns the running query,
which can be stopped at any time and restarted without losing or duplicating rows. Functions that
take `(spark, data_dir)` run a job to completion over a stored table and return its output.
"""
