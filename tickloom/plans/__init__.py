"""Batch jobs, grouped by domain.

Each module defines DataFrame transforms, each followed by a `(spark, data_dir)` query function that
applies it to a data directory. Queries never write to the data directory; anything they persist
goes to a new directory under `spark.checkpoint.dir`. Each domain's `plain_sql` module provides
DuckDB SQL reference implementations for the tests; these are not designed to scale.
"""
