"""Helpers for writing new Parquet tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.session import fallback_settings
from tickloom.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table; fails if the path exists."""
    with fallback_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(path)


def write_and_read_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    spark: SparkSession,
    name: str,
    metrics: Mapping[str, float | None],
    path: str | None = None,
) -> None:
    """Write job metrics to a new single-row table, by default in the shared directory."""
    path = path or new_run_dir(spark, name)
    columns = (
        lit(value).cast("bigint" if isinstance(value, int) else "double").alias(metric)
        for metric, value in metrics.items()
    )
    write_table(spark.range(1, numPartitions=1).select(*columns), path)
    log.info("%s: %s, stored in %s", name, dict(metrics), path)
