"""Partition columns for each layer, and helpers that repartition rows before a write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    dayofmonth,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)

from tickloom.functions.times import HOUR, period_index, utc_date
from tickloom.operators.joins import lookup_join
from tickloom.sources.publish import Table

INGESTION_DATE = "ingestion_date"
EVENT_DATE = "event_date"
BAR_DATE = "bar_date"
CALENDAR_COLUMNS = ["event_year", "event_month", "event_day", "event_hour"]


def with_date_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Derive the named date columns from each row's timestamps in UTC. Other names are ignored."""
    return rows.withColumns(
        {name: expr for name, expr in _date_expressions().items() if name in names}
    )


def shaped_for(table: Table, rows: DataFrame) -> DataFrame:
    """Add the table's date columns and rebalance by its partition columns to avoid small files.

    Rebalancing still splits a skewed partition across tasks.
    """
    partition_columns = table.partition_by
    with_dates = with_date_columns(
        rows, *(table.read().columns if table.exists else partition_columns)
    )
    return (
        with_dates.hint("rebalance", *partition_columns)
        if partition_columns
        else with_dates
    )


def in_no_more_files(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition rows so that a write does not increase any existing partition's file count."""
    partition_hash = xxhash64(lit(0), *table.partition_by).alias("_partition")
    file_counts = (
        table.read()
        .groupBy(partition_hash)
        .agg(count_distinct("_metadata.file_path").alias("_n"))
    )
    with_file_counts = lookup_join(
        rows.select("*", partition_hash), file_counts, ["_partition"], "left"
    )
    max_files = coalesce("_n", lit(rows.sparkSession.sparkContext.defaultParallelism))
    salt = pmod(xxhash64(*rows.columns), max_files)
    return with_file_counts.repartition("_partition", salt).select(*rows.columns)


def _date_expressions() -> dict[str, Column]:
    date = utc_date("api_timestamp")
    hour = pmod(period_index("api_timestamp", HOUR), lit(24)).cast("int")
    return {
        **dict(
            zip(CALENDAR_COLUMNS, (year(date), month(date), dayofmonth(date), hour))
        ),
        EVENT_DATE: date,
        INGESTION_DATE: utc_date("ingestion_timestamp"),
        BAR_DATE: utc_date("window.start"),
    }
