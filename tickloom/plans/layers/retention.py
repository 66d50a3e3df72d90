"""Silver retention: roll up expired ticks into an hourly archive, then delete them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    try_divide,
    unix_date,
    xxhash64,
)

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import HOUR, period_start, utc_date
from tickloom.plans.layers.layout import INGESTION_DATE, with_date_columns
from tickloom.sources import schemas
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.tables import load_ticks
from tickloom.sources.workspace import new_run_dir

RETENTION_DAYS = 2
ARCHIVE_DATE = "archive_date"
ARCHIVE_SCHEMA = f"""
    coin_id string, hour_start timestamp, tick_count bigint, price_count bigint, price_sum double,
    min_price double, max_price double, {ARCHIVE_DATE} date
"""


def archive_expired(
    silver: Table, archive: Table, run_date: date, retention_days: int = RETENTION_DAYS
) -> None:
    """Archive and delete ticks ingested at least `retention_days` UTC days before `run_date`.

    `archive` is partitioned by ARCHIVE_DATE. Each day's batch ID includes a checksum of its ticks,
    so a retry does not double-count ticks that were archived but not yet deleted from Silver.
    """
    cutoff_date = run_date - timedelta(days=retention_days - 1)
    is_expired = f"ingestion_timestamp < TIMESTAMP '{cutoff_date} 00:00:00Z'"
    expired = silver.read(schemas.SILVER).filter(is_expired)
    ingestion_date = utc_date("ingestion_timestamp")
    daily_stats = expired.groupBy(unix_date(ingestion_date)).agg(
        F.sum(xxhash64("*").cast("decimal(28)")),
        collect_set(unix_date(utc_date("api_timestamp"))),
        bool_or(col("api_timestamp").isNull()),
    )
    for day, checksum, event_days, has_null_event_time in daily_stats.collect():
        archive_rows = _to_archive_rows(
            expired.filter(unix_date(ingestion_date) == day)
        )
        if archive.exists:
            is_affected = coalesce(unix_date(ARCHIVE_DATE).isin(event_days), lit(False))
            is_affected |= col(ARCHIVE_DATE).isNull() & lit(has_null_event_time)
            archive_rows = archive_rows.unionByName(
                archive.read(ARCHIVE_SCHEMA).filter(is_affected)
            )
        archive.replace_partitions(
            _aggregate_hourly(archive_rows), BatchId(f"expiry-{day}-{checksum}")
        )
    silver.delete_where(is_expired)


def silver_retention_archive(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Run nightly archiving on a copy of Silver and summarize the result per coin and hour."""
    run_dir = new_run_dir(spark, "retention")
    silver = Table(spark, f"{run_dir}/silver", [INGESTION_DATE])
    archive = Table(spark, f"{run_dir}/archive", [ARCHIVE_DATE])
    silver.append(with_date_columns(load_ticks(spark, data_dir), INGESTION_DATE))
    for (run_date,) in sorted(
        silver.read().select(INGESTION_DATE).distinct().collect()
    ):
        archive_expired(silver, archive, run_date, retention_days)

    retained = _to_archive_rows(silver.read()).selectExpr(
        "coin_id", "hour_start", "tick_count AS kept"
    )
    archived = (
        archive.read(ARCHIVE_SCHEMA)
        if archive.exists
        else _to_archive_rows(silver.read().limit(0))
    )
    return (
        retained.unionByName(archived, allowMissingColumns=True)
        .groupBy("coin_id", "hour_start")
        .agg(
            coalesce(F.sum("tick_count"), lit(0)).alias("archived_count"),
            count("kept").alias("kept_count"),
            try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def _to_archive_rows(ticks: DataFrame) -> DataFrame:
    """Convert each tick to one row in the archive schema."""
    price = finite_or_null("price")
    return ticks.select(
        "coin_id",
        period_start("api_timestamp", HOUR).alias("hour_start"),
        lit(1).cast("bigint").alias("tick_count"),
        price.isNotNull().cast("bigint").alias("price_count"),
        *(price.alias(name) for name in ("price_sum", "min_price", "max_price")),
        utc_date("api_timestamp").alias(ARCHIVE_DATE),
    )


def _aggregate_hourly(archive_rows: DataFrame) -> DataFrame:
    return archive_rows.groupBy("coin_id", "hour_start", ARCHIVE_DATE).agg(
        *(
            F.sum(name).alias(name)
            for name in ("tick_count", "price_count", "price_sum")
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
