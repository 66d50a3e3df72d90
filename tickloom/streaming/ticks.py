"""Additional Silver stream consumers: sliding price ranges, feed sessions and latest prices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import STALE_AFTER, WATERMARK_DELAY
from tickloom.functions.bars import range_pct
from tickloom.functions.numbers import is_finite
from tickloom.plans.inputs import filter_priced_ticks, filter_timestamped_ticks
from tickloom.sources import schemas
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import flatten_windows, load_ticks, read_table
from tickloom.streaming.event_time import EVENT_TIME, restore_timestamp, with_event_time
from tickloom.streaming.layers import aggregate_finalized_bars
from tickloom.streaming.replay import bucket_by_time, replay

RANGES_SCHEMA = """
    coin_id string, window_start timestamp, window_end timestamp, tick_count bigint,
    avg_price double, min_price double, max_price double, range_pct double
"""
SESSIONS_SCHEMA = (
    "coin_id string, session_start timestamp, stale_at timestamp, tick_count bigint"
)

RANGE_MINUTES = 5


def start_sliding_ranges(
    spark: SparkSession,
    job: StreamJob,
    minutes: int = RANGE_MINUTES,
    delay: int = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each coin's price range over a window of `minutes` that slides every minute."""
    ticks = filter_priced_ticks(job.read(spark, schemas.SILVER))
    windows = aggregate_finalized_bars(
        ticks, delay, f"{minutes} minutes", slide="1 minute"
    )
    return job.append(flatten_windows(windows).withColumn("range_pct", range_pct()))


def sliding_range_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute ranges with a one-minute slide, to detect moves that span several bars."""
    job = StreamJob.over_table(spark, data_dir, "silver_ticks")
    start_sliding_ranges(spark, job).awaitTermination()
    return job.read_target(spark, RANGES_SCHEMA)


def start_sessions(
    spark: SparkSession,
    job: StreamJob,
    gap: int = STALE_AFTER,
    delay: int = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each coin's session window after more than `gap` seconds of inactivity.

    Each task pre-aggregates its ticks into sessions before the shuffle, so the task for a hot key
    receives partial sessions instead of raw ticks. This requires a sort, so a backlog is read in
    small splits. Smaller batches would not work: the watermark would pass unprocessed ticks.
    """
    silver = job.read_in_small_splits(spark, schemas.SILVER)
    ticks = with_event_time(filter_timestamped_ticks(silver), "api_timestamp", delay)
    sessions = ticks.groupBy(
        "coin_id", session_window(EVENT_TIME, f"{gap} seconds")
    ).count()
    return job.append(
        sessions.select(
            "coin_id",
            restore_timestamp("session_window.start").alias("session_start"),
            restore_timestamp("session_window.end").alias("stale_at"),
            col("count").alias("tick_count"),
        )
    )


def feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's sessions of uninterrupted ticks, closed when the coin goes stale."""
    job = StreamJob.over_table(spark, data_dir, "silver_ticks")
    start_sessions(spark, job).awaitTermination()
    return job.read_target(spark, SESSIONS_SCHEMA)


def upsert_latest_prices(table: Table, ticks: DataFrame, batch: BatchId) -> None:
    """Upsert one batch into the latest prices table, unless that batch is already committed."""
    updates = filter_priced_ticks(ticks, is_finite).select(
        "coin_id",
        "price",
        "api_timestamp",
        col("api_timestamp").alias("first_timestamp"),
        lit(1).cast("bigint").alias("tick_count"),
    )
    latest_tick = F.max(struct("api_timestamp", "price"))
    merged = (
        (updates.unionByName(table.read()) if table.exists else updates)
        .groupBy("coin_id")
        .agg(
            latest_tick["price"].alias("price"),
            latest_tick["api_timestamp"].alias("api_timestamp"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.sum("tick_count").alias("tick_count"),
        )
    )
    table.replace(merged, batch)


def start_latest_prices(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Maintain a table of each coin's latest price. A late tick never overwrites a newer one."""
    upsert = partial(upsert_latest_prices, job.table(spark))
    return job.for_each_batch(job.read(spark, schemas.SILVER), upsert)


def latest_price_upsert_stream(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay Silver in ingestion order into a table of each coin's latest price."""
    ticks = load_ticks(spark, data_dir).drop("volume_24h")
    job = replay(
        ticks,
        bucket_by_time(ticks, "ingestion_timestamp", batches),
        start_latest_prices,
    )
    return read_table(spark, job.target)
