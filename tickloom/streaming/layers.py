"""The publisher, Bronze, Silver and Gold jobs that transform snapshots into finalized bars."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import WATERMARK_DELAY
from tickloom.functions.times import DAY, period_index
from tickloom.plans.ingest.messages import decode_records, parse_messages
from tickloom.plans.ingest.snapshots import to_messages
from tickloom.plans.layers.gold import aggregate_bars
from tickloom.plans.layers.layout import BAR_DATE, INGESTION_DATE, with_date_columns
from tickloom.sources import schemas
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import flatten_windows, load_ticks
from tickloom.streaming.event_time import EVENT_TIME, restore_timestamp, with_event_time
from tickloom.streaming.replay import replay


def start_publisher(
    spark: SparkSession, job: StreamJob, with_market_cap: bool = False
) -> StreamingQuery:
    """Publish one message per coin for each landed snapshot.

    Each batch's message count is reported in the query progress as the observed metric `published`.
    """
    messages = to_messages(job.read_text(spark, schemas.SNAPSHOTS), with_market_cap)
    return job.publish(messages.observe("published", count("*").alias("message_count")))


def start_bronze(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Append every topic record to Bronze as text."""
    return _append_by_date(job, decode_records(job.read_topic(spark)), INGESTION_DATE)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw topic records into a new Bronze table with their ingestion timestamps."""
    job = StreamJob.over_table(spark, data_dir, "topic_records")
    start_bronze(spark, job).awaitTermination()
    return job.read_target(spark, schemas.BRONZE)


def start_silver(
    spark: SparkSession, job: StreamJob, with_market_cap: bool = False
) -> StreamingQuery:
    """Append one typed row per Bronze message to Silver. Malformed messages never fail the job.

    `with_market_cap` adds `market_cap`, even to an existing table, where it is null for older rows.
    """
    extra_cols = ["market_cap"] if with_market_cap else []
    if with_market_cap and job.table(spark).exists:
        job.table(spark).add_columns("market_cap double")
    ticks = parse_messages(job.read_text(spark, schemas.BRONZE), *extra_cols)
    return _append_by_date(job, ticks, INGESTION_DATE)


def silver_transform_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze's JSON messages into a new, typed Silver table."""
    job = StreamJob.over_table(spark, data_dir, "bronze_messages")
    start_silver(spark, job).awaitTermination()
    return job.read_target(spark, schemas.SILVER)


def aggregate_finalized_bars(
    ticks: DataFrame,
    delay: int = WATERMARK_DELAY,
    duration: str = "1 minute",
    slide: str | None = None,
) -> DataFrame:
    """Aggregate ticks into bars, emitting each once when any tick is `delay` seconds past its end.

    State is kept only for open windows, and late ticks for closed windows are dropped.
    """
    bars = aggregate_bars(
        with_event_time(ticks, "api_timestamp", delay), duration, slide, EVENT_TIME
    )
    bounds = (
        restore_timestamp(f"window.{bound}").alias(bound) for bound in ("start", "end")
    )
    return bars.withColumn("window", struct(*bounds))


def start_gold(
    spark: SparkSession,
    job: StreamJob,
    delay: int = WATERMARK_DELAY,
    count_ticks: bool = False,
) -> StreamingQuery:
    """Append each finalized one-minute bar to Gold, optionally with its `tick_count`."""
    bars = aggregate_finalized_bars(job.read(spark, schemas.SILVER), delay)
    return _append_by_date(
        job, bars if count_ticks else bars.drop("tick_count"), BAR_DATE
    )


def gold_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver ticks into finalized one-minute bars per coin in a new Gold table."""
    job = StreamJob.over_table(spark, data_dir, "silver_ticks")
    start_gold(spark, job).awaitTermination()
    return flatten_windows(job.read_target(spark, schemas.GOLD))


def gold_restart_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold one ingestion day at a time, restarting the query between days.

    Open windows and the watermark persist across restarts, so ticks that arrive after their window
    has closed are dropped. The final restart finds no new input and writes nothing.
    """
    ticks = load_ticks(spark, data_dir).drop("volume_24h")
    start_query = partial(start_gold, count_ticks=True)
    job = replay(ticks, period_index("ingestion_timestamp", DAY), start_query)
    start_query(spark, job).awaitTermination()
    return flatten_windows(job.read_target(spark, f"{schemas.GOLD}, tick_count bigint"))


def _append_by_date(job: StreamJob, df: DataFrame, date_col: str) -> StreamingQuery:
    """Append `df`, partitioning a new table by `date_col`. Existing partitioning is preserved."""
    partition_cols = job.table(df.sparkSession, [date_col]).partition_by
    return job.append(with_date_columns(df, *partition_cols), partition_cols)
