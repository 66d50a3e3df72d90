"""Silver and Gold streams that track the outcome of every record.

A record is kept, quarantined as invalid, dropped as a duplicate, or stored separately as late. Next
to a job's target are the side tables `_quarantine`, `_late` and `_counts`, which holds the running
totals of all four outcomes.

Deduplication uses an aggregation, so duplicates are combined map-side before the shuffle. Existing
keys are looked up in the target's recent rows instead of also being kept in streaming state.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import WATERMARK_DELAY
from tickloom.functions.times import HOUR, MINUTE, period_start, plus_seconds, utc_date
from tickloom.plans.ingest.messages import validate_messages, select_silver_columns
from tickloom.plans.layers.gold import with_change_and_volatility
from tickloom.plans.layers.layout import (
    BAR_DATE,
    CALENDAR_COLUMNS,
    EVENT_DATE,
    with_date_columns,
)
from tickloom.plans.layers.silver import TICK_KEY, deduplicate_ticks
from tickloom.sources import schemas
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import flatten_windows, nest_windows
from tickloom.sources.workspace import checkpoint_df
from tickloom.streaming.layers import aggregate_finalized_bars

DEDUPLICATED_TICKS_SCHEMA = """
    coin_id string, api_timestamp timestamp, price double, volume_24h double,
    ingestion_timestamp timestamp
"""
RECORD_OUTCOMES = ("kept", "quarantined", "resent", "late")


def start_dedup(
    spark: SparkSession, job: StreamJob, horizon: int = HOUR
) -> StreamingQuery:
    """Deduplicate ticks by coin and event time, keeping the first to arrive.

    A key is tracked until it is `horizon` seconds older than the latest tick. Ticks already that
    old on arrival cannot be distinguished from duplicates and are written to the late table.
    """
    deduplicator = _TickDeduplicator(
        spark, job, TICK_KEY, lambda ts: plus_seconds(ts, -horizon)
    )
    return job.for_each_batch(job.read(spark, schemas.SILVER), deduplicator.admit)


def silver_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate ticks from the Silver stream as they arrive."""
    job = StreamJob.over_table(spark, data_dir, "silver_ticks")
    start_dedup(spark, job).awaitTermination()
    return job.read_target(spark, DEDUPLICATED_TICKS_SCHEMA)


def start_clean_silver(
    spark: SparkSession, job: StreamJob, delay: int = WATERMARK_DELAY
) -> StreamingQuery:
    """Append valid, deduplicated, on-time ticks from Bronze to Silver, with calendar columns.

    Records with the same coin, event time and price are duplicates. A tick is late if Gold, using
    the same `delay`, may already have closed its window.
    """

    def first_open_minute(max_event_time: Column) -> Column:
        return period_start(plus_seconds(max_event_time, -delay), MINUTE)

    def process_batch(bronze: DataFrame, batch_id: BatchId) -> None:
        is_invalid = col("reason").isNotNull()
        raw_cols = {
            name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")
        }
        validated = checkpoint_df(validate_messages(bronze).withColumns(raw_cols))
        invalid = validated.filter(is_invalid).select(
            *raw_cols, "ingestion_timestamp", "reason"
        )
        job.side_table(spark, "quarantine").append(invalid, batch_id)
        deduplicator.admit(validated.filter(~is_invalid), batch_id, invalid.count())

    deduplicator = _TickDeduplicator(
        spark, job, [*TICK_KEY, "price"], first_open_minute
    )
    return job.for_each_batch(job.read_text(spark, schemas.BRONZE), process_batch)


def start_measured_gold(
    spark: SparkSession, job: StreamJob, delay: int = WATERMARK_DELAY
) -> StreamingQuery:
    """Append each finalized bar with its tick count, volatility and price change.

    Each coin's latest bar is stored in the `_last` side table, so Gold's history is never reread.
    """
    last_bar_table = job.side_table(spark, "last")

    def with_metrics(bars: DataFrame) -> DataFrame:
        new_bars = with_change_and_volatility(bars).filter(
            col("tick_count").isNotNull()
        )
        return with_date_columns(nest_windows(new_bars), BAR_DATE)

    def process_batch(gold: DataFrame, batch_id: BatchId) -> None:
        bars = flatten_windows(gold)
        if last_bar_table.exists:
            bars = bars.unionByName(last_bar_table.read(), allowMissingColumns=True)
        bars = checkpoint_df(bars)
        job.table(spark, [BAR_DATE]).append(with_metrics(bars), batch_id)
        state_cols = ("window_start", "avg_price")
        latest_values = (
            max_by(name, "window_start").alias(name) for name in state_cols
        )
        last_bar_table.replace(bars.groupBy("coin_id").agg(*latest_values), batch_id)

    bars = aggregate_finalized_bars(job.read(spark, schemas.SILVER), delay)
    empty_bars = flatten_windows(spark.createDataFrame([], bars.schema))
    job.create_target(spark, with_metrics(empty_bars).schema, [BAR_DATE])
    return job.for_each_batch(bars, process_batch, last_bar_table)


def _to_silver_layout(ticks: DataFrame) -> DataFrame:
    return with_date_columns(
        select_silver_columns(ticks), *CALENDAR_COLUMNS, EVENT_DATE
    )


class _TickDeduplicator:
    """Appends each tick to the target once, unless it predates `late_cutoff(max_event_time)`."""

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        key: list[str],
        late_cutoff: Callable[[Column], Column],
    ):
        self._job = job
        self._key = key
        self._oldest_timely = late_cutoff
        self._counts = job.side_table(spark, "counts")
        schema = _to_silver_layout(spark.createDataFrame([], schemas.SILVER)).schema
        job.create_target(spark, schema, [EVENT_DATE])

    def admit(
        self, ticks: DataFrame, batch_id: BatchId, quarantined_count: int = 0
    ) -> None:
        """Classify a batch, then write its late ticks, the updated counts and its new ticks.

        Classification depends on the target, which is written last so a retry gets the same result.
        """
        spark, counts = ticks.sparkSession, self._counts
        previous = (
            counts.read().first().asDict()
            if counts.exists
            else dict.fromkeys(RECORD_OUTCOMES, 0)
        )
        is_retry = previous.get("batch") == list(map(str, batch_id))
        max_micros = lit(
            previous.get("earlier_micros" if is_retry else "newest_micros")
        ).cast("long")
        target = self._job.table(spark, [EVENT_DATE])
        classified = checkpoint_df(
            self._with_fates(ticks, target, timestamp_micros(max_micros))
        )

        is_kept = col("fate") == "kept"
        is_late = col("fate") == "late"
        batch_counts = {
            "kept": count_if(is_kept),
            "quarantined": lit(quarantined_count).cast("long"),
            "resent": coalesce(F.sum("copy_count"), lit(0))
            - count_if(is_kept | is_late),
            "late": count_if(is_late),
        }
        totals = classified.agg(
            *(
                (batch_counts[outcome] + previous[outcome]).alias(outcome)
                for outcome in RECORD_OUTCOMES
            ),
            greatest(max_micros, F.max(unix_micros("api_timestamp"))).alias(
                "newest_micros"
            ),
            max_micros.alias("earlier_micros"),
            lit(list(map(str, batch_id))).alias("batch"),
        )
        self._job.side_table(spark, "late").append(
            select_silver_columns(classified.filter(is_late)), batch_id
        )
        counts.replace(totals, batch_id)
        target.append(_to_silver_layout(classified.filter(is_kept)), batch_id)

    def _with_fates(
        self, ticks: DataFrame, target: Table, max_event_time: Column
    ) -> DataFrame:
        cutoff = self._oldest_timely(max_event_time)
        deduplicated = deduplicate_ticks(ticks, self._key).drop("has_conflict")
        outcome = when(col("api_timestamp") < cutoff, "late")
        if target.exists:
            is_recent = (col(EVENT_DATE) >= utc_date(cutoff)) & (
                col("api_timestamp") >= cutoff
            )
            existing_ticks = target.read(_to_silver_layout(ticks).schema).filter(
                is_recent
            )
            existing_keys = existing_ticks.select(
                *self._key, lit(True).alias("is_seen")
            )
            deduplicated = deduplicated.join(existing_keys, self._key, "left")
            outcome = outcome.when(col("is_seen"), "resent")
        return deduplicated.withColumn("fate", outcome.otherwise("kept"))
