"""Analysis of late-arriving ticks and the data dropped by the Gold watermark.

Ticks with the same ingestion timestamp form a batch. A batch's watermark is the maximum event time
of all earlier batches minus the delay, and a tick is late if its one-minute window ends at or
before the watermark. This is derived from the stored ticks alone, so no stream replay is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tickloom.defaults import WATERMARK_DELAY
from tickloom.functions.numbers import is_finite
from tickloom.functions.quantiles import quantile_columns, quantile_sketch
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    plus_seconds,
    seconds_between,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import with_running_aggregates
from tickloom.plans.inputs import filter_priced_ticks
from tickloom.sources.tables import load_ticks
from tickloom.sources.workspace import checkpoint_df

SWEEP_DELAYS = (0, 10, 30, 60, 300, 3600)

_BATCH_COLUMN = "ingestion_timestamp"


def with_event_time_progress(df: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add `window_start` (the row's minute) and `seen_until` (max event time of earlier batches)."""
    batches = ticks.groupBy(_BATCH_COLUMN).agg(F.max("api_timestamp").alias("newest"))
    progress = with_running_aggregates(
        batches,
        [],
        _BATCH_COLUMN,
        {"seen_until": (F.max, col("newest"))},
        period_index(_BATCH_COLUMN, HOUR),
    )
    joined = lookup_join(df, progress.drop("newest"), [_BATCH_COLUMN])
    return joined.withColumn("window_start", period_start("api_timestamp", MINUTE))


def is_late(delay: int) -> Column:
    """Return a non-null flag marking late rows in the output of `with_event_time_progress`."""
    is_window_closed = plus_seconds("window_start", MINUTE + delay) <= col("seen_until")
    return coalesce(is_window_closed, lit(False))


def reconstruct_batch_progress(
    ticks: DataFrame, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Return each batch's watermark and its total, null-timestamp and late row counts."""
    minute_counts = checkpoint_df(
        ticks.groupBy(
            _BATCH_COLUMN, period_index("api_timestamp", MINUTE).alias("minute")
        ).agg(count("*").alias("rows"), F.max("api_timestamp").alias("api_timestamp"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        with_event_time_progress(minute_counts, minute_counts)
        .groupBy(_BATCH_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(col("api_timestamp").isNull()).alias("untimed_count"),
            count_rows_where(is_late(delay)).alias("late_count"),
            F.max("api_timestamp").alias("max_api_timestamp"),
            plus_seconds(F.max("seen_until"), -delay).alias("watermark"),
        )
    )


def ingest_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingestion batch's row count, watermark and number of ticks too late for Gold."""
    return reconstruct_batch_progress(load_ticks(spark, data_dir))


def measure_drift(ticks: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    """Return bars that have late ticks, with the mean price excluding and including those ticks."""
    late = col("is_late")
    return (
        with_event_time_progress(filter_priced_ticks(ticks, is_finite), ticks)
        .withColumn("is_late", is_late(delay))
        .groupBy("coin_id", "window_start")
        .agg(
            count_if(late).alias("late_count"),
            count_if(~late).alias("on_time_count"),
            avg(when(~late, col("price"))).alias("streamed_avg_price"),
            avg("price").alias("complete_avg_price"),
        )
        .filter(col("late_count") > 0)
    )


def late_tick_bar_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streamed and complete mean prices of bars with ticks dropped by the watermark."""
    return measure_drift(load_ticks(spark, data_dir))


def sweep_delays(ticks: DataFrame, delays: Sequence[int] = SWEEP_DELAYS) -> DataFrame:
    """Count the ticks and bars each watermark delay would drop, evaluating all in a single pass."""
    bars = (
        with_event_time_progress(ticks.filter(col("api_timestamp").isNotNull()), ticks)
        .groupBy("coin_id", "window_start")
        .agg(
            count("*").alias("ticks"),
            *(count_if(is_late(delay)).alias(f"late_{delay}") for delay in delays),
        )
    )

    def summarize_losses(delay: int) -> Column:
        late_count = col(f"late_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            F.sum("ticks").alias("tick_count"),
            F.sum(late_count).alias("late_ticks"),
            count_if(late_count > 0).alias("affected_bars"),
            count_if(late_count == col("ticks")).alias("lost_bars"),
        )

    totals = bars.agg(array(list(map(summarize_losses, delays))).alias("losses"))
    return totals.select(inline("losses")).fillna(0)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watermark delays by how many ticks and bars each would have dropped."""
    return sweep_delays(load_ticks(spark, data_dir))


def summarize_delays(ticks: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of delay (seconds) per ingestion hour."""
    delay = seconds_between("api_timestamp", _BATCH_COLUMN)
    hourly_stats = (
        ticks.filter(col("api_timestamp").isNotNull())
        .groupBy(period_start(_BATCH_COLUMN, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            quantile_sketch(delay).alias("quantiles"),
            F.max(delay).alias("max_delay"),
        )
    )
    estimates = quantile_columns("quantiles", "delay")
    return hourly_stats.select("hour_start", "tick_count", *estimates, "max_delay")


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly median and tail latency between event time and ingestion time."""
    return summarize_delays(load_ticks(spark, data_dir))
