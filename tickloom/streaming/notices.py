"""Data freshness notices for monitored coins that have no data, go stale or resume.

The clock is the event-time high-water mark: the latest bar end across all coins. An idle coin is
therefore reported as other coins advance it. Each coin's last bar end and the clock are stored in
the `_standings` state table alongside the notices.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.defaults import STALE_AFTER
from tickloom.functions.times import DAY
from tickloom.operators.ordered import with_previous
from tickloom.plans.inputs import filter_monitored_coins
from tickloom.sources import schemas
from tickloom.sources.publish import BatchId
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import load_bars, read_table, table_path
from tickloom.sources.workspace import checkpoint_df
from tickloom.streaming.replay import bucket_by_time, replay

NOTICES_SCHEMA = (
    "coin_id string, notice_at timestamp, notice string, last_bar_end timestamp"
)


def start_notices(
    spark: SparkSession, job: StreamJob, coins: str, stale_after: int = STALE_AFTER
) -> StreamingQuery:
    """Start a query that appends notices for the coins in the table at path `coins`.

    Micro-batches must arrive in event-time order. A coin is `stale` once the clock is more than
    `stale_after` seconds past its last bar, and `returned` when its next bar arrives. A coin with
    no bar when it is first monitored is reported as `no_data`.
    """
    state_table = job.side_table(spark, "standings")

    def process_batch(bars: DataFrame, batch_id: BatchId) -> None:
        bar_ends = bars.select("coin_id", unix_seconds("window_end").alias("end"))
        batch_min_end, clock = bar_ends.agg(F.min("end"), F.max("end")).first()
        if batch_min_end is None:
            return
        monitored = read_table(spark, coins, schemas.COINS).select("coin_id").distinct()
        if state_table.exists:
            prev_state = monitored.join(state_table.read(), "coin_id", "left")
        else:
            prev_state = monitored.selectExpr(
                "*", "bigint(NULL) AS end", "bigint(NULL) AS clock"
            )
        bar_ends = filter_monitored_coins(bar_ends, monitored)
        coin_bounds = bar_ends.groupBy("coin_id").agg(
            F.min("end").alias("first"), F.max("end").alias("last")
        )
        state_with_bounds = checkpoint_df(
            prev_state.join(coin_bounds, "coin_id", "left")
        )
        notices = _batch_boundary_notices(
            state_with_bounds, batch_min_end, clock, stale_after
        ).union(_gap_notices(bar_ends, stale_after))
        job.table(spark).append(notices, batch_id)
        updates = {
            "end": greatest("end", "last"),
            "clock": greatest("clock", lit(clock)),
        }
        state_table.replace(
            state_with_bounds.withColumns(updates).select("coin_id", *updates), batch_id
        )

    job.create_target(spark, StructType.fromDDL(NOTICES_SCHEMA))
    return job.for_each_batch(job.read_bars(spark), process_batch, state_table)


def stale_coin_stream(
    spark: SparkSession, data_dir: str, stale_after: int = STALE_AFTER, batches: int = 3
) -> DataFrame:
    """Replay the Gold stream and report when a monitored coin has no data, is stale or resumes."""
    bars = load_bars(spark, data_dir)
    start_query = partial(
        start_notices, coins=table_path(data_dir, "coins"), stale_after=stale_after
    )
    job = replay(bars, bucket_by_time(bars, "window_start", batches), start_query)
    return job.read_target(spark, NOTICES_SCHEMA)


def _batch_boundary_notices(
    coins: DataFrame, batch_min_end: int, clock: int, threshold: int
) -> DataFrame:
    """Return notices for the periods up to a coin's `first` bar of the batch and after its `last`.

    The `end` and `clock` columns hold its state before the batch; both are null for a new coin.
    """
    prev_end = col("end")
    first_end = col("first")
    last_end = col("last")
    is_new = col("clock").isNull()
    has_no_data = is_new & ~first_end.eqNullSafe(batch_min_end)
    is_stale = coalesce(first_end, lit(clock)) - prev_end > threshold
    already_notified = col("clock") - prev_end > threshold
    was_missing = has_no_data | (~is_new & prev_end.isNull()) | is_stale
    return _explode_notices(
        coins,
        _notice_when(has_no_data, lit(batch_min_end), "no_data", prev_end),
        _notice_when(
            is_stale & ~already_notified, prev_end + threshold, "stale", prev_end
        ),
        _notice_when(
            was_missing & first_end.isNotNull(), first_end, "returned", prev_end
        ),
        _notice_when(
            clock - last_end > threshold, last_end + threshold, "stale", last_end
        ),
    )


def _gap_notices(bar_ends: DataFrame, threshold: int) -> DataFrame:
    """Return notices for gaps between a coin's consecutive bars within one batch."""
    end = col("end")
    prev_end = col("previous.end")
    return _explode_notices(
        with_previous(bar_ends, ["coin_id"], "end", [], floor(end / DAY)),
        _notice_when(
            end - prev_end > threshold, prev_end + threshold, "stale", prev_end
        ),
        _notice_when(end - prev_end > threshold, end, "returned", prev_end),
    )


def _notice_when(
    condition: Column, epoch_seconds: Column, notice: str, last_end: Column
) -> Column:
    fields = struct(
        timestamp_seconds(epoch_seconds).alias("notice_at"),
        lit(notice).alias("notice"),
        timestamp_seconds(last_end).alias("last_bar_end"),
    )
    return when(condition, fields)


def _explode_notices(df: DataFrame, *notice_cols: Column) -> DataFrame:
    return df.select("coin_id", inline(array_compact(array(*notice_cols))))
