"""Alerts raised from the Gold stream.

The polling worker checks only a coin's latest bar and may alert on it several times. These jobs
instead evaluate every finalized bar exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tickloom.defaults import ALERT_THRESHOLD, LEAD_COIN
from tickloom.functions.bars import PRICE_COLUMNS, is_alert
from tickloom.functions.times import MINUTE, format_utc_timestamp
from tickloom.plans.inputs import filter_monitored_coins, bars_with_volatility
from tickloom.sources import schemas
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import load_bars, read_table, table_path
from tickloom.streaming.event_time import EVENT_TIME, with_event_time
from tickloom.streaming.replay import bucket_by_time, replay

ALERTS_SCHEMA = """
    alert_id string, coin_id string, window_start timestamp,
    avg_price double, min_price double, max_price double, volatility double
"""
COOLDOWN_ALERTS_SCHEMA = (
    "coin_id string, window_start timestamp, volatility double, suppressed_before int"
)
MARKET_CONTEXT_ALERTS_SCHEMA = """
    coin_id string, window_start timestamp, volatility double,
    lead_volatility double, market_wide boolean
"""


def start_alerts(
    spark: SparkSession,
    job: StreamJob,
    coins: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append each bar that triggers an alert, with an ID hashed from its coin and minute.

    If `coins`, the path to a table of monitored coins, is given, only their bars are evaluated.
    """
    alerts = bars_with_volatility(job.read_bars(spark)).where(
        is_alert("volatility", threshold)
    )
    if coins is not None:
        alerts = filter_monitored_coins(alerts, read_table(spark, coins, schemas.COINS))
    alert_id = sha2(
        concat_ws("#", "coin_id", format_utc_timestamp("window_start")), 256
    ).alias("alert_id")
    return job.append(
        alerts.select(alert_id, "coin_id", "window_start", *PRICE_COLUMNS, "volatility")
    )


def alert_stream(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Evaluate each monitored coin's Gold bars once and append volatility alerts to a table."""
    job = StreamJob.over_table(spark, data_dir, "gold_bars")
    start_alerts(
        spark, job, table_path(data_dir, "coins"), threshold
    ).awaitTermination()
    return job.read_target(spark, ALERTS_SCHEMA)


def start_spaced_alerts(
    spark: SparkSession,
    job: StreamJob,
    cooldown: int = 5 * MINUTE,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append a coin's alert only if `cooldown` seconds have passed since its last emitted alert.

    Batches must arrive in event-time order, as Gold's do. The state is two numbers per coin, and
    each call to the state function receives at most one bar per minute covered by the batch.
    """
    output_schema = StructType.fromDDL(
        "coin_id string, start bigint, volatility double, suppressed_before int"
    )

    def apply_cooldown(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_sent, suppressed = state.get if state.exists else (None, 0)
        bars = pd.concat(pdf_iter).sort_values("start")
        starts = bars["start"].to_numpy()
        next_eligible = np.searchsorted(starts, starts + max(cooldown, 1))
        sent_idx = []
        i = 0 if last_sent is None else np.searchsorted(starts, last_sent + cooldown)
        while i < len(starts):
            sent_idx.append(i)
            i = next_eligible[i]
        *suppressed_before, suppressed_after = (
            np.diff([-1 - suppressed, *sent_idx, len(starts)]) - 1
        )
        state.update(
            (
                int(starts[sent_idx[-1]]) if sent_idx else last_sent,
                int(suppressed_after),
            )
        )
        if sent_idx:
            yield bars.iloc[sent_idx].assign(suppressed_before=suppressed_before)

    alerts = (
        bars_with_volatility(job.read_bars(spark))
        .where(is_alert("volatility", threshold))
        .select("coin_id", unix_seconds("window_start").alias("start"), "volatility")
        .groupBy("coin_id")
        .applyInPandasWithState(
            apply_cooldown,
            output_schema,
            "last_sent bigint, suppressed int",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return job.append(
        alerts.withColumn("window_start", timestamp_seconds("start")).drop("start")
    )


def alert_cooldown_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream Gold's alerts with a five-minute cooldown per coin to prevent alert storms."""
    bars = load_bars(spark, data_dir)
    job = replay(
        bars, bucket_by_time(bars, "window_start", num_batches), start_spaced_alerts
    )
    return job.read_target(spark, COOLDOWN_ALERTS_SCHEMA)


def start_alerts_in_context(
    spark: SparkSession,
    job: StreamJob,
    lead_coin: str = LEAD_COIN,
    threshold: float = ALERT_THRESHOLD,
    hold: int = 10 * MINUTE,
    lanes: int = 32,
) -> StreamingQuery:
    """Append each alert joined with the lead coin's bar for the same minute.

    The stream-stream join buffers each side for `hold` seconds of event time. All alerts in a live
    batch share one minute, so the join key is salted into `lanes` buckets to avoid skew, and the
    lead coin's bar is replicated to every bucket.
    """
    bars = bars_with_volatility(job.read_bars(spark)).select(
        "coin_id", "window_start", "volatility"
    )
    is_lead = col("coin_id") == lead_coin
    all_salts = sequence(lit(0), lit(lanes - 1))
    coin_salt = array(pmod(F.hash("coin_id"), lit(lanes)))
    # Both sides share one watermark, so it advances even when the lead coin has no new bars.
    salted = with_event_time(bars, "window_start", hold).select(
        "*",
        inline(
            transform(
                when(is_lead, all_salts).when(
                    is_alert("volatility", threshold), coin_salt
                ),
                lambda salt: struct(salt.alias("lane"), is_lead.alias("is_lead")),
            )
        ),
    )
    lead_volatility = col("volatility").alias("lead_volatility")
    lead_bars = salted.where("is_lead").select(EVENT_TIME, "lane", lead_volatility)
    joined = salted.where(~col("is_lead")).join(lead_bars, [EVENT_TIME, "lane"])
    market_wide = is_alert("lead_volatility", threshold).alias("market_wide")
    return job.append(joined.select(*bars.columns, "lead_volatility", market_wide))


def alert_market_context_stream(
    spark: SparkSession, data_dir: str, lead_coin: str = LEAD_COIN
) -> DataFrame:
    """Join alerts with the lead coin's bars to distinguish market-wide from coin-specific moves."""
    job = StreamJob.over_table(spark, data_dir, "gold_bars")
    start_alerts_in_context(spark, job, lead_coin).awaitTermination()
    return job.read_target(spark, MARKET_CONTEXT_ALERTS_SCHEMA)
