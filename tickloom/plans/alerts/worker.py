"""Alert worker that evaluates each watched coin's latest bar for all watchlists in one query plan.

This module does not call webhooks. Messages are written to an outbox table for a separate sender
to post, and each watchlist's `webhook_status` simulates the webhook response.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    sha2,
    unix_seconds,
    when,
)

from tickloom.defaults import (
    ALERT_THRESHOLD,
    CHECK_INTERVAL,
    STALE_AFTER,
    WEBHOOK_SUCCESS_STATUS,
)
from tickloom.functions.bars import PRICE_COLUMNS, is_alert
from tickloom.functions.times import plus_seconds, seconds_between, format_utc_timestamp
from tickloom.operators.joins import lookup_join
from tickloom.plans.alerts.log import append_new_alerts
from tickloom.plans.alerts.messages import status_line, with_message
from tickloom.plans.inputs import greatest, bars_with_volatility, explode_watchlists
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.tables import has_table, load_bars, load_coins, load_watchlists
from tickloom.sources.workspace import checkpoint_df, new_run_dir

# Derives the check time from the latest bar of each coin.
Clock = Callable[[DataFrame], datetime | None]


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return each coin's latest bar with its volatility."""
    return bars_with_volatility(_latest_bar_per_id(bars))


def latest_bar_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Gold bar and volatility that the worker evaluates for each coin."""
    return get_latest_bars(load_bars(spark, data_dir))


def next_check_time(bars: DataFrame) -> datetime | None:
    """Return the latest `window_end` plus one check interval, or None if there are no bars."""
    max_window_end = bars.agg(unix_seconds(F.max("window_end"))).first()[0]
    if max_window_end is None:
        return None
    return datetime.fromtimestamp(max_window_end, UTC) + timedelta(
        seconds=CHECK_INTERVAL
    )


def with_status(
    coins_and_bars: DataFrame, check_time: Column, threshold: float | Column
) -> DataFrame:
    """Add `lag_seconds` and `status` (no_data, stale, alert or ok) from each coin's latest bar."""
    status = (
        when(col("window_end").isNull(), "no_data")
        .when(col("lag_seconds") > STALE_AFTER, "stale")
        .when(is_alert("volatility", threshold), "alert")
        .otherwise("ok")
    )
    lag = seconds_between("window_end", check_time)
    return coins_and_bars.withColumn("lag_seconds", lag).withColumn("status", status)


def evaluate_coin_status(
    coins: DataFrame,
    bars: DataFrame,
    check_time: Column,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return each monitored coin's status at `check_time`, with the worker's status line."""
    coins_and_bars = coins.select("coin_id").join(
        get_latest_bars(bars), "coin_id", "left"
    )
    was_checked = col("status").isin("alert", "ok") & col("volatility").isNotNull()
    return with_status(coins_and_bars, check_time, threshold).select(
        "coin_id",
        "status",
        col("lag_seconds").cast("bigint"),
        "volatility",
        when(was_checked, status_line(threshold)).alias("status_line"),
    )


def coin_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monitored coin's latest bar is missing, stale, ok or alerting."""
    bars = load_bars(spark, data_dir)
    check_time = plus_seconds(greatest(bars, "window_end"), CHECK_INTERVAL)
    return evaluate_coin_status(load_coins(spark, data_dir), bars, check_time)


def run_cycle(
    watchlists: DataFrame,
    bars: DataFrame,
    clock: datetime | Clock,
    outbox: Table,
    alert_log: Table,
    coins: DataFrame | None = None,
) -> DataFrame:
    """Run one alert check and return the status of each watchlist and coin pair.

    An alert is `sent` if the watchlist's webhook acknowledges it and `failed` otherwise. Both are
    written to the outbox, but only sent alerts are logged. Alerts are keyed by watchlist, coin and
    check time, so rerunning a cycle is idempotent, while a later cycle alerts again for a bar that
    is still the latest. `coins`, if given, identifies which prices to format with more decimals.
    """
    latest_bars = checkpoint_df(_latest_bar_per_id(bars))
    check_time = clock(latest_bars) if callable(clock) else clock
    check_ts = lit(check_time).cast("timestamp")
    enriched_bars = bars_with_volatility(latest_bars)
    if coins is None:
        enriched_bars = enriched_bars.withColumn("low_price", lit(False))
    else:
        enriched_bars = enriched_bars.join(
            coins.select("coin_id", "low_price"), "coin_id", "left"
        )

    # A coin's message is the same for every watchlist, so render it once before the join.
    coin_messages = with_message(enriched_bars).drop("content")
    watched_coins = lookup_join(
        explode_watchlists(watchlists), coin_messages, ["coin_id"], "left"
    )
    delivery_status = when(
        col("webhook_status") == WEBHOOK_SUCCESS_STATUS, "sent"
    ).otherwise("failed")
    final_status = when(col("status") == "alert", delivery_status).otherwise(
        col("status")
    )
    checks = with_status(
        watched_coins, check_ts, coalesce("threshold", lit(ALERT_THRESHOLD))
    )
    checks = checkpoint_df(checks.withColumn("status", final_status))
    checks = checks.withColumn("logged_at", when(col("status") == "sent", check_ts))

    alert_id = sha2(
        concat_ws("#", "watchlist_id", "coin_id", format_utc_timestamp(check_ts)), 256
    )
    alerts = checks.filter(col("status").isin("sent", "failed")).withColumn(
        "alert_id", alert_id
    )
    outbox_messages = alerts.select(
        "alert_id",
        "watchlist_id",
        "coin_id",
        "status",
        "payload",
        check_ts.alias("checked_at"),
    )
    batch_id = BatchId("worker", int(check_time.timestamp())) if check_time else None
    append_new_alerts(outbox_messages, outbox, batch_id)
    log_records = alerts.filter(col("status") == "sent").select(
        "alert_id", "coin_id", *PRICE_COLUMNS, "volatility", "logged_at"
    )
    append_new_alerts(log_records, alert_log, batch_id)
    return checks.select(
        "watchlist_id", "coin_id", "status", "window_start", "volatility", "logged_at"
    )


def alert_worker_cycle(
    spark: SparkSession,
    data_dir: str,
    check_time: datetime | None = None,
    results: str | None = None,
) -> DataFrame:
    """Run one worker cycle: latest bar lookup, staleness and threshold checks, delivery, logging.

    The `outbox` and `alert_log` tables are stored in `results`, by default a new shared directory.
    """
    output_dir = new_run_dir(spark, "alert-cycle") if results is None else results
    return run_cycle(
        load_watchlists(spark, data_dir),
        load_bars(spark, data_dir),
        check_time or next_check_time,
        outbox=Table(spark, f"{output_dir}/outbox"),
        alert_log=Table(spark, f"{output_dir}/alert_log"),
        coins=(
            load_coins(spark, data_dir) if has_table(spark, data_dir, "coins") else None
        ),
    )


def _latest_bar_per_id(bars: DataFrame) -> DataFrame:
    """Return the latest bar per coin_id, keeping null IDs as they also reflect Gold's progress."""
    columns = ("window_start", "window_end", *PRICE_COLUMNS)
    return bars.groupBy("coin_id").agg(
        *(max_by(c, "window_start").alias(c) for c in columns)
    )
