"""Backtests of the alert rule over the full Gold history, for evaluation and threshold tuning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from tickloom.defaults import (
    ALERT_THRESHOLD,
    CHECK_INTERVAL,
    STALE_AFTER,
    WATERMARK_DELAY,
)
from tickloom.functions.bars import all_prices, is_alert, volatility
from tickloom.functions.numbers import is_finite
from tickloom.functions.quantiles import quantile_columns, quantile_sketch
from tickloom.functions.times import MINUTE, period_index, plus_seconds
from tickloom.operators.exceedances import count_exceedances
from tickloom.operators.ordered import (
    seconds_range,
    with_bounded_window,
    with_next_within,
)
from tickloom.operators.runs import merge_runs
from tickloom.plans.inputs import (
    greatest,
    filter_monitored_coins,
    bars_with_volatility,
    filter_valid_bars,
    watchlist_coin_ids,
)
from tickloom.sources.tables import load_bars, load_coins, load_watchlists

SWEEP_THRESHOLDS = (0.02, 0.05, 0.1, 0.25, 0.5, 1.0)
HORIZON_MINUTES = (1, 5, 15)


def compare_volatilities(
    bars: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute each bar's volatility relative to its average and minimum price, with alert flags."""
    volatilities = bars.select(
        "coin_id",
        "window_start",
        volatility().alias("volatility"),
        volatility("min_price").alias("volatility_by_min"),
    )
    return volatilities.withColumns(
        {
            "is_alert": is_alert("volatility", threshold),
            "is_alert_by_min": is_alert("volatility_by_min", threshold),
        }
    )


def bar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Gold bar's volatility relative to its average and minimum price."""
    return compare_volatilities(load_bars(spark, data_dir))


def replay_checks(
    bars: DataFrame, coins: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Simulate the alerts of a worker that checks at each minute boundary, including repeats.

    A bar becomes visible once the watermark has passed it. It then alerts at each check until the
    next bar becomes visible or it goes stale. Check times can therefore be derived from the bars,
    which avoids a cross join of coins and minutes.
    """
    monitored_bars = bars_with_volatility(filter_monitored_coins(bars, coins))
    alert_bars = with_next_within(
        monitored_bars, ["coin_id"], "window_end", [], STALE_AFTER
    ).filter(is_alert("volatility", threshold))
    initial_delay = math.ceil(WATERMARK_DELAY / CHECK_INTERVAL) * CHECK_INTERVAL
    delays = lit(list(range(initial_delay, STALE_AFTER + 1, CHECK_INTERVAL)))
    checks = alert_bars.select(
        "*", posexplode(delays).alias("repeats", "wait")
    ).withColumn("checked_at", plus_seconds("window_end", col("wait")))
    checked_at = col("checked_at")
    replaced_at = plus_seconds("next.window_end", WATERMARK_DELAY)
    is_latest = replaced_at.isNull() | (checked_at < replaced_at)
    is_in_replay_range = checked_at <= plus_seconds(
        greatest(bars, "window_end"), CHECK_INTERVAL
    )
    return checks.filter(is_latest & is_in_replay_range).select(
        "coin_id",
        "checked_at",
        "window_start",
        "volatility",
        (col("repeats") + 1).alias("repeat_number"),
    )


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that a worker polling every minute would raise over the Gold history."""
    return replay_checks(load_bars(spark, data_dir), load_coins(spark, data_dir))


def sweep_thresholds(
    bars: DataFrame, coins: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count alerting bars per monitored coin and threshold in a single pass."""
    alert_counts = array(
        [count_if(is_alert("volatility", value)) for value in thresholds]
    )
    coin_counts = (
        bars_with_volatility(bars)
        .groupBy("coin_id")
        .agg(count("volatility").alias("bar_count"), alert_counts.alias("alerts"))
    )
    threshold_counts = (
        coins.select("coin_id")
        .join(coin_counts, "coin_id", "left")
        .select(
            "*",
            posexplode(lit(list(map(float, thresholds)))).alias("place", "threshold"),
        )
        .select(
            "coin_id",
            "threshold",
            "bar_count",
            get("alerts", "place").alias("alert_count"),
        )
        .fillna(0, ["bar_count", "alert_count"])
    )
    return threshold_counts.withColumn(
        "alert_share", try_divide("alert_count", "bar_count")
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert thresholds on every monitored coin."""
    return sweep_thresholds(load_bars(spark, data_dir), load_coins(spark, data_dir))


def find_episodes(bars: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Merge each coin's consecutive alerting minutes into episodes; peak ties use the earliest."""
    tiebreaker = (-unix_seconds("window_start")).alias("earliness")
    alert_bars = (
        bars_with_volatility(bars)
        .filter(is_alert("volatility", threshold))
        .select(
            "coin_id",
            col("window_start").alias("run_start"),
            col("window_end").alias("run_end"),
            lit(1).alias("bar_count"),
            struct(F.abs("volatility").alias("size"), tiebreaker).alias("peak"),
        )
    )
    episodes = merge_runs(
        alert_bars,
        ["coin_id"],
        continues=lambda prev_col: prev_col("run_end") == col("run_start"),
        folds={"bar_count": F.sum, "peak": F.max},
    )
    return episodes.select(
        "coin_id",
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        "bar_count",
        col("peak.size").alias("peak_volatility"),
        timestamp_seconds(-col("peak.earliness")).alias("peak_start"),
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's episodes of consecutive alerting minutes, with their length and peak."""
    return find_episodes(load_bars(spark, data_dir))


def measure_follow_through(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZON_MINUTES,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Aggregate absolute forward returns by coin, horizon in minutes and alert flag."""

    def build_forward_prices(window: WindowSpec) -> dict[str, Column]:
        frames = (
            seconds_range(window, horizon * MINUTE, horizon * MINUTE)
            for horizon in horizons
        )
        return {"later": array([F.max("avg_price").over(frame) for frame in frames])}

    flagged_bars = filter_valid_bars(bars).select(
        "coin_id",
        "window_start",
        "avg_price",
        is_alert(volatility(), threshold).alias("is_alert"),
    )
    forward_prices = with_bounded_window(
        flagged_bars,
        ["coin_id"],
        "window_start",
        build_forward_prices,
        ahead=max(horizons) * MINUTE,
    )
    price_by_horizon = map_from_arrays(lit(list(horizons)), "later")
    abs_return_pct = (
        F.abs(col("later_price") - col("avg_price")) / col("avg_price") * 100
    )
    return (
        forward_prices.select(
            "*", explode(price_by_horizon).alias("horizon_minutes", "later_price")
        )
        .filter(col("later_price").isNotNull())
        .groupBy("coin_id", "horizon_minutes", "is_alert")
        .agg(
            count("*").alias("pair_count"),
            avg(abs_return_pct).alias("mean_move_pct"),
            F.max(abs_return_pct).alias("max_move_pct"),
        )
    )


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price moves after alerting and non-alerting bars to assess predictive value."""
    return measure_follow_through(load_bars(spark, data_dir))


def measure_webhook_load(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the total and peak per-minute alert counts for each watchlist's webhook."""
    rules = watchlists.select(
        col("watchlist_id").alias("group"),
        coalesce("threshold", lit(ALERT_THRESHOLD)).alias("limit"),
        watchlist_coin_ids().alias("keys"),
    )
    abs_volatilities = (
        bars_with_volatility(bars)
        .filter(is_alert("volatility", rules.select(F.min("limit")).scalar()))
        .select("coin_id", period_index("window_start", MINUTE), F.abs("volatility"))
    )
    load_stats = rules.join(
        count_exceedances(abs_volatilities, rules), "group", "left"
    ).select(
        col("group").alias("watchlist_id"),
        col("total").alias("alert_count"),
        col("key_count").alias("alerting_coins"),
        col("peak").alias("peak_alerts"),
        timestamp_seconds(col("peak_step") * MINUTE).alias("peak_minute"),
    )
    return load_stats.fillna(0)


def watchlist_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's total and peak per-minute alert counts over the Gold history."""
    return measure_webhook_load(
        load_watchlists(spark, data_dir), load_bars(spark, data_dir)
    )


def summarize_volatility(bars: DataFrame) -> DataFrame:
    """Compute approximate quantiles of absolute volatility per coin and overall (null coin_id)."""
    magnitudes = bars_with_volatility(bars).select(
        "coin_id", F.abs("volatility").alias("size")
    )
    summaries = (
        magnitudes.filter(col("size").isNotNull())
        .rollup("coin_id")
        .agg(count("*").alias("bar_count"), quantile_sketch("size").alias("quantiles"))
    )
    return summaries.select(
        "coin_id", "bar_count", *quantile_columns("quantiles", "volatility")
    )


def volatility_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-coin and overall volatility quantiles for choosing alert thresholds."""
    return summarize_volatility(load_bars(spark, data_dir))


def calibrate_thresholds(
    bars: DataFrame, alert_share: float, floor: float = 0.0
) -> DataFrame:
    """Find the lowest threshold per coin at which at most `alert_share` of its bars would alert.

    The threshold is never below `floor`. Volatilities have two decimal places, so grouping by
    value yields few rows per coin and still gives an exact result.
    """
    candidate = F.greatest(F.abs("volatility"), lit(floor)).alias("threshold")
    counts = (
        bars_with_volatility(bars)
        .filter(all_prices(is_finite))
        .groupBy("coin_id", candidate)
        .count()
    )
    if alert_share >= 1:
        # A threshold below every bar's volatility is only valid when all bars may alert.
        counts = counts.union(counts.select("coin_id", lit(floor), lit(0)))
    window = Window.partitionBy("coin_id")
    running_count = F.sum("count").over(window.orderBy(desc("threshold")))
    return (
        counts.withColumns(
            {
                "alert_count": running_count - col("count"),
                "bar_count": F.sum("count").over(window),
            }
        )
        .filter(col("alert_count") <= alert_share * col("bar_count"))
        .groupBy("coin_id", "bar_count")
        .agg(
            F.min("threshold").alias("threshold"),
            F.max("alert_count").alias("alert_count"),
        )
    )


def alert_threshold_calibration(
    spark: SparkSession, data_dir: str, alert_share: float = 0.05, floor: float = 0.0
) -> DataFrame:
    """Return per-coin thresholds that cap the alert rate at `alert_share` (5% by default)."""
    return calibrate_thresholds(load_bars(spark, data_dir), alert_share, floor)
