"""Price trend indicators: moving averages, momentum, top movers and maximum drawdown."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tickloom.functions.times import DAY, HOUR, MINUTE, period_index, period_start
from tickloom.operators.ordered import (
    seconds_range,
    top_n_per_key,
    with_running_aggregates,
    with_bounded_window,
)
from tickloom.operators.recurrences import with_exponential_averages
from tickloom.plans.inputs import filter_priced_bars, filter_valid_bars
from tickloom.plans.market.bars import with_previous_bar
from tickloom.sources.tables import load_bars, load_coins
from tickloom.sources.workspace import checkpoint_df

# The trend is flat when the EMAs differ by at most this fraction of the slow EMA.
_FLAT_MARGIN = 1e-6


def compute_bands(
    bars: DataFrame, window_minutes: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands at `num_std` standard deviations over a trailing time window."""
    lookback = (window_minutes - 1) * MINUTE

    def build_bands(window: WindowSpec) -> dict[str, Column]:
        frame = seconds_range(window, -lookback, 0)
        return {
            "bar_count": count("*").over(frame),
            "moving_avg": avg("avg_price").over(frame),
            "width": num_std * stddev_pop("avg_price").over(frame),
        }

    return with_bounded_window(
        filter_priced_bars(bars),
        ["coin_id"],
        "window_start",
        build_bands,
        back=lookback,
    ).select(
        "coin_id",
        "window_start",
        "bar_count",
        "moving_avg",
        (col("moving_avg") + col("width")).alias("upper_band"),
        (col("moving_avg") - col("width")).alias("lower_band"),
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's 20-minute moving average with bands at two standard deviations."""
    return compute_bands(load_bars(spark, data_dir))


def compute_ema_trends(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs over each coin's full history and compare them for the trend."""
    ema_specs = {
        "ema_fast": ("avg_price", fast_span),
        "ema_slow": ("avg_price", slow_span),
    }
    smoothed = with_exponential_averages(
        filter_priced_bars(bars), ["coin_id"], "window_start", ema_specs
    )
    spread = col("ema_fast") - col("ema_slow")
    margin = _FLAT_MARGIN * col("ema_slow")
    trend = when(spread > margin, "up").when(spread < -margin, "down").otherwise("flat")
    return smoothed.select("coin_id", "window_start", *ema_specs, trend.alias("trend"))


def ema_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fast and slow exponential moving averages and the trend signal for each bar."""
    return compute_ema_trends(load_bars(spark, data_dir))


def measure_momentum(bars: DataFrame, periods: int = 14) -> DataFrame:
    """Compute the relative strength index (RSI) and average true range (ATR) for each valid bar.

    Uses Wilder's smoothing: gains, losses and true ranges are seeded with their mean over a coin's
    first `periods` price changes, and each later value has weight 1/`periods`. Both indicators are
    null during this warm-up. RSI is 50 as long as the price has not changed.
    """
    prev_price = col("previous.avg_price")
    change = col("avg_price") - prev_price
    metrics = {
        "gain": greatest(change, lit(0.0)),
        "move": F.abs(change),
        "true_range": greatest("max_price", prev_price)
        - least("min_price", prev_price),
    }
    changes = with_previous_bar(filter_valid_bars(bars)).select(
        "coin_id",
        "window_start",
        *(
            when(prev_price.isNotNull(), expr).alias(name)
            for name, expr in metrics.items()
        ),
    )
    running_aggs = {f"earlier_{name}": (F.sum, col(name) / periods) for name in metrics}
    running_aggs["move_number"] = (F.sum, lit(1))
    day = period_index("window_start", DAY)
    running_totals = checkpoint_df(
        with_running_aggregates(changes, ["coin_id"], "window_start", running_aggs, day)
    )

    bar_index = coalesce("move_number", lit(0))
    seeds = {name: col(f"earlier_{name}") + col(name) / periods for name in metrics}
    seeded_bars = running_totals.filter(bar_index >= periods).withColumns(
        {
            name: when(bar_index > periods, col(name)).otherwise(seeds[name])
            for name in metrics
        }
    )
    ema_specs = {f"average_{name}": (name, 2 * periods - 1) for name in metrics}
    smoothed = with_exponential_averages(
        seeded_bars, ["coin_id"], "window_start", ema_specs
    )
    rsi = coalesce(100 * try_divide("average_gain", "average_move"), lit(50.0))
    warmup_bars = running_totals.filter(bar_index < periods).select(
        "coin_id", "window_start"
    )
    return smoothed.select(
        "coin_id", "window_start", rsi.alias("relative_strength"), "average_true_range"
    ).unionByName(warmup_bars, allowMissingColumns=True)


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and ATR for each bar, accounting for price gaps between bars."""
    return measure_momentum(load_bars(spark, data_dir))


def rank_movers(bars: DataFrame, coins: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each hour's top gainers and losers among the monitored coins."""
    first = min_by("avg_price", "window_start")
    last = max_by("avg_price", "window_start")
    changes = (
        filter_priced_bars(bars)
        .groupBy("coin_id", period_start("window_start", HOUR).alias("hour_start"))
        .agg(((last - first) / first * 100).alias("change_pct"))
        .filter(col("change_pct") != 0)
        .join(coins.select("coin_id", "symbol"), "coin_id")
        .withColumn("direction", when(col("change_pct") > 0, "gain").otherwise("loss"))
    )
    order = [F.abs("change_pct").desc(), "coin_id"]
    return top_n_per_key(
        changes, ["hour_start", "direction"], order, top_n, "mover_rank"
    ).select("hour_start", "direction", "mover_rank", "coin_id", "symbol", "change_pct")


def top_movers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten gainers and losers among the monitored coins."""
    return rank_movers(load_bars(spark, data_dir), load_coins(spark, data_dir))


def find_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Find each coin's maximum drawdown with its peak, trough and recovery times.

    A drawdown period covers the bars after the price was last at its peak, through the bar that
    regains it. Grouping by period keeps each trough with its recovery, avoiding a second search.
    """
    price = col("avg_price")
    epoch = unix_seconds("window_start")
    negated_epoch = (-epoch).alias("earliness")
    bars_with_peaks = with_running_aggregates(
        filter_priced_bars(bars),
        ["coin_id"],
        "window_start",
        {
            "first_peak": (F.max, struct(price, negated_epoch)),
            "last_peak": (F.max, struct(price, epoch.alias("epoch"))),
        },
        slice_by=period_index("window_start", DAY),
    )
    peak = greatest("first_peak.avg_price", price)
    drawdown_pct = ((peak - price) / peak * 100).alias("depth")
    drawdown_periods = bars_with_peaks.groupBy("coin_id", col("last_peak.epoch")).agg(
        F.max(struct(drawdown_pct, negated_epoch)).alias("trough"),
        timestamp_seconds(-F.max("first_peak.earliness")).alias("peak_start"),
        F.min(when(price == peak, col("window_start"))).alias("recovery_start"),
    )
    max_drawdowns = (
        drawdown_periods.groupBy("coin_id")
        .agg(F.max(struct("trough", "peak_start", "recovery_start")).alias("spell"))
        .select("coin_id", "spell.*")
        .withColumn("trough_start", timestamp_seconds(-col("trough.earliness")))
    )
    time_cols = (
        when(col("trough.depth") > 0, col(name)).alias(name)
        for name in ("peak_start", "trough_start", "recovery_start")
    )
    return max_drawdowns.select(
        "coin_id", col("trough.depth").alias("drawdown_pct"), *time_cols
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum peak-to-trough drawdown and its recovery time."""
    return find_max_drawdowns(load_bars(spark, data_dir))
