"""Bars for charts: price changes, candlesticks, downsampling and gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    date_add,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import STALE_AFTER
from tickloom.functions.numbers import finite_or_null, is_finite, nan_to_null
from tickloom.functions.times import (
    DAY,
    MINUTE,
    local_date,
    local_midnight,
    period_index,
    period_start,
    plus_seconds,
)
from tickloom.operators.ordered import with_next_within, with_previous
from tickloom.plans.inputs import (
    filter_bars_with_coin,
    greatest,
    filter_priced_bars,
    filter_priced_ticks,
    filter_valid_bars,
)
from tickloom.sources.tables import load_bars, load_ticks

RESOLUTION_MINUTES = (5, 15, 60, 1440)
VIEWER_ZONES = ("Europe/Berlin", "America/New_York", "Asia/Kolkata")


def with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add a `previous` struct with the start time and average price of the coin's previous bar.

    The lookback is unbounded. Bars without a coin ID are dropped.
    """
    day = period_index("window_start", DAY)
    return with_previous(
        filter_bars_with_coin(bars), ["coin_id"], "window_start", ["avg_price"], day
    )


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add previous_avg_price, gap_minutes, price_change and change_pct.

    All four are null for a coin's first bar.
    """
    prev_price = finite_or_null("previous.avg_price")
    change = finite_or_null("avg_price") - prev_price
    gap = period_index("window_start", MINUTE) - period_index(
        "previous.window_start", MINUTE
    )
    change_cols = {
        "previous_avg_price": col("previous.avg_price"),
        "gap_minutes": gap,
        "price_change": change,
        "change_pct": try_divide(change, prev_price) * 100,
    }
    return with_previous_bar(bars).withColumns(change_cols).drop("previous")


def gold_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Gold bar with the price change since the coin's previous bar."""
    return with_price_change(load_bars(spark, data_dir)).select(
        "coin_id",
        "window_start",
        finite_or_null("avg_price").alias("avg_price"),
        "gap_minutes",
        "price_change",
        "change_pct",
    )


def candle_prices() -> list[Column]:
    """Return OHLC expressions for bars with a `previous` column, treating NaN as null.

    Gold stores no first or last price, so a candle opens at the previous bar's average and closes
    at the current one. The high and low are extended to include both.
    """
    close_price = nan_to_null("avg_price")
    open_price = when(col("previous").isNull(), close_price).otherwise(
        nan_to_null("previous.avg_price")
    )
    return [
        open_price.alias("open_price"),
        F.greatest(nan_to_null("max_price"), open_price, close_price).alias(
            "high_price"
        ),
        least(nan_to_null("min_price"), open_price, close_price).alias("low_price"),
        close_price.alias("close_price"),
    ]


def to_candles(bars: DataFrame) -> DataFrame:
    """Convert each bar with a coin ID to an OHLC candle."""
    return with_previous_bar(bars).select("coin_id", "window_start", *candle_prices())


def candles_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candlesticks from the full Gold history of every coin."""
    return to_candles(load_bars(spark, data_dir))


def candles_from_ticks(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one-minute OHLC candles with the latest finite volume."""
    price_by_time = struct("api_timestamp", "price")
    volume_by_time = when(
        is_finite("volume_24h"), struct("api_timestamp", "volume_24h")
    )
    minute = period_start("api_timestamp", MINUTE).alias("window_start")
    return (
        filter_priced_ticks(ticks, is_finite)
        .groupBy("coin_id", minute)
        .agg(
            F.min(price_by_time)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(price_by_time)["price"].alias("close_price"),
            count("*").alias("tick_count"),
            F.max(volume_by_time)["volume_24h"].alias("volume_24h"),
        )
    )


def tick_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars that open and close at the first and last observed prices."""
    return candles_from_ticks(load_ticks(spark, data_dir))


def roll_up_bars(
    bars: DataFrame, resolutions: Sequence[int] = RESOLUTION_MINUTES
) -> DataFrame:
    """Downsample bars to each resolution (in minutes), weighting every input bar equally."""
    start = period_start("minute", col("resolution_minutes") * MINUTE).alias(
        "window_start"
    )
    return (
        filter_valid_bars(bars, is_finite)
        .withColumnRenamed("window_start", "minute")
        .withColumn("resolution_minutes", explode(lit(list(resolutions))))
        .groupBy("resolution_minutes", "coin_id", start)
        .agg(
            *_bar_aggregates(),
            min_by("avg_price", "minute").alias("first_price"),
            max_by("avg_price", "minute").alias("last_price"),
        )
    )


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up one-minute bars into 5-minute, 15-minute, hourly and daily bars."""
    return roll_up_bars(load_bars(spark, data_dir))


def roll_up_local_days(
    bars: DataFrame, zones: Sequence[str] = VIEWER_ZONES
) -> DataFrame:
    """Aggregate bars by time zone, coin and local date. DST can make a day 23 or 25 hours long."""
    zone = col("time_zone")
    dates = array([local_date("window_start", name) for name in zones])
    localized_bars = filter_valid_bars(bars, is_finite).select(
        "*",
        inline(arrays_zip(lit(list(zones)), dates)).alias("time_zone", "local_date"),
    )
    return localized_bars.groupBy("time_zone", "coin_id", "local_date").agg(
        local_midnight("local_date", zone).alias("day_start"),
        local_midnight(date_add("local_date", 1), zone).alias("day_end"),
        *_bar_aggregates(),
    )


def local_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold into daily bars for each viewer time zone, accounting for DST."""
    return roll_up_local_days(load_bars(spark, data_dir))


def forward_fill_gaps(
    bars: DataFrame, max_age_minutes: int = STALE_AFTER // MINUTE
) -> DataFrame:
    """Forward-fill each price until the coin's next price, the age limit or the end of the data."""
    bars_with_next = with_next_within(
        filter_priced_bars(bars, is_finite),
        ["coin_id"],
        "window_start",
        [],
        max_age_minutes * MINUTE,
    )
    minute = period_index("window_start", MINUTE)
    fill_minutes = least(
        lit(max_age_minutes),
        period_index("next.window_start", MINUTE) - minute - 1,
        period_index(greatest(bars, "window_start"), MINUTE) - minute,
    )
    return (
        bars_with_next.withColumn("oldest_age", fill_minutes.cast("int"))
        .withColumn("age_minutes", explode(sequence(lit(0), "oldest_age")))
        .withColumn(
            "window_start", plus_seconds("window_start", col("age_minutes") * MINUTE)
        )
        .select("coin_id", "window_start", "avg_price", "age_minutes")
    )


def bars_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each coin's minute series with the last known price."""
    return forward_fill_gaps(load_bars(spark, data_dir))


def _bar_aggregates() -> list[Column]:
    return [
        count("*").alias("bar_count"),
        avg("avg_price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
