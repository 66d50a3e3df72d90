"""Cleaned views of ticks, bars and watchlists, used as input by most jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    lead,
    split,
    xxhash64,
)

from tickloom.functions.bars import all_prices, volatility
from tickloom.functions.numbers import is_positive, log_ratio
from tickloom.functions.times import MINUTE, period_index, period_start
from tickloom.operators.crowds import (
    MAX_GROUP_ROWS,
    repartition_by_row_count,
    split_by_group_size,
)
from tickloom.operators.ordered import with_previous_within

PricePredicate = Callable[[str], Column]

# Divides an hour evenly and does not exceed STALE_AFTER, so no price goes stale within a bucket.
TIME_BUCKET_SECONDS = 300

# The hash comes first so that sorting rarely has to compare the other two columns.
TIME_BUCKET_KEY = ["stretch_hash", "coin_id", "stretch"]


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null coin ID and event time."""
    return ticks.filter(col("coin_id").isNotNull() & col("api_timestamp").isNotNull())


def filter_priced_ticks(
    ticks: DataFrame, predicate: PricePredicate = is_positive
) -> DataFrame:
    """Keep ticks with a coin ID, an event time and a price that satisfies `predicate`."""
    return filter_timestamped_ticks(ticks).filter(predicate("price"))


def deduplicate_quotes(
    ticks: DataFrame, predicate: PricePredicate = is_positive
) -> DataFrame:
    """Keep the highest price per coin and event time, combining duplicates before the shuffle."""
    grouped = filter_priced_ticks(ticks, predicate).groupBy("coin_id", "api_timestamp")
    return grouped.agg(F.max("price").alias("price"))


def quotes_by_time_bucket(
    ticks: DataFrame,
    predicate: PricePredicate = is_positive,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Deduplicate quotes and partition them into bounded groups for `time_bucket_window`.

    Each group is one coin in one time bucket, whose start time is in the `stretch` column. Buckets
    normally span five minutes and are deduplicated after a single shuffle. Groups with more than
    `max_rows` ticks are deduplicated first, then split into one-second buckets, which hold at most
    a million distinct timestamps. The task count scales with the tick count, so the sort size per
    task is also bounded.
    """

    def with_time_bucket(quotes: DataFrame, seconds: int) -> DataFrame:
        bucket_start = period_start("api_timestamp", seconds).alias("stretch")
        return quotes.select("coin_id", "api_timestamp", "price", bucket_start)

    quotes = with_time_bucket(
        filter_priced_ticks(ticks, predicate), TIME_BUCKET_SECONDS
    )
    quotes, skewed_quotes, _, total_rows = split_by_group_size(
        quotes, ["coin_id", "stretch"], max_rows
    )
    if skewed_quotes is not None:
        quotes = quotes.union(
            with_time_bucket(deduplicate_quotes(skewed_quotes, predicate), 1)
        )
    next_time = lead("api_timestamp").over(time_bucket_window())
    return (
        repartition_by_row_count(quotes, ["coin_id", "stretch"], total_rows)
        .withColumn("stretch_hash", xxhash64("coin_id", "stretch"))
        .withColumn("is_copy", next_time.eqNullSafe(col("api_timestamp")))
        .filter(~col("is_copy"))
        .drop("is_copy")
    )


def time_bucket_window() -> WindowSpec:
    return Window.partitionBy(*TIME_BUCKET_KEY).orderBy("api_timestamp", "price")


def filter_bars_with_coin(bars: DataFrame) -> DataFrame:
    """Keep bars with a non-null coin ID."""
    return bars.filter(col("coin_id").isNotNull())


def filter_priced_bars(
    bars: DataFrame, predicate: PricePredicate = is_positive
) -> DataFrame:
    """Select coin, start time and average price from bars with a coin ID and a valid average."""
    return (
        filter_bars_with_coin(bars)
        .filter(predicate("avg_price"))
        .select("coin_id", "window_start", "avg_price")
    )


def filter_valid_bars(
    bars: DataFrame, predicate: PricePredicate = is_positive
) -> DataFrame:
    """Keep bars that have a coin ID and whose three prices all satisfy `predicate`."""
    return filter_bars_with_coin(bars).filter(all_prices(predicate))


def bars_with_volatility(bars: DataFrame) -> DataFrame:
    """Keep bars with a coin ID and add a `volatility` column."""
    return filter_bars_with_coin(bars).withColumn("volatility", volatility())


def filter_monitored_coins(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Filter to monitored coins. Intended for data with one row per coin per minute, like bars."""
    return df.join(coins.select("coin_id"), "coin_id", "semi")


def minute_returns(bars: DataFrame) -> DataFrame:
    """Compute `log_return` per coin and epoch `minute`, relative to the bar one minute earlier."""
    lagged_bars = with_previous_within(
        filter_priced_bars(bars), ["coin_id"], "window_start", ["avg_price"], MINUTE
    )
    return lagged_bars.filter(col("previous").isNotNull()).select(
        "coin_id",
        period_index("window_start", MINUTE).alias("minute"),
        log_ratio("avg_price", "previous.avg_price").alias("log_return"),
    )


def watchlist_coin_ids() -> Column:
    """Return a watchlist's distinct, non-empty coin IDs, without trimming or case folding."""
    return array_remove(array_distinct(split("coin_ids", ",")), "")


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist into one row per `coin_id`, keeping its other columns."""
    return watchlists.withColumn("coin_id", explode(watchlist_coin_ids())).drop(
        "coin_ids"
    )


def greatest(df: DataFrame, column: str) -> Column:
    """Return the maximum value of a column as a scalar subquery."""
    return df.select(F.max(column)).scalar()
