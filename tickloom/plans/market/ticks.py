"""Metrics computed over time-ordered ticks.

Tick counts can be heavily skewed toward one coin, so these queries never sort a coin's full history.
Ticks are sorted only within short time buckets. Each bucket is aggregated to one row, and
contributions that cross bucket boundaries are computed from those rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    stack,
    when,
)

from tickloom.defaults import LEAD_COIN, STALE_AFTER
from tickloom.functions.numbers import log_ratio
from tickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    plus_seconds,
    seconds_between,
)
from tickloom.operators.asof import join_as_of
from tickloom.operators.crowds import MAX_GROUP_ROWS
from tickloom.operators.ordered import with_next_within, with_previous_within
from tickloom.plans.inputs import (
    TIME_BUCKET_KEY,
    TIME_BUCKET_SECONDS,
    deduplicate_quotes,
    quotes_by_time_bucket,
    time_bucket_window,
)
from tickloom.sources.tables import load_ticks

# A price cannot carry over between buckets whose start times are further apart than this.
_MAX_BUCKET_GAP_SECONDS = STALE_AFTER + TIME_BUCKET_SECONDS


def weigh_prices_by_time(ticks: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compute each coin's hourly time-weighted average price (TWAP).

    A price applies until the next tick or until it goes stale.
    """
    duration = micros_between("time_before", "api_timestamp")
    buckets = _summarize_time_buckets(
        quotes_by_time_bucket(ticks, max_rows=max_rows),
        coalesce(F.sum(duration), lit(0)).alias("micros"),
        coalesce(F.sum(duration * col("price_before")), lit(0.0)).alias("weighted"),
    )
    buckets_with_next = with_next_within(
        buckets, ["coin_id"], "stretch", ["first_time"], _MAX_BUCKET_GAP_SECONDS
    )

    # A bucket's last price carries past the end of the bucket, possibly into the next hour.
    valid_until = least("next.first_time", plus_seconds("last_time", STALE_AFTER))
    hour = period_start("stretch", HOUR)
    next_hour = plus_seconds(hour, HOUR)
    tail_micros = micros_between("last_time", least(valid_until, next_hour))
    carryover_micros = micros_between(next_hour, valid_until)
    contributions = stack(
        lit(2),
        *(
            hour,
            col("micros") + tail_micros,
            col("weighted") + tail_micros * col("last_price"),
        ),
        *(next_hour, carryover_micros, carryover_micros * col("last_price")),
    )
    return (
        buckets_with_next.select(
            "coin_id", contributions.alias("hour_start", "micros", "weighted")
        )
        .filter(col("micros") > 0)
        .groupBy("coin_id", "hour_start")
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum("weighted") / F.sum("micros")).alias("weighted_price"),
        )
    )


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly TWAP, which is robust to irregular polling and duplicate ticks."""
    return weigh_prices_by_time(load_ticks(spark, data_dir))


def measure_realized_volatility(
    ticks: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the root sum of squares of tick-to-tick log returns per coin and hour."""
    log_return = log_ratio("price", "price_before")
    buckets = _summarize_time_buckets(
        quotes_by_time_bucket(ticks, max_rows=max_rows),
        count(log_return).alias("returns"),
        coalesce(F.sum(log_return * log_return), lit(0.0)).alias("squares"),
    )
    buckets_with_prev = with_previous_within(
        buckets,
        ["coin_id"],
        "stretch",
        ["last_time", "last_price"],
        _MAX_BUCKET_GAP_SECONDS,
    )
    boundary_return = when(
        seconds_between("previous.last_time", "first_time") <= STALE_AFTER,
        log_ratio("first_price", "previous.last_price"),
    )
    sum_squares = F.sum(
        col("squares") + coalesce(boundary_return * boundary_return, lit(0.0))
    )
    return (
        buckets_with_prev.groupBy(
            "coin_id", period_start("stretch", HOUR).alias("hour_start")
        )
        .agg(
            (F.sum("returns") + count(boundary_return)).alias("return_count"),
            (100 * sqrt(sum_squares)).alias("realized_pct"),
        )
        .filter(col("return_count") > 0)
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly realized volatility from tick-to-tick returns."""
    return measure_realized_volatility(load_ticks(spark, data_dir))


def price_in_lead_coin(
    ticks: DataFrame, lead_coin: str, max_age: int = STALE_AFTER
) -> DataFrame:
    """Compute cross rates with an as-of join of other coins' ticks to the lead coin's quotes.

    Quotes older than `max_age` seconds are not matched.
    """
    is_lead = col("coin_id") == lead_coin
    lead, others = (
        deduplicate_quotes(ticks.filter(condition)) for condition in (is_lead, ~is_lead)
    )
    joined = join_as_of(
        others, lead.drop("coin_id"), "api_timestamp", max_age, sized_by=ticks
    )
    return joined.select(
        *others.columns,
        col("quote.api_timestamp").alias("lead_timestamp"),
        col("quote.price").alias("lead_price"),
        (col("price") / col("quote.price")).alias("cross_rate"),
    )


def lead_coin_cross_rates(
    spark: SparkSession, data_dir: str, lead_coin: str = LEAD_COIN
) -> DataFrame:
    """Price each tick in units of the lead coin, using the latest lead quote as of that tick."""
    return price_in_lead_coin(load_ticks(spark, data_dir), lead_coin)


def _summarize_time_buckets(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the first quote, last quote and `aggregates` per coin and time bucket (`stretch`).

    Aggregates may reference time_before and price_before, both null for a bucket's first quote.
    """
    lag_cols = {
        "time_before": lag("api_timestamp").over(time_bucket_window()),
        "price_before": lag("price").over(time_bucket_window()),
    }
    return (
        quotes.withColumns(lag_cols)
        .groupBy(*TIME_BUCKET_KEY)
        .agg(
            F.min("api_timestamp").alias("first_time"),
            F.max("api_timestamp").alias("last_time"),
            min_by("price", "api_timestamp").alias("first_price"),
            max_by("price", "api_timestamp").alias("last_price"),
            *aggregates,
        )
    )
