"""Feed health checks: per-coin outages, frozen prices and active coin counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tickloom.defaults import STALE_AFTER
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    seconds_between,
)
from tickloom.operators.crowds import MAX_GROUP_ROWS
from tickloom.operators.ordered import with_previous
from tickloom.operators.runs import merge_runs
from tickloom.plans.inputs import (
    TIME_BUCKET_KEY,
    greatest,
    filter_monitored_coins,
    quotes_by_time_bucket,
    filter_timestamped_ticks,
)
from tickloom.sources.parquet import write_and_read_table
from tickloom.sources.tables import load_coins, load_ticks
from tickloom.sources.workspace import checkpoint_df, new_run_dir

# Sketches of 2**14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def find_outages(
    ticks: DataFrame, coins: DataFrame, limit: int = STALE_AFTER
) -> DataFrame:
    """Find gaps over `limit` seconds in monitored coins' ticks; `gap_end` is null if ongoing.

    Such a gap cannot fit inside a time bucket of `limit` seconds, so each bucket is first
    aggregated to its first and last tick, which avoids sorting the raw ticks.
    """
    buckets = (
        filter_timestamped_ticks(ticks)
        .groupBy("coin_id", (-period_index("api_timestamp", limit)).alias("countdown"))
        .agg(
            F.min("api_timestamp").alias("first_tick"),
            F.max("api_timestamp").alias("gap_start"),
        )
    )
    # Buckets are in reverse chronological order, so `previous` is the bucket that ends the gap.
    gap_bounds = with_previous(
        filter_monitored_coins(checkpoint_df(buckets), coins),
        ["coin_id"],
        "countdown",
        ["first_tick"],
        slice_by=floor(col("countdown") * limit / DAY),
    ).withColumn("gap_end", col("previous.first_tick"))
    gap_seconds = seconds_between(
        "gap_start", coalesce("gap_end", greatest(ticks, "api_timestamp"))
    )
    gaps = gap_bounds.select(
        "coin_id", "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
    )
    return gaps.filter(col("gap_seconds") > limit)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a monitored coin had no ticks for longer than the staleness limit."""
    return find_outages(load_ticks(spark, data_dir), load_coins(spark, data_dir))


def find_frozen_runs(
    ticks: DataFrame, limit: int = STALE_AFTER, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find constant-price runs longer than `limit` seconds with no gap exceeding `limit`."""
    quotes = quotes_by_time_bucket(ticks, is_finite, max_rows).select(
        *TIME_BUCKET_KEY,
        col("api_timestamp").alias("run_start"),
        col("api_timestamp").alias("run_end"),
        "price",
        lit(1).alias("tick_count"),
    )
    return merge_runs(
        quotes,
        ["coin_id"],
        continues=lambda previous: (
            (previous("price") == col("price"))
            & (seconds_between(previous("run_end"), "run_start") <= limit)
        ),
        folds={"price": F.max, "tick_count": F.sum},
        keep=seconds_between("run_start", "run_end") > limit,
        first_within=TIME_BUCKET_KEY,
    )


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a feed repeats the same price for longer than the staleness limit."""
    return find_frozen_runs(load_ticks(spark, data_dir))


def build_hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Build hourly row counts and mergeable HyperLogLog sketches of distinct coins and ticks."""
    by_hour = filter_timestamped_ticks(ticks).groupBy(
        period_start("api_timestamp", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("coin_id"), _HLL_LG_CONFIG_K).alias("coin_sketch"),
        hll_sketch_agg(xxhash64("coin_id", "api_timestamp"), _HLL_LG_CONFIG_K).alias(
            "tick_sketch"
        ),
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into hourly, daily and total estimates of distinct coins and ticks."""
    estimates = (
        sketches.withColumn("day_start", period_start("hour_start", DAY))
        .rollup("day_start", "hour_start")
        .agg(
            lit(["hour", "day", "total"])[bit_count(grouping_id())].alias("grain"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("coin_sketch")).alias("coin_estimate"),
            hll_sketch_estimate(hll_union_agg("tick_sketch")).alias("tick_estimate"),
        )
    )
    return estimates.select(
        "grain",
        coalesce("hour_start", "day_start").alias("period_start"),
        "row_count",
        "coin_estimate",
        "tick_estimate",
    )


def active_coins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coins and ticks per hour, per day and overall from persisted sketches."""
    sketches = build_hourly_sketches(load_ticks(spark, data_dir))
    return estimate_activity(
        write_and_read_table(sketches, new_run_dir(spark, "hour-sketches"))
    )
