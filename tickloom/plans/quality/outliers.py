"""Detect and remove price outliers, which would distort bars and trigger false alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from tickloom.functions.times import HOUR, MINUTE, period_index, period_start
from tickloom.operators.robust import sigma_clip, with_median_and_deviation
from tickloom.plans.inputs import filter_priced_ticks
from tickloom.sources.tables import load_ticks


def find_price_spikes(
    ticks: DataFrame,
    interval: int = 10 * MINUTE,
    mad_multiplier: float = 10,
    relative_threshold: float = 0.05,
) -> DataFrame:
    """Return ticks that are outliers relative to the exact median price per coin and interval.

    An outlier's deviation exceeds both `mad_multiplier` times the median absolute deviation (MAD)
    and `relative_threshold` times the median price. The second condition avoids flagging small
    moves in an otherwise flat price.
    """
    quotes = filter_priced_ticks(ticks).select(
        "coin_id",
        "api_timestamp",
        "price",
        period_index("api_timestamp", interval).alias("period"),
    )
    threshold = greatest(
        mad_multiplier * col("median_distance"), relative_threshold * col("median")
    )
    return (
        with_median_and_deviation(quotes, ["coin_id", "period"], "price")
        .filter(col("distance") > threshold)
        .select(
            "coin_id", "api_timestamp", "price", col("median").alias("median_price")
        )
    )


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ticks that deviate sharply from their coin's median price in the same interval."""
    return find_price_spikes(load_ticks(spark, data_dir))


def sigma_clip_hourly_prices(ticks: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Build hourly bars after iteratively removing prices beyond `sigmas` standard deviations."""
    prices = filter_priced_ticks(ticks).withColumn(
        "hour_start", period_start("api_timestamp", HOUR)
    )
    return sigma_clip(
        prices, ["coin_id", "hour_start"], "price", sigmas
    ).withColumnsRenamed(
        {
            "pass_count": "round_count",
            "mean": "avg_price",
            "least": "min_price",
            "greatest": "max_price",
        }
    )


def sigma_clipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price bars, sigma-clipped until no outliers remain."""
    return sigma_clip_hourly_prices(load_ticks(spark, data_dir))
