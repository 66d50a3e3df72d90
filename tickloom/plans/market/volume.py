"""Trading volume metrics: a volume-weighted market index and volume surge detection."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
)

from tickloom.functions.numbers import is_positive
from tickloom.functions.times import DAY, MINUTE, period_index, period_start
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import (
    seconds_range,
    with_running_aggregates,
    with_bounded_window,
    with_previous_within,
)
from tickloom.plans.inputs import filter_priced_ticks, filter_timestamped_ticks
from tickloom.sources.tables import load_coins, load_ticks
from tickloom.sources.workspace import checkpoint_df

INDEX_BASE = 100


def minute_closes(ticks: DataFrame, *value_cols: str) -> DataFrame:
    """Return the last tick's values per coin and minute, breaking ties by the greatest values."""
    return (
        ticks.groupBy(
            "coin_id", period_start("api_timestamp", MINUTE).alias("window_start")
        )
        .agg(F.max(struct("api_timestamp", *value_cols)).alias("close"))
        .select("coin_id", "window_start", *(f"close.{name}" for name in value_cols))
    )


def build_index(ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Build a chain-linked index of monitored coins, weighted by the previous minute's volume.

    Only coins quoted in both minutes are included, so changes in constituents cause no jumps.
    """
    valid_ticks = filter_priced_ticks(ticks).filter(is_positive("volume_24h"))
    monitored_ticks = lookup_join(
        valid_ticks, coins.select("coin_id"), ["coin_id"], "semi"
    )
    value_cols = ["price", "volume_24h"]
    constituents = with_previous_within(
        minute_closes(monitored_ticks, *value_cols),
        ["coin_id"],
        "window_start",
        value_cols,
        MINUTE,
    ).filter(col("previous").isNotNull())

    price = col("price")
    prev_price = col("previous.price")
    weight = col("previous.volume_24h")
    minute_stats = constituents.groupBy("window_start").agg(
        count("*").alias("member_count"),
        count_if(price > prev_price).alias("rising_count"),
        count_if(price < prev_price).alias("falling_count"),
        (F.sum(price / prev_price * weight) / F.sum(weight)).alias("growth"),
    )
    chained = with_running_aggregates(
        checkpoint_df(minute_stats),
        [],
        "window_start",
        {"log_level": (F.sum, log("growth"))},
        slice_by=period_index("window_start", DAY),
    )
    level = INDEX_BASE * exp(coalesce("log_level", lit(0.0))) * col("growth")
    return chained.select(*minute_stats.columns, level.alias("index_level"))


def volume_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute volume-weighted market index with counts of rising and falling coins."""
    return build_index(load_ticks(spark, data_dir), load_coins(spark, data_dir))


def find_volume_surges(
    ticks: DataFrame, baseline_minutes: int = 15, factor: float = 1.5
) -> DataFrame:
    """Return the minutes whose volume exceeds `factor` times its trailing average."""
    lookback = baseline_minutes * MINUTE

    def baseline_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "baseline_volume": avg("volume_24h").over(
                seconds_range(window, -lookback, -MINUTE)
            )
        }

    volumes = minute_closes(
        filter_timestamped_ticks(ticks).filter(is_positive("volume_24h")), "volume_24h"
    )
    return (
        with_bounded_window(
            volumes, ["coin_id"], "window_start", baseline_columns, back=lookback
        )
        .filter(col("volume_24h") > factor * col("baseline_volume"))
        .withColumn("surge_ratio", col("volume_24h") / col("baseline_volume"))
    )


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a coin's 24-hour volume is well above its trailing average."""
    return find_volume_surges(load_ticks(spark, data_dir))
