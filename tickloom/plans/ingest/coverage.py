"""Coin coverage and quote freshness checks for price service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    transform,
)

from tickloom.defaults import STALE_AFTER
from tickloom.functions import strict_json
from tickloom.functions.times import (
    HOUR,
    parse_iso_timestamp,
    period_start,
    seconds_between,
)
from tickloom.plans.ingest.snapshots import answered_coins
from tickloom.plans.inputs import explode_watchlists
from tickloom.sources.tables import load_snapshots, load_watchlists
from tickloom.sources.workspace import checkpoint_df


def count_missing_coins(snapshots: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count valid responses, and those missing the coin, per polled watchlist and coin.

    Empty responses count as valid. A poller's responses usually contain the same coins, so
    identical ID sets are pre-aggregated before the explode.
    """
    coin_ids = transform(
        answered_coins("id"), lambda element: strict_json.as_text(element["id"])
    )
    response_counts = checkpoint_df(
        snapshots.select(
            "watchlist_id", sort_array(array_distinct(coin_ids)).alias("ids")
        )
        .groupBy("watchlist_id", "ids")
        .count()
    ).filter(col("ids").isNotNull())
    totals = response_counts.groupBy("watchlist_id").agg(
        F.sum("count").alias("answer_count")
    )
    found_counts = (
        response_counts.withColumn("coin_id", explode("ids"))
        .groupBy("watchlist_id", "coin_id")
        .agg(F.sum("count").alias("found_count"))
    )
    missing_count = col("answer_count") - coalesce("found_count", lit(0))
    return (
        explode_watchlists(watchlists.join(totals, "watchlist_id"))
        .join(found_counts, ["watchlist_id", "coin_id"], "left")
        .select(
            "watchlist_id",
            "coin_id",
            "answer_count",
            missing_count.alias("missing_count"),
        )
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often responses omit each requested coin. Misspelled IDs are always missing."""
    return count_missing_coins(
        load_snapshots(spark, data_dir), load_watchlists(spark, data_dir)
    )


def measure_quote_ages(
    snapshots: DataFrame, stale_after: int = STALE_AFTER
) -> DataFrame:
    """Compute quote age statistics and distinct update counts per coin and polling hour.

    Ticks are timestamped by the poller, so downstream layers cannot detect that the service
    repeated a stale quote. Quotes without an ID or a parseable `last_updated` are dropped.
    """
    raw_quotes = snapshots.select(
        "polled_at", inline(answered_coins("id", "last_updated"))
    )
    quotes = raw_quotes.select(
        "polled_at",
        strict_json.as_text(col("id")).alias("coin_id"),
        parse_iso_timestamp(strict_json.as_text(col("last_updated"))).alias(
            "updated_at"
        ),
    ).dropna()
    age_seconds = seconds_between("updated_at", "polled_at")
    return quotes.groupBy(
        "coin_id", period_start("polled_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("quote_count"),
        count_distinct("updated_at").alias("update_count"),
        count_if(age_seconds > stale_after).alias("stale_count"),
        avg(age_seconds).alias("mean_age_seconds"),
        F.max(age_seconds).alias("max_age_seconds"),
    )


def quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of price service quotes at poll time, to help tune the polling interval."""
    return measure_quote_ages(load_snapshots(spark, data_dir))
