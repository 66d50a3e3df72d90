"""Silver layer: schema enforcement, deduplication, partitioning, merging and coin filtering."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, lower, struct, trim, when

from tickloom.functions.times import HOUR, period_index
from tickloom.operators.joins import lookup_join
from tickloom.plans.ingest.messages import (
    validate_messages,
    parse_messages,
    select_silver_columns,
)
from tickloom.plans.inputs import filter_timestamped_ticks
from tickloom.plans.layers.layout import CALENDAR_COLUMNS, shaped_for
from tickloom.sources.parquet import write_and_read_table
from tickloom.sources.publish import Table
from tickloom.sources.tables import load_bronze, load_coins, load_ticks
from tickloom.sources.workspace import checkpoint_df, new_run_dir

log = logging.getLogger(__name__)

# The timestamp comes first because it is more selective, so sort comparisons finish sooner.
TICK_KEY = ["api_timestamp", "coin_id"]


def enforce_schema(bronze: DataFrame, output_dir: str) -> DataFrame:
    """Write valid messages to a typed Silver table and quarantine the rest in a single pass.

    The tables are the partitions `table=silver` and `table=quarantine`; only the quarantine retains
    the raw key and value. Raises RuntimeError if their combined row count differs from Bronze.
    Returns the quarantined rows.
    """
    is_valid = col("reason").isNull()
    routed = validate_messages(bronze).withColumns(
        {
            "table": when(is_valid, "silver").otherwise("quarantine"),
            **{name: when(~is_valid, col(name)) for name in ("msg_key", "msg_value")},
        }
    )
    written = write_and_read_table(routed, output_dir, ["table"])

    input_count = bronze.count()
    output_counts = dict(written.groupBy("table").count().collect())
    if sum(output_counts.values()) != input_count:
        raise RuntimeError(
            f"{input_count} messages were read, but {output_counts} were written"
        )
    log.info("wrote %s to %s", output_counts, output_dir)
    return written.filter(col("table") == "quarantine").select(
        *bronze.columns, "reason"
    )


def silver_enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Bronze into typed Silver and a quarantine; return the rejected rows with reasons."""
    return enforce_schema(
        load_bronze(spark, data_dir), new_run_dir(spark, "enforce-schema")
    )


def deduplicate_ticks(
    ticks: DataFrame, key_cols: Sequence[str] = TICK_KEY
) -> DataFrame:
    """Deduplicate ticks by coin and event time, adding `copy_count` and `has_conflict`.

    Keeps the earliest ingested tick, breaking ties by lowest price, then volume (NaN after numbers,
    nulls last). Uses an aggregation instead of a window so that heavily duplicated keys are reduced
    before the shuffle.
    """
    sort_key = struct(
        "ingestion_timestamp",
        isnull("price"),
        "price",
        isnull("volume_24h"),
        "volume_24h",
    )
    prices_differ = (F.min("price") < F.max("price")) | (count("price") < count("*"))
    grouped = filter_timestamped_ticks(ticks).groupBy(*key_cols)
    return grouped.agg(
        F.min(sort_key).alias("first"),
        count("*").alias("copy_count"),
        ((count("price") > 0) & prices_differ).alias("has_conflict"),
    ).select(
        "coin_id",
        "api_timestamp",
        "first.price",
        "first.volume_24h",
        "first.ingestion_timestamp",
        "copy_count",
        "has_conflict",
    )


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite Silver, keeping the earliest ingested tick per coin and event time."""
    return write_and_read_table(
        deduplicate_ticks(load_ticks(spark, data_dir)),
        new_run_dir(spark, "silver-dedup"),
    )


def write_partitioned(ticks: DataFrame, silver: Table) -> None:
    """Write ticks to a partitioned table, overwriting only the affected partitions."""
    if not silver.partition_by:
        raise ValueError(
            f"{silver.path} is not partitioned, so all of it would be replaced"
        )
    silver.replace_partitions(shaped_for(silver, ticks))


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition Silver by year, month, day and hour to enable partition pruning by time."""
    silver = Table(spark, new_run_dir(spark, "silver-partitioned"), CALENDAR_COLUMNS)
    write_partitioned(load_ticks(spark, data_dir), silver)
    return silver.read()


def find_new_ticks(ticks: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the ticks whose coin and event time are not in Silver. `ticks` is read twice.

    Only Silver keys from the same hours as `ticks` are shuffled, not the full history.
    """
    hour = period_index("api_timestamp", HOUR).alias("_hour")
    existing_keys = silver.select(*TICK_KEY, hour)
    existing_keys = lookup_join(
        existing_keys, ticks.select(hour).distinct(), ["_hour"], "semi"
    )
    return ticks.join(existing_keys.select(*TICK_KEY).distinct(), TICK_KEY, "anti")


def merge_ticks(ticks: DataFrame, silver: Table) -> list[str]:
    """Deduplicate ticks, insert those missing from Silver and return the new file names."""
    ticks = select_silver_columns(deduplicate_ticks(ticks))
    if silver.exists:
        ticks = select_silver_columns(
            find_new_ticks(checkpoint_df(ticks), silver.read())
        )
    return silver.append(shaped_for(silver, ticks))


def silver_merge_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replayed Bronze messages into a copy of Silver and flag the inserted ticks."""
    silver = Table(spark, new_run_dir(spark, "silver-merge"))
    silver.append(load_ticks(spark, data_dir))
    new_files = merge_ticks(parse_messages(load_bronze(spark, data_dir)), silver)
    return silver.read().withColumn(
        "inserted", col("_metadata.file_name").isin(new_files)
    )


def split_by_monitored_status(
    ticks: DataFrame, coins: DataFrame, output_dir: str
) -> DataFrame:
    """Write ticks for monitored and unmonitored coins to separate tables in a single pass.

    The tables are the partitions `is_listed=true` and `is_listed=false`. Both are read back and
    returned as one DataFrame.
    """
    listed_coins = coins.select("coin_id", lit(True).alias("is_listed"))
    flagged = lookup_join(ticks, listed_coins, ["coin_id"], "left").fillna(
        {"is_listed": False}
    )
    return write_and_read_table(flagged, output_dir, ["is_listed"])


def summarize_ids(flagged: DataFrame, coins: DataFrame) -> DataFrame:
    """Summarize the output of `split_by_monitored_status` by coin ID.

    Reports each ID's tick count and time range and, for unlisted IDs, the likely intended coin.
    """
    id_stats = flagged.groupBy("coin_id", "is_listed").agg(
        count("*").alias("tick_count"),
        F.min("api_timestamp").alias("first_tick"),
        F.max("api_timestamp").alias("last_tick"),
    )
    candidates = coins.select(col("coin_id").alias("likely_coin_id"))
    is_misspelled = ~col("is_listed") & (
        lower(trim("coin_id")) == col("likely_coin_id")
    )
    return id_stats.join(candidates, is_misspelled, "left")


def universe_tick_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter Silver to the monitored coins and report the included and excluded IDs."""
    coins = load_coins(spark, data_dir)
    flagged = split_by_monitored_status(
        load_ticks(spark, data_dir), coins, new_run_dir(spark, "coin-filter")
    )
    return summarize_ids(flagged, coins)
