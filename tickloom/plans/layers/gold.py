"""Aggregation of Gold's one-minute bars, and the batch jobs that backfill or rebuild them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, unix_date, when, window

from tickloom.functions.bars import volatility
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import DAY, period_index
from tickloom.plans.ingest.messages import parse_messages, select_silver_columns
from tickloom.plans.layers.layout import (
    BAR_DATE,
    CALENDAR_COLUMNS,
    in_no_more_files,
    shaped_for,
    with_date_columns,
)
from tickloom.plans.layers.silver import deduplicate_ticks
from tickloom.plans.market.bars import with_price_change
from tickloom.sources import schemas
from tickloom.sources.publish import Table
from tickloom.sources.tables import (
    flatten_windows,
    load_bars,
    load_bronze,
    load_ticks,
    nest_windows,
)
from tickloom.sources.workspace import checkpoint_df, new_run_dir

BAR_KEY = ["window", "coin_id"]
BAR_PRICES = ["avg_price", "max_price", "min_price"]


def aggregate_bars(
    ticks: DataFrame,
    length: str = "1 minute",
    slide: str | None = None,
    time_column: str = "api_timestamp",
) -> DataFrame:
    """Compute average, max and min price and `tick_count` per `window` and coin.

    Supports both batch and streaming input. Ticks with a null timestamp are dropped. All others are
    counted, regardless of coin ID or price.
    """
    return ticks.groupBy(window(time_column, length, slide), "coin_id").agg(
        avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        count("*").alias("tick_count"),
    )


def gold_batch_bars(
    spark: SparkSession, data_dir: str, length: str = "1 minute"
) -> DataFrame:
    """Aggregate all Silver ticks into bars of any length, including open windows and late ticks."""
    return flatten_windows(aggregate_bars(load_ticks(spark, data_dir), length))


def write_bars(bars: DataFrame, gold: Table) -> None:
    """Write bars to Gold, overwriting only the date partitions present in `bars`."""
    _require_date_partitioning(gold)
    gold.replace_partitions(shaped_for(gold, nest_windows(bars)))


def backfill_bars(
    ticks: DataFrame,
    gold: Table,
    until: Column | None = None,
    record_action: bool = False,
) -> None:
    """Recompute bars from all ticks, including late ones, and upsert them idempotently.

    Only the affected date partitions are read and rewritten, and streams that have already read
    them do not reprocess them. Bars that end after `until` are left to the Gold stream. With
    `record_action`, the `merge_action` column records whether each bar in those partitions was
    inserted, replaced or kept.
    """
    _require_date_partitioning(gold)
    recomputed = aggregate_bars(ticks)
    if until is not None:
        recomputed = recomputed.filter(col("window.end") <= until)
    existing = gold.read().drop("merge_action") if gold.exists else None
    columns = existing.drop(BAR_DATE).columns if existing else recomputed.columns
    if unknown_columns := set(columns) - set(recomputed.columns):
        raise ValueError(
            f"a backfill cannot compute {sorted(unknown_columns)}; rebuild {gold.path}"
        )
    versions = recomputed.select(*columns, lit(True).alias("is_computed"))
    if existing:
        days = ticks.select(period_index("api_timestamp", DAY)).distinct().collect()
        affected_bars = existing.filter(
            unix_date(BAR_DATE).isin([day for (day,) in days])
        )
        versions = versions.union(affected_bars.select(*columns, lit(False)))

    # Unlike an equi-join, groupBy treats null coin IDs as equal.
    action = when(count("*") > 1, "replaced").when(F.max("is_computed"), "inserted")
    merged = versions.groupBy(*BAR_KEY).agg(
        *(
            max_by(name, "is_computed").alias(name)
            for name in columns
            if name not in BAR_KEY
        ),
        action.otherwise("kept").alias("merge_action"),
    )
    merged = with_date_columns(
        merged if record_action else merged.drop("merge_action"), BAR_DATE
    )
    prepare_for_write = in_no_more_files if existing else shaped_for
    gold.replace_partitions(prepare_for_write(gold, merged), unnoticed=True)


def gold_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars recomputed from all Silver ticks into a copy of Gold."""
    gold = Table(spark, new_run_dir(spark, "gold-backfill"), [BAR_DATE])
    write_bars(load_bars(spark, data_dir), gold)
    backfill_bars(load_ticks(spark, data_dir), gold, record_action=True)
    bars = flatten_windows(gold.read(f"{schemas.GOLD}, merge_action string"))
    return bars.fillna({"merge_action": "kept"})


def with_change_and_volatility(bars: DataFrame) -> DataFrame:
    """Keep bars with a coin ID, adding volatility and the change from the coin's previous bar."""
    return with_price_change(bars).withColumn("volatility", volatility())


def rebuild_layers(bronze: DataFrame, silver: Table, gold: Table) -> None:
    """Overwrite Silver and Gold with data recomputed from Bronze.

    Silver gets the deduplicated ticks with finite prices. Gold gets their bars, enriched with price
    change and volatility.
    """
    ticks = select_silver_columns(
        deduplicate_ticks(parse_messages(bronze).filter(is_finite("price")))
    )
    silver.replace(
        with_date_columns(ticks, *CALENDAR_COLUMNS).hint("rebalance", *CALENDAR_COLUMNS)
    )
    bars = checkpoint_df(flatten_windows(aggregate_bars(silver.read())))
    enriched_bars = with_date_columns(
        nest_windows(with_change_and_volatility(bars)), BAR_DATE
    )
    gold.replace(enriched_bars.hint("rebalance", BAR_DATE))


def gold_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and Gold from Bronze in one batch run, and return the new bars."""
    run_dir = new_run_dir(spark, "rebuild")
    silver = Table(spark, f"{run_dir}/silver", CALENDAR_COLUMNS)
    gold = Table(spark, f"{run_dir}/gold", [BAR_DATE])
    rebuild_layers(load_bronze(spark, data_dir), silver, gold)
    return flatten_windows(gold.read()).select(
        "coin_id", "window_start", "tick_count", *BAR_PRICES, "previous_avg_price"
    )


def _require_date_partitioning(gold: Table) -> None:
    if gold.partition_by != [BAR_DATE]:
        raise ValueError(f"{gold.path} must be partitioned by {BAR_DATE}")
