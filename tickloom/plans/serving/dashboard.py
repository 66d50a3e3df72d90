"""Display-ready datasets for the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_utc_timestamp,
    lag,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    split,
    struct,
    unix_seconds,
)

from tickloom.defaults import CHART_LENGTH, FEED_LENGTH
from tickloom.functions import labels
from tickloom.functions.times import HOUR, format_local_time, plus_seconds
from tickloom.operators.joins import lookup_join
from tickloom.plans.inputs import filter_monitored_coins
from tickloom.plans.market.bars import candle_prices
from tickloom.plans.serving.records import newest_alerts, newest_bars
from tickloom.sources.tables import (
    load_alert_log,
    load_bars,
    load_coins,
    load_watchlists,
)

CHART_UTC_OFFSET = -3 * HOUR
VIEWER_ZONE = "Europe/Berlin"

_DISPLAY_COLUMNS = ("coin_id", "coin_name", "symbol", "icon")


def build_chart_candles(
    bars: DataFrame,
    coins: DataFrame,
    offset_or_zone: int | str = CHART_UTC_OFFSET,
    count: int = CHART_LENGTH,
) -> DataFrame:
    """Convert each listed coin's latest bars to candles, numbered oldest first.

    The first candle has no predecessor on the chart, so its open equals its close. Chart widgets
    only support UTC, so `chart_time` is epoch seconds shifted to the viewer's local time.
    `offset_or_zone` is a fixed offset in seconds, or a time zone whose offset may vary by candle.
    """
    if isinstance(offset_or_zone, str):
        local_start = from_utc_timestamp("window_start", offset_or_zone)
    else:
        local_start = plus_seconds("window_start", offset_or_zone)
    coin_window = Window.partitionBy("coin_id").orderBy("window_start")
    chart_bars = newest_bars(filter_monitored_coins(bars, coins), count).withColumns(
        {
            "candle_number": row_number().over(coin_window),
            "previous": lag(struct("avg_price")).over(coin_window),
        }
    )
    chart_time = unix_seconds(local_start).alias("chart_time")
    return chart_bars.select("coin_id", "candle_number", chart_time, *candle_prices())


def dashboard_candles(
    spark: SparkSession,
    data_dir: str,
    utc_offset: int = CHART_UTC_OFFSET,
    zone: str | None = None,
) -> DataFrame:
    """Return the latest ten candles for each listed coin, in the viewer's local time."""
    bars = load_bars(spark, data_dir)
    coins = load_coins(spark, data_dir)
    return build_chart_candles(bars, coins, zone or utc_offset)


def alert_cards(
    alert_log: DataFrame, zone: str = VIEWER_ZONE, count: int = FEED_LENGTH
) -> DataFrame:
    """Format the latest alerts for display, with extra price decimals if `avg_price` is below $1."""

    def format_price_label(price_col: str) -> Column:
        amount = labels.format_with_price_precision(
            col("avg_price") < 1,
            lambda places: labels.format_fixed(price_col, places, ties_to_even=False),
        )
        return concat(lit("$"), amount)

    return newest_alerts(alert_log, count).select(
        "feed_rank",
        "alert_id",
        labels.capitalize_words("coin_id").alias("coin_label"),
        concat(labels.format_shortest_decimal("volatility"), lit("% Vol")).alias(
            "volatility_label"
        ),
        format_local_time("logged_at", zone).alias("time_label"),
        format_price_label("avg_price").alias("avg_label"),
        format_price_label("max_price").alias("max_label"),
    )


def dashboard_alert_cards(
    spark: SparkSession, data_dir: str, zone: str = VIEWER_ZONE
) -> DataFrame:
    """Return the latest twenty alerts with display name, local time and formatted numbers."""
    return alert_cards(load_alert_log(spark, data_dir), zone)


def build_price_labels(bars: DataFrame, coins: DataFrame) -> DataFrame:
    """Derive each bar's precision, tick size and dollar labels from its coin's `low_price` flag."""

    def format_price_label(stat: str) -> Column:
        label = labels.format_with_price_precision(
            "low_price", lambda places: labels.format_dollars(f"{stat}_price", places)
        )
        return label.alias(f"{stat}_label")

    return bars.join(coins.select("coin_id", "low_price"), "coin_id", "left").select(
        "coin_id",
        "window_start",
        labels.format_with_price_precision("low_price", lit).alias("decimal_places"),
        labels.format_with_price_precision(
            "low_price", lambda places: lit(1 / 10**places)
        ).alias("min_tick"),
        *map(format_price_label, ("avg", "min", "max")),
    )


def bar_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart precision, tick size and dollar labels for every Gold bar."""
    return build_price_labels(load_bars(spark, data_dir), load_coins(spark, data_dir))


def resolve_watchlist_entries(watchlists: DataFrame, coins: DataFrame) -> DataFrame:
    """Look up display data per watchlist entry. Unknown IDs fall back to the first listed coin."""
    display_struct = struct(*_DISPLAY_COLUMNS)
    coin_lookup = coins.select(
        col("coin_id").alias("requested_id"), display_struct.alias("coin")
    )
    fallback = coins.select(min_by(display_struct, "list_position")).scalar()

    requested_ids = split("coin_ids", ",")
    entries = watchlists.withColumn("entry_count", size(requested_ids)).select(
        "watchlist_id",
        "entry_count",
        posexplode(requested_ids).alias("place", "requested_id"),
    )
    resolved = lookup_join(entries, coin_lookup, ["requested_id"], "left").select(
        "watchlist_id",
        (col("place") + 1).alias("entry_number"),
        "entry_count",
        "requested_id",
        col("coin").isNotNull().alias("is_known"),
        coalesce("coin", fallback).alias("coin"),
    )
    return resolved.select("*", "coin.*").drop("coin")


def watchlist_coin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each watchlist and look up every entry, falling back to the first coin."""
    return resolve_watchlist_entries(
        load_watchlists(spark, data_dir), load_coins(spark, data_dir)
    )
