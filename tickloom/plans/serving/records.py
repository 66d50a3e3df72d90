"""API response records: the latest bars for a coin and the latest alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, to_json

from tickloom.defaults import CHART_LENGTH, FEED_LENGTH, LEAD_COIN
from tickloom.functions.bars import PRICE_COLUMNS
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import epoch_seconds, format_iso_timestamp
from tickloom.operators.crowds import repartition_for_fanout
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import global_top_n, top_n_per_key
from tickloom.plans.inputs import filter_bars_with_coin, explode_watchlists
from tickloom.sources.parquet import write_and_read_table
from tickloom.sources.tables import load_alert_log, load_bars, load_watchlists
from tickloom.sources.workspace import new_run_dir

GOLD_VIEW = "gold"


def register_gold(bars: DataFrame, view: str = GOLD_VIEW) -> None:
    """Register `bars` as a temporary view for this session's SQL queries."""
    bars.createOrReplaceTempView(view)


def get_coin_metrics(
    spark: SparkSession, coin: str, count: int = CHART_LENGTH, view: str = GOLD_VIEW
) -> DataFrame:
    """Return a coin's latest bars from the registered view, with a `record_json` column.

    The coin is bound as a query parameter to prevent SQL injection from request input.
    """
    bars = spark.sql(
        "SELECT * FROM IDENTIFIER(:view) WHERE coin_id = :coin",
        args={"view": view, "coin": coin},
    )
    latest_bars = global_top_n(bars, [desc("window_start")], count, "recency")
    record = _to_json_record(
        "window_start", "window_end", "coin_id", *_nullify_non_finite(*PRICE_COLUMNS)
    )
    return _select_metric_columns(latest_bars).withColumn("record_json", record)


def metrics_endpoint(
    spark: SparkSession, data_dir: str, coin: str = LEAD_COIN, count: int = CHART_LENGTH
) -> DataFrame:
    """Return a coin's latest bars (ten by default) as JSON records."""
    register_gold(load_bars(spark, data_dir))
    return get_coin_metrics(spark, coin, count)


def newest_bars(bars: DataFrame, count: int = CHART_LENGTH) -> DataFrame:
    """Return the latest bars for each coin, with a 1-based `recency` rank."""
    return top_n_per_key(
        filter_bars_with_coin(bars),
        ["coin_id"],
        [desc("window_start")],
        count,
        "recency",
    )


def recent_metrics_all_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest ten bars per coin to a serving table so requests avoid scanning Gold."""
    metrics = _select_metric_columns(newest_bars(load_bars(spark, data_dir)))
    serving_df = metrics.select("coin_id", *metrics.drop("coin_id").columns)
    return write_and_read_table(serving_df, new_run_dir(spark, "recent-metrics"))


def newest_alerts(alert_log: DataFrame, count: int = FEED_LENGTH) -> DataFrame:
    """Return the latest alerts across all coins, with a 1-based `feed_rank`."""
    latest_alerts = global_top_n(alert_log, _feed_order(), count, "feed_rank")
    return latest_alerts.select("feed_rank", *alert_log.columns)


def get_recent_alerts(alert_log: DataFrame, count: int = FEED_LENGTH) -> DataFrame:
    """Return the latest alerts with a `record_json` column."""
    record = _to_json_record(
        col("alert_id").alias("_id"),
        "coin_id",
        *_nullify_non_finite(*PRICE_COLUMNS, "volatility"),
        format_iso_timestamp("logged_at").alias("timestamp"),
    )
    return newest_alerts(alert_log, count).withColumn("record_json", record)


def alert_feed_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twenty alerts in the log as JSON records."""
    return get_recent_alerts(load_alert_log(spark, data_dir))


def build_watchlist_feeds(
    watchlists: DataFrame, alert_log: DataFrame, count: int = FEED_LENGTH
) -> DataFrame:
    """Return the latest alerts for each watchlist.

    Only a coin's latest `count` alerts can appear in a feed, so the log is filtered to those first.
    This caps the join fan-out at `count` rows per coin and watchlist, regardless of alert volume.
    """
    alerts = alert_log.select("alert_id", "coin_id", "volatility", "logged_at")
    candidate_alerts = top_n_per_key(
        alerts, ["coin_id"], _feed_order(), count, "rank"
    ).drop("rank")
    # Repartition before the fan-out: a watchlist is smaller than its feed and cheaper to shuffle.
    watchlist_coins = explode_watchlists(
        repartition_for_fanout(watchlists, "watchlist_id")
    )
    watchlist_alerts = lookup_join(watchlist_coins, candidate_alerts, ["coin_id"])
    feeds = top_n_per_key(
        watchlist_alerts, ["watchlist_id"], _feed_order(), count, "feed_rank"
    )
    return feeds.select("watchlist_id", "feed_rank", *alerts.columns)


def watchlist_alert_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's feed of the latest twenty logged alerts for its coins."""
    return build_watchlist_feeds(
        load_watchlists(spark, data_dir), load_alert_log(spark, data_dir)
    )


def _feed_order() -> list[Column]:
    return [desc("logged_at"), desc("alert_id")]


def _select_metric_columns(bars: DataFrame) -> DataFrame:
    bounds = (
        epoch_seconds(bound).alias(bound) for bound in ("window_start", "window_end")
    )
    return bars.select("recency", *bounds, "coin_id", *PRICE_COLUMNS)


def _nullify_non_finite(*column_names: str) -> list[Column]:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return [finite_or_null(name).alias(name) for name in column_names]


def _to_json_record(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
