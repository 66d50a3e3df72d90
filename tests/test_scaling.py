"""Scalability checks: scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_millis

from tests.support import assert_same_rows, get_query_plan, run_sql
from tickloom.defaults import LEAD_COIN
from tickloom.plans.alerts import backtests, log
from tickloom.plans.alerts.plain_sql import ALERT_LOG_AUDIT
from tickloom.plans.inputs import quotes_by_time_bucket
from tickloom.plans.layers import gold, silver
from tickloom.plans.market import bars, ticks, trends
from tickloom.plans.market.plain_sql import REALIZED_VOLATILITY, TIME_WEIGHTED_PRICE
from tickloom.plans.quality import feeds
from tickloom.plans.quality.plain_sql import FROZEN_PRICE_RUNS
from tickloom.plans.serving import dashboard, records
from tickloom.sources.tables import load_alert_log, load_ticks


@pytest.mark.parametrize(
    ("transform", "load", "sql"),
    [
        (ticks.weigh_prices_by_time, load_ticks, TIME_WEIGHTED_PRICE),
        (ticks.measure_realized_volatility, load_ticks, REALIZED_VOLATILITY),
        (feeds.find_frozen_runs, load_ticks, FROZEN_PRICE_RUNS),
        (log.audit_alerts, load_alert_log, ALERT_LOG_AUDIT),
    ],
    ids=["weighted_price", "realized_volatility", "frozen_runs", "log_audit"],
)
def test_splitting_skewed_groups_preserves_results(
    spark, hostile_dir, transform, load, sql
):
    result_df = transform(load(spark, hostile_dir), max_rows=4)
    assert_same_rows(result_df.toArrow(), run_sql(sql, hostile_dir))


def test_sort_partition_size_stays_bounded_as_input_grows(spark):
    tick_count = (spark.sparkContext.defaultParallelism + 4) * 500_000
    ticks_df = spark.range(tick_count).select(
        (col("id") % 1_000).cast("string").alias("coin_id"),
        timestamp_millis(col("id") * 10).alias("api_timestamp"),
        lit(1.0).alias("price"),
    )
    rows_per_partition_df = (
        quotes_by_time_bucket(ticks_df).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in rows_per_partition_df.collect()]
    assert sum(partition_sizes) == tick_count
    assert max(partition_sizes) < 1.1 * 500_000


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (backtests.bar_volatility, 0),
        (records.alert_feed_endpoint, 0),
        (records.metrics_endpoint, 0),
        (bars.multi_resolution_bars, 1),
        (bars.tick_ohlc_bars, 1),
        (dashboard.dashboard_candles, 1),
        (gold.gold_batch_bars, 1),
        (trends.moving_average_bands, 1),
    ],
)
def test_number_of_shuffles(spark, hostile_dir, query, count):
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_query_plan(query(spark, hostile_dir))))
        == count
    )


def test_coin_filter_is_pushed_down_to_scan(spark, hostile_dir):
    plan = get_query_plan(records.metrics_endpoint(spark, hostile_dir))
    assert f"EqualTo(coin_id,{LEAD_COIN})" in plan
    assert "TakeOrderedAndProject" in plan


def test_latest_bars_limit_is_applied_before_shuffle(spark, hostile_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        dashboard.dashboard_candles(spark, hostile_dir)
    )


def test_gold_bars_scan_prunes_unused_columns(spark, hostile_dir):
    plan = get_query_plan(gold.gold_batch_bars(spark, hostile_dir))
    assert (
        "ReadSchema: struct<coin_id:string,price:double,api_timestamp:timestamp>"
        in plan
    )


def test_hour_filter_prunes_partitions(spark, hostile_dir):
    filtered_df = silver.silver_partitioned_write(spark, hostile_dir).filter(
        "event_hour = 23"
    )
    assert re.search(
        r"PartitionFilters: .*event_hour#\d+ = 23", get_query_plan(filtered_df)
    )
