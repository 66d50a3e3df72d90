"""Tests for core business rules, using hand-computed results instead of a reference implementation."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    at,
    bar,
    make_bars_df,
    coin,
    make_df,
    records,
    make_tick,
    make_ticks_df,
)
from tickloom.functions.times import HOUR
from tickloom.plans.alerts.backtests import calibrate_thresholds, replay_checks
from tickloom.plans.alerts.deliveries import find_webhook_outages, plan_retries
from tickloom.plans.alerts.messages import render_alerts
from tickloom.plans.alerts.worker import evaluate_coin_status
from tickloom.plans.ingest.coverage import count_missing_coins
from tickloom.plans.market.ticks import weigh_prices_by_time
from tickloom.plans.market.trends import compute_ema_trends, measure_momentum
from tickloom.plans.models.anomalies import find_anomalies
from tickloom.plans.serving.dashboard import build_chart_candles
from tickloom.plans.serving.records import get_coin_metrics, register_gold
from tickloom.sources import schemas


def make_coins_df(spark, *coin_ids):
    return make_df(spark, list(map(coin, coin_ids)), schemas.COINS)


def test_alert_message_format(spark):
    bars = make_bars_df(spark, bar("big COIN", 0, 1234.5, 1200.125, 1250.0))
    [(content,)] = records(
        render_alerts(bars, make_coins_df(spark, "big COIN")), "content"
    )
    assert content.splitlines() == [
        "🚨 **Big coin Volatility Alert!** 📈",
        "**Average Price:** $1234.50",
        "**Min Price:** $1200.12",
        "**Max Price:** $1250.00",
        "**Change:** 4.04% in the last minute!",
    ]


def test_bar_is_stale_only_when_lag_exceeds_five_minutes(spark):
    volatile_prices = (100.0, 99.0, 101.0)
    bars = make_bars_df(
        spark,
        bar("calm", 0, 1.0),
        bar("edge", -1, *volatile_prices),
        bar("old", -2, *volatile_prices),
    )
    status_df = evaluate_coin_status(
        make_coins_df(spark, "calm", "edge", "none", "old"), bars, lit(at(300))
    )
    assert records(status_df, "coin_id", "status", "lag_seconds") == [
        ("calm", "ok", 240),
        ("edge", "alert", 300),
        ("none", "no_data", None),
        ("old", "stale", 360),
    ]


def test_bar_alerts_on_every_check_until_next_bar_is_finalized(spark):
    bars = make_bars_df(spark, bar("a", 0, 100.0, 99.0, 101.0), bar("a", 3, 100.0))
    checks = replay_checks(bars, make_coins_df(spark, "a"))
    assert records(checks, "checked_at") == [(at(120),), (at(180),), (at(240),)]


def test_first_chart_candle_open_equals_close(spark):
    bars = make_bars_df(
        spark, bar("a", 0, 1.0), bar("a", 1, 2.0), bar("a", 9, 5.0, 4.0, 6.0)
    )
    candles = build_chart_candles(bars, make_coins_df(spark, "a"), count=2).drop(
        "coin_id", "chart_time"
    )
    assert records(candles) == [(1, 2.0, 2.0, 2.0, 2.0), (2, 2.0, 6.0, 2.0, 5.0)]


def test_chart_with_named_timezone_follows_dst_transition(spark):
    dst_end_minute = 3 * 1440 + 60
    bars = make_bars_df(
        spark, bar("a", dst_end_minute - 1, 1.0), bar("a", dst_end_minute, 1.0)
    )

    def get_chart_times(zone_or_offset):
        candles = records(
            build_chart_candles(bars, make_coins_df(spark, "a"), zone_or_offset)
        )
        return [f"{datetime.fromtimestamp(row[2], UTC):%H:%M}" for row in candles]

    assert get_chart_times(2 * HOUR) == ["02:59", "03:00"]
    assert get_chart_times("Europe/Berlin") == ["02:59", "02:00"]


def test_coin_metrics_query_prevents_sql_injection(spark):
    register_gold(
        make_bars_df(
            spark, bar("o'brien", 0, 1.0), bar("o'brien", 1, 2.0), bar("b", 2, 3.0)
        )
    )
    assert records(get_coin_metrics(spark, "o'brien", count=1), "avg_price") == [(2.0,)]
    # Synthetic SQL injection attempt.
    assert get_coin_metrics(spark, "x' OR '1' = '1").isEmpty()


def test_price_carries_forward_across_hours_for_up_to_five_minutes(spark):
    ticks = make_ticks_df(
        spark, make_tick("a", HOUR - 50, 1.0), make_tick("a", HOUR + 100, 5.0)
    )
    hourly_twap = records(weigh_prices_by_time(ticks))
    assert hourly_twap == [("a", at(0), 50.0, 1.0), ("a", at(HOUR), 400.0, 4.0)]


def test_calibrated_threshold_caps_alert_rate(spark):
    price_ranges = {"calm": [0, 0, 0, 0], "tied": [1, 2, 3, 3], "wild": [1, 2, 3, 4]}
    rows = [
        bar(coin_id, minute, 100.0, 100.0, 100.0 + price_range)
        for coin_id, coin_ranges in price_ranges.items()
        for minute, price_range in enumerate(coin_ranges)
    ]
    calibrated_df = calibrate_thresholds(make_bars_df(spark, *rows), alert_share=0.25)
    assert records(calibrated_df) == [
        ("calm", 4, 0.0, 0),
        ("tied", 4, 3.0, 0),
        ("wild", 4, 3.0, 1),
    ]
    floored_df = calibrate_thresholds(
        make_bars_df(spark, *rows), alert_share=0.25, floor=0.02
    )
    assert records(floored_df, "threshold") == [(0.02,), (3.0,), (3.0,)]


def test_retries_use_exponential_backoff_capped_at_one_hour(spark):
    statuses_by_alert = {
        "delivered": [500, 204],
        "once": [200],
        "often": [None] * 9,
        "thrice": [429] * 3,
    }
    rows = [
        (alert_id, "a", 1.0, 1.0, 1.0, 0.5, at(-age), status)
        for alert_id, statuses in statuses_by_alert.items()
        for age, status in enumerate(statuses)
    ]
    deliveries = make_df(spark, rows, schemas.DELIVERIES)
    alert_log = make_df(spark, [], schemas.ALERT_LOG)
    retries = records(plan_retries(deliveries, alert_log), "retry_at", "alert_id")
    assert retries == [(at(60), "once"), (at(240), "thrice"), (at(HOUR), "often")]


def test_empty_responses_count_every_coin_as_missing(spark):
    # Synthetic price API responses.
    responses = [(1, "[]"), (1, "[{"), (2, '[{"id": "rare"}]'), *[(2, "[]")] * 4]
    polls = [
        (i, watchlist_id, at(i), 200, body)
        for i, (watchlist_id, body) in enumerate(responses)
    ]
    watchlists = make_df(
        spark, [(1, "misspelt", None, 204), (2, "rare", None, 204)], schemas.WATCHLISTS
    )
    missing_df = count_missing_coins(
        make_df(spark, polls, schemas.SNAPSHOTS), watchlists
    )
    assert records(missing_df) == [(1, "misspelt", 1, 1), (2, "rare", 5, 4)]


@pytest.mark.parametrize("minutes", [20, 30])
def test_outage_ends_at_healthy_period_or_long_gap(spark, minutes):
    attempts = [(step * minutes * 60 - HOUR, 500) for step in range(12)]
    attempts += [
        (5 * HOUR, 204),
        *((6 * HOUR + step, None) for step in range(3)),
        (9 * HOUR, 500),
    ]
    rows = [
        ("x", "a", 1.0, 1.0, 1.0, 0.5, at(seconds), status)
        for seconds, status in attempts
    ]
    last_period_start = attempts[11][0] // 900 * 900
    assert records(find_webhook_outages(make_df(spark, rows, schemas.DELIVERIES))) == [
        (at(-HOUR), at(last_period_start + 900), 12, 12),
        (at(6 * HOUR), at(6 * HOUR + 900), 3, 3),
    ]


def test_spike_after_gap_is_flagged_as_anomaly(spark):
    baseline_ticks = [
        make_tick("a", 60 * minute, 100.0 + minute % 3 / 100) for minute in range(60)
    ]
    scored_df = find_anomalies(
        make_ticks_df(
            spark,
            *baseline_ticks,
            make_tick("a", 3660, 100.0),
            make_tick("a", 3670, 1000.0),
        )
    )
    assert scored_df.count() == 61
    assert records(scored_df.filter("is_anomaly"), "window_start") == [(at(3660),)]


def test_momentum_is_seeded_with_mean_of_initial_price_changes(spark):
    rows = [
        bar("a", minute, price)
        for minute, price in enumerate([10.0, 13.0, 12.0, 14.0], -1)
    ]
    assert records(
        measure_momentum(make_bars_df(spark, *rows, bar("b", 0, 1.0)), periods=2)
    ) == [
        ("a", at(-60), None, None),
        ("a", at(0), None, None),
        ("a", at(60), pytest.approx(75.0), pytest.approx(2.0)),
        ("a", at(120), pytest.approx(87.5), pytest.approx(2.0)),
        ("b", at(0), None, None),
    ]


def test_constant_price_has_flat_trend_at_any_magnitude(spark):
    prices = (1e-250, 1.0, 1e250, 1.7e308)
    rows = [
        bar(str(price), minute, price) for price in prices for minute in range(1500)
    ]
    trends = compute_ema_trends(make_bars_df(spark, *rows))
    for coin_id, ema_slow, trend in records(trends, "coin_id", "ema_slow", "trend"):
        assert (ema_slow / float(coin_id), trend) == (pytest.approx(1), "flat")
