"""Tests that compare approximate queries with exact counts, ranks and pairs."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import records, run_sql, arrow_to_tuples, parametrize_queries
from tickloom.plans.alerts.backtests import volatility_quantiles
from tickloom.plans.inputs import filter_timestamped_ticks
from tickloom.plans.market.comovement import correlated_pairs_approx
from tickloom.plans.market.plain_sql import ALL_TWIN_COINS
from tickloom.plans.plain_sql import BARS_WITH_VOLATILITY
from tickloom.plans.quality.feeds import active_coins_approx
from tickloom.plans.quality.lateness import ingest_delay_quantiles
from tickloom.sources.tables import load_ticks


def assert_quantiles(count, estimates, values):
    """Assert that each estimate is an observed value with a rank error of at most 0.1% plus one."""
    values = sorted(values)
    assert count == len(values)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@parametrize_queries(ingest_delay_quantiles)
def test_delay_quantiles_are_within_rank_tolerance(spark, result, data_dir):
    delays = defaultdict(list)
    for *_, event_time, ingested_at in records(
        load_ticks(spark, data_dir).dropna(subset="api_timestamp")
    ):
        hour = ingested_at.replace(minute=0, second=0, microsecond=0)
        delays[hour].append((ingested_at - event_time).total_seconds())

    actual_rows = arrow_to_tuples(result)
    assert [row[0] for row in actual_rows] == sorted(delays)
    for hour, count, *estimates, max_delay in actual_rows:
        assert_quantiles(count, estimates, delays[hour])
        assert max_delay == max(delays[hour])


@parametrize_queries(volatility_quantiles)
def test_volatility_quantiles_are_within_rank_tolerance(result, data_dir):
    abs_volatilities = defaultdict(list)
    for row in run_sql(
        f"FROM {BARS_WITH_VOLATILITY} WHERE volatility IS NOT NULL", data_dir
    ).to_pylist():
        for coin_id in (row["coin_id"], None):
            abs_volatilities[coin_id].append(abs(row["volatility"]))

    actual_rows = arrow_to_tuples(result)
    assert len(actual_rows) == len(abs_volatilities)
    for coin_id, count, *estimates in actual_rows:
        assert_quantiles(count, estimates, abs_volatilities[coin_id])


@parametrize_queries(active_coins_approx)
def test_distinct_counts_are_within_five_percent(spark, result, data_dir):
    ticks_by_period = defaultdict(list)
    for coin_id, _, _, event_time, _ in records(
        filter_timestamped_ticks(load_ticks(spark, data_dir))
    ):
        hour = event_time.replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("total", None)):
            ticks_by_period[period].append((coin_id, event_time))

    def approx_count(distinct_values):
        return pytest.approx(len(distinct_values), rel=0.05, abs=2)

    assert {row[:2]: row[2:] for row in arrow_to_tuples(result)} == {
        period: (len(ticks), approx_count(dict(ticks)), approx_count(set(ticks)))
        for period, ticks in ticks_by_period.items()
    }


@parametrize_queries(correlated_pairs_approx)
def test_correlated_pairs_have_no_false_positives_and_high_recall(result, data_dir):
    unmatched_pairs = {
        pair[:2]: pair[2:]
        for pair in arrow_to_tuples(run_sql(ALL_TWIN_COINS, data_dir))
    }
    max_false_negatives = max(1, len(unmatched_pairs) // 10)
    for pair in arrow_to_tuples(result):
        assert pair[2:] == pytest.approx(unmatched_pairs.pop(pair[:2]), rel=1e-9)
    assert len(unmatched_pairs) <= max_false_negatives
