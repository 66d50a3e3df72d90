"""Test medians and sigma clipping against pure-Python references in single-task and distributed modes."""

import random
import statistics
from collections import defaultdict

import pytest

from tests.support import make_df, records, arrow_to_tuples, parametrize_queries
from tickloom.operators.robust import sigma_clip, with_median_and_deviation
from tickloom.plans.inputs import filter_priced_ticks
from tickloom.plans.quality.outliers import sigma_clipped_prices
from tickloom.sources.tables import load_ticks

_rng = random.Random(5)
GROUPS = {
    "large": [_rng.uniform(99, 101) for _ in range(4_000)]
    + [110.0, 900.0, 1e6, -500.0],
    "two levels": [1.0] * 60 + [3.0] * 60,
    "flat": [0.1] * 101,
    "small": [1.0] * 20 + [1.1, 50.0],
    "single": [7.0],
}

parametrize_execution_modes = pytest.mark.parametrize(
    "max_group_rows", [100, 10_000], ids=["spread", "in_one_task"]
)


@pytest.fixture(scope="module")
def values(spark):
    rows = [(key, value) for key, group in GROUPS.items() for value in group]
    return make_df(spark, rows, "key string, value double")


def reference_sigma_clip(values):
    retained, iterations = values, 0
    while True:
        mean = statistics.fmean(retained)
        threshold = 3 * statistics.pstdev(retained) + 1e-9 * abs(mean)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(values) - len(retained),
                iterations,
                mean,
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


@parametrize_execution_modes
def test_medians_are_exact(values, max_group_rows):
    stats_df = with_median_and_deviation(values, ["key"], "value", max_group_rows)
    actual = records(stats_df.groupBy("key", "median", "median_distance").count())
    assert [row[0] for row in actual] == sorted(GROUPS)
    for key, *stats in actual:
        median = statistics.median(GROUPS[key])
        median_abs_deviation = statistics.median(
            abs(value - median) for value in GROUPS[key]
        )
        assert stats == [median, median_abs_deviation, len(GROUPS[key])]


@parametrize_execution_modes
def test_sigma_clip_iterates_until_convergence(values, max_group_rows):
    actual = records(
        sigma_clip(values, ["key"], "value", max_group_rows=max_group_rows)
    )
    assert actual == [
        pytest.approx((key, *reference_sigma_clip(GROUPS[key])))
        for key in sorted(GROUPS)
    ]


@parametrize_queries(sigma_clipped_prices)
def test_hourly_sigma_clipped_prices_match_reference(spark, result, data_dir):
    hourly_prices = defaultdict(list)
    for coin_id, price, _, time, _ in records(
        filter_priced_ticks(load_ticks(spark, data_dir))
    ):
        hourly_prices[coin_id, time.replace(minute=0, second=0, microsecond=0)].append(
            price
        )
    actual = {row[:2]: row[2:] for row in arrow_to_tuples(result)}
    assert actual == {
        key: pytest.approx(reference_sigma_clip(prices), rel=1e-9)
        for key, prices in hourly_prices.items()
    }
