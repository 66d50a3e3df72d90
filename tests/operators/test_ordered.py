"""Test sliced windows, runs and recurrences against a single-pass reference for each key."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, struct, unix_micros

from tests.support import at, make_df, records
from tickloom.functions.times import period_index
from tickloom.operators import ordered
from tickloom.operators.recurrences import with_exponential_averages
from tickloom.operators.runs import merge_runs

SERIES_SCHEMA = "key string, time timestamp, value double"


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE coalescing disabled so small tables keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def series(session):
    """Return a time series with short and very long gaps, null values, a null key and a single-row key."""
    rng = random.Random(3)
    rows = [
        (key, at(seconds), rng.choice([None, 1.0, 1.0, 1.0, 2.0, -4.0]))
        for key, count in (("busy", 400), (None, 40), ("single", 1))
        for seconds in accumulate(rng.choices([0.5, 1, 30, 60, 100, 40_000], k=count))
    ]
    return make_df(session, rng.sample(rows, len(rows)), SERIES_SCHEMA)


def reference_window():
    return Window.partitionBy("key").orderBy(unix_micros("time"))


@pytest.mark.parametrize("slice_seconds", [45, 86_400])
def test_bounded_window_spans_slice_boundaries(series, slice_seconds):
    def build_aggregates(window):
        return {"total": F.sum("value").over(ordered.seconds_range(window, -100, 60))}

    actual = ordered.with_bounded_window(
        series, ["key"], "time", build_aggregates, 100, 60, slice_seconds
    )
    assert records(actual) == records(
        series.withColumns(build_aggregates(reference_window()))
    )


def test_previous_row_matches_lag_regardless_of_slicing(series):
    expected = series.withColumn(
        "previous", lag(struct("time", "value")).over(reference_window())
    )
    by_time = series.withColumn("slice", period_index("time", 90))
    by_size = ordered.with_balanced_slices(series, ["key", "time"], "slice")
    assert by_size.filter("key = 'busy'").select("slice").distinct().count() > 1
    for sliced_df in (by_time, by_size):
        actual = ordered.with_previous(
            sliced_df, ["key"], "time", ["value"], col("slice")
        )
        assert records(actual.drop("slice")) == records(expected)


def test_running_aggregates_carry_over_between_slices(series):
    aggregates = {"total": (F.sum, col("value")), "least": (F.min, col("value"))}
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        name: agg_fn(column).over(preceding_window)
        for name, (agg_fn, column) in aggregates.items()
    }
    actual = ordered.with_running_aggregates(
        series, ["key"], "time", aggregates, period_index("time", 90)
    )
    assert records(actual) == records(series.withColumns(expected))


def test_global_row_numbers_are_contiguous_across_partitions(session):
    numbered_df = ordered.with_global_row_numbers(
        session.range(500), [desc("id")], "line"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert records(numbered_df) == [
        (row_number, 500 - row_number) for row_number in range(1, 501)
    ]


@pytest.mark.parametrize("first_within", [(), ("key", "minute")])
def test_runs_are_merged_across_days(series, first_within):
    non_null_df = series.dropna()
    single_row_runs = non_null_df.withColumns(
        {
            "run_start": col("time"),
            "run_end": col("time"),
            "length": lit(1),
            "minute": period_index("time", 60),
        }
    )
    runs = merge_runs(
        single_row_runs,
        ["key"],
        continues=lambda previous: previous("value") == col("value"),
        folds={"value": F.max, "length": F.sum},
        keep=col("length") >= 3,
        first_within=first_within,
    )
    groups = (
        list(run)
        for _, run in groupby(records(non_null_df), lambda row: (row[0], row[2]))
    )
    expected = [
        (*run[0][:2], *run[-1][1:], len(run)) for run in groups if len(run) >= 3
    ]
    assert records(runs) == expected


@pytest.mark.parametrize("span", [2, 26, 5_000])
def test_exponential_averages_match_recurrence_on_long_series(spark, span):
    rng = random.Random(span)
    minutes = accumulate(rng.choices([1] * 999 + [9_000], k=20_000))
    rows = [("key", at(60 * minute), rng.lognormvariate(0, 3)) for minute in minutes]
    smoothed_df = with_exponential_averages(
        make_df(spark, rows, SERIES_SCHEMA), ["key"], "time", {"mean": ("value", span)}
    )
    values = (value for *_, value in rows)
    expected = accumulate(
        values, lambda mean, value: mean + 2 / (span + 1) * (value - mean)
    )
    assert [row[-1] for row in records(smoothed_df)] == pytest.approx(
        list(expected), rel=1e-10
    )
