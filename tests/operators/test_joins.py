"""Test the skew-resistant joins against Spark's built-in join."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, repeat, spark_partition_id

from tests.support import at, make_df, get_query_plan, records
from tickloom.operators.asof import join_as_of
from tickloom.operators.joins import lookup_join, measured, salted_join, tiled_join


@pytest.fixture(scope="module")
def sides(spark):
    """Return skewed join inputs (half the left rows have key 0) with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    skewed_df = session.range(2000).selectExpr(
        "nullif(id % 2 * (id % 101), 7) AS key", "id"
    )
    lookup_df = session.range(120).selectExpr(
        "nullif(id % 60, 9) AS key", "id AS found"
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_and_broadcast_joins_match_builtin_join(sides, how):
    skewed_df, lookup_df = sides
    expected = records(skewed_df.join(lookup_df, "key", how))
    assert (
        records(salted_join(skewed_df, lookup_df, ["key"], how, rows_per_lane=50))
        == expected
    )
    assert records(lookup_join(skewed_df, lookup_df, ["key"], how)) == expected


def test_salted_join_distributes_hot_key_across_partitions(sides):
    joined_df = salted_join(*sides, ["key"], "semi", rows_per_lane=20)
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    assert max(hot_key_rows for _, hot_key_rows in partition_counts) < 1000 / 3


def test_lookup_is_broadcast_only_within_size_limit(sides):
    skewed_df, lookup_df = sides
    _, size = measured(lookup_df)
    assert "Broadcast" in get_query_plan(
        lookup_join(skewed_df, lookup_df, ["key"], max_broadcast_bytes=size)
    )
    shuffled_df = lookup_join(
        skewed_df, lookup_df, ["key"], max_broadcast_bytes=size - 1
    )
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert records(shuffled_df) == records(skewed_df.join(lookup_df, "key"))


def test_size_estimate_accounts_for_long_values(spark):
    _, size = measured(spark.range(10).select(repeat(lit("é"), 500).alias("text")))
    assert size > 10_000


def test_as_of_join_selects_latest_quote_within_tolerance(spark):
    quote_times = [0.25, 0.5, 3.75, 4.0, 30.5]
    event_times = [0, 0.25, 0.4, 1, 3.7, 4, 13.9, 14, 14.000001, 30.4, 40.5, 40.6, 500]
    quotes_df = make_df(
        spark, [(at(time), time) for time in quote_times], "time timestamp, x double"
    )
    events_df = make_df(spark, [(at(time),) for time in event_times], "time timestamp")
    assert records(join_as_of(events_df, quotes_df, "time", 10), "time", "quote.x") == [
        (
            at(time),
            max(
                (
                    quote_time
                    for quote_time in quote_times
                    if 0 <= time - quote_time <= 10
                ),
                default=None,
            ),
        )
        for time in event_times
    ]


def test_as_of_join_distributes_skewed_timestamps_across_partitions(sides):
    session = sides[0].sparkSession
    quotes_df = make_df(
        session, [(at(-2), 1.0), (at(0.5), 2.0)], "time timestamp, x double"
    )
    events_df = make_df(
        session, [(at(n % 10 / 10), n) for n in range(3000)], "time timestamp, id int"
    )
    joined_df = join_as_of(events_df, quotes_df, "time", 10, rows_per_lane=100)
    actual = joined_df.select("id", "quote.x", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 1.0 + (n % 10 >= 5)) for n in range(3000)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1000


def test_tiled_join_distributes_key_skewed_on_both_sides(sides):
    left_df = sides[0].filter("id < 400")
    right_df = left_df.withColumnRenamed("id", "other")
    condition = expr("id < other")
    joined_df = tiled_join(left_df, right_df, "key", condition, tile_rows=30)
    assert records(joined_df) == records(
        left_df.join(right_df, "key").filter(condition)
    )
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() == 8
    )
