"""Limit task size by isolating oversized groups and repartitioning."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.operators.joins import lookup_join

MAX_GROUP_ROWS = 1_000_000
ROWS_PER_TASK = 500_000


class GroupSizeSplit(NamedTuple):
    """The result of splitting a DataFrame by group size.

    `ordinary` holds the groups within the limit, and `crowded` the oversized groups (None if there
    are none). `largest` is the maximum group size and `total` is the row count across all groups.
    """

    ordinary: DataFrame
    crowded: DataFrame | None
    largest: int
    total: int


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group. Only partial counts are shuffled."""
    return _max_and_total_group_size(df, keys)[0]


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_GROUP_ROWS
) -> GroupSizeSplit:
    """Separate groups with more than `limit` rows from the rest. Keys must not be null."""
    max_size, total_rows = _max_and_total_group_size(df, keys)
    if max_size <= limit:
        return GroupSizeSplit(df, None, max_size, total_rows)
    hot_keys = (
        df.groupBy(*keys).agg(count("*").alias("_size")).filter(col("_size") > limit)
    )
    joined = lookup_join(df, hot_keys, keys, "left")
    within_limit = col("_size").isNull()
    regular, oversized = (
        joined.filter(cond).select(*df.columns)
        for cond in (within_limit, ~within_limit)
    )
    return GroupSizeSplit(regular, oversized, max_size, total_rows)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, targeting ROWS_PER_TASK rows each and at least one partition per core.

    By default, Spark never uses more than the session's configured number of shuffle partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(row_count / ROWS_PER_TASK)), *keys)


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all shuffle partitions before a step that multiplies rows.

    Otherwise, Spark would coalesce the input into a few partitions based on its pre-fanout size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _max_and_total_group_size(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    max_size, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_size or 0, total_rows or 0
