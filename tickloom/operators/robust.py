"""Exact outlier statistics per group: medians and sigma clipping.

Both need several passes over a group. Groups up to a size limit are processed within one task
after a single shuffle. Larger groups are never collected into one task; each pass is a distributed
aggregation. Both paths give the same results. Keys must not be null and values must be finite.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    stddev_pop,
)

from tickloom.operators.crowds import MAX_GROUP_ROWS, split_by_group_size
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import checkpoint_df

_CLIP_RESULT_TYPES = {
    "kept_count": "bigint",
    "removed_count": "bigint",
    "pass_count": "int",
    "mean": "double",
    "least": "double",
    "greatest": "double",
}


def with_median_and_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the group `median`, each row's absolute `distance` from it and `median_distance` (MAD)."""
    small_df, large_df, largest_group_size, _ = split_by_group_size(
        df, keys, max_group_rows
    )
    distance = F.abs(col(value_col) - col("median"))
    group_window = Window.partitionBy(*keys)
    result_df = (
        small_df.withColumn("median", percentile(value_col, 0.5).over(group_window))
        .withColumn("distance", distance)
        .withColumn("median_distance", percentile("distance", 0.5).over(group_window))
    )
    if large_df is None:
        return result_df

    def with_median(input_df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        medians_df = _large_group_medians(
            input_df,
            keys,
            input_col,
            max(1000, 8 * largest_group_size // max_group_rows),
        )
        return lookup_join(
            input_df, medians_df.withColumnRenamed("_median", output_col), keys
        )

    large_df = with_median(checkpoint_df(large_df), value_col, "median").withColumn(
        "distance", distance
    )
    return result_df.unionByName(with_median(large_df, "distance", "median_distance"))


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    rel_tol: float = 1e-9,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, then summarize the rest.

    Each pass removes values farther from the mean than `sigmas` population standard deviations
    plus `rel_tol` times the absolute mean; the tolerance avoids flagging rounding error.
    Returns kept_count, removed_count, pass_count (passes that removed at least one value) and
    the mean, least and greatest of the remaining values for each group.
    """
    if sigmas < 1:
        raise ValueError("fewer than one standard deviation could remove a whole group")
    small_df, large_df, *_ = split_by_group_size(
        df.select(*keys, value_col), keys, max_group_rows
    )

    @arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _CLIP_RESULT_TYPES.items())
    )
    def clip_groups(groups: pa.Array) -> pa.Array:
        values = groups.flatten().to_numpy()
        group_sizes = groups.value_lengths().to_numpy()
        return pa.StructArray.from_arrays(
            _clip(values, group_sizes, sigmas, rel_tol), list(_CLIP_RESULT_TYPES)
        )

    clipped_df = small_df.groupBy(*keys).agg(collect_list(value_col).alias("_values"))
    clipped_df = clipped_df.select(*keys, inline(array(clip_groups("_values"))))
    if large_df is None:
        return clipped_df
    return clipped_df.unionByName(
        _clip_large_groups(checkpoint_df(large_df), keys, value_col, sigmas, rel_tol)
    )


def _large_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int
) -> DataFrame:
    """Compute exact group medians in two aggregation passes.

    A quantile sketch gives bounds guaranteed to contain the median. Clamping values to these
    bounds preserves the median and leaves at most a fraction 8/accuracy of them distinct.
    """
    margin = 3 / accuracy
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bounds"
        )
    )
    clamped = least(greatest(value_col, col("_bounds")[0]), col("_bounds")[1])
    counts_df = (
        lookup_join(df, bounds_df, keys)
        .groupBy(*keys, clamped.alias("_clamped"))
        .count()
    )
    return counts_df.groupBy(*keys).agg(
        percentile("_clamped", 0.5, col("count")).alias("_median")
    )


def _clip(
    values: np.ndarray, group_sizes: np.ndarray, sigmas: float, rel_tol: float
) -> list[np.ndarray]:
    """Apply vectorized sigma clipping to the groups concatenated in `values`."""
    group_sizes = group_sizes.astype(np.int64)
    kept_counts = group_sizes
    pass_counts = np.zeros(len(group_sizes), np.int32)
    while True:
        offsets = np.cumsum(kept_counts) - kept_counts
        mean = np.add.reduceat(values, offsets) / kept_counts
        distance = np.abs(values - np.repeat(mean, kept_counts))
        stddev = np.sqrt(np.add.reduceat(distance**2, offsets) / kept_counts)
        is_outlier = distance > np.repeat(
            sigmas * stddev + rel_tol * np.abs(mean), kept_counts
        )
        if not is_outlier.any():
            min_max = [
                np.minimum.reduceat(values, offsets),
                np.maximum.reduceat(values, offsets),
            ]
            return [kept_counts, group_sizes - kept_counts, pass_counts, mean, *min_max]
        removed_counts = np.add.reduceat(is_outlier.astype(np.int64), offsets)
        values = values[~is_outlier]
        kept_counts = kept_counts - removed_counts
        pass_counts += removed_counts > 0


def _clip_large_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float, rel_tol: float
) -> DataFrame:
    """Sigma-clip large groups using distributed aggregations.

    The remaining values always form an interval, so each pass needs only one state row per group.
    """
    summary_aggs = (
        count(value_col).alias("kept_count"),
        avg(value_col).alias("mean"),
        stddev_pop(value_col).alias("deviation"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    threshold = sigmas * col("deviation") + rel_tol * F.abs("mean")
    is_inlier = col(value_col).between(col("least"), col("greatest")) & (
        F.abs(col(value_col) - col("mean")) <= threshold
    )
    had_outliers = col("kept_count") < col("kept_before")

    active_df = df.groupBy(*keys).agg(count(value_col).alias("size"), *summary_aggs)
    converged_dfs = []
    while True:
        stats_df = checkpoint_df(
            lookup_join(df, active_df, keys)
            .filter(is_inlier)
            .groupBy(*keys, "size", col("kept_count").alias("kept_before"))
            .agg(*summary_aggs)
        )
        converged_dfs.append(
            stats_df.filter(~had_outliers).withColumn(
                "pass_count", lit(len(converged_dfs))
            )
        )
        active_df = stats_df.filter(had_outliers).drop("kept_before")
        if active_df.isEmpty():
            break
    result_df = reduce(DataFrame.unionByName, converged_dfs)
    return result_df.withColumn(
        "removed_count", col("size") - col("kept_count")
    ).select(*keys, *_CLIP_RESULT_TYPES)
