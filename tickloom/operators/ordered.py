"""Window functions over long or skewed series.

`Window.partitionBy(key).orderBy(time)` sorts all rows of a key in one task. These operators split
a series into slices instead and give each slice the context it needs from the others: replicated
boundary rows for bounded frames, or one summary row for unbounded frames.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)
from tickloom.sources.workspace import checkpoint_df

AggregateFn = Callable[[str], Column]

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_BITS = 33


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
    slice_seconds: int = DAY,
) -> DataFrame:
    """Add window columns that look at most `back` seconds back and `ahead` seconds ahead.

    `build_columns` receives a per-key window ordered by time; use `seconds_range` to set its frame.
    Rows near a slice boundary are replicated into the adjacent slice, so one shuffle suffices.
    """
    epoch_seconds = unix_seconds(time_col)
    target_slices = sequence(
        floor((epoch_seconds - ahead) / slice_seconds),
        floor((epoch_seconds + back) / slice_seconds),
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("_micros")
    return (
        df.select(
            "*",
            explode(target_slices).alias("_slice"),
            unix_micros(time_col).alias("_micros"),
        )
        .withColumns(dict(build_columns(window)))
        .filter(col("_slice") == period_index(time_col, slice_seconds))
        .drop("_slice", "_micros")
    )


def seconds_range(window: WindowSpec, start: int, end: int) -> WindowSpec:
    """Frame a `with_bounded_window` window from `start` to `end` seconds after the current row."""
    return window.rangeBetween(start * MICROS_PER_SECOND, end * MICROS_PER_SECOND)


def with_previous_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    """Add `previous`: time and values of the key's preceding row, if within `max_gap_seconds`."""

    def build_lag_column(window: WindowSpec) -> dict[str, Column]:
        return {"previous": lag(struct(time_col, *value_cols)).over(window)}

    is_within_gap = (
        micros_between(f"previous.{time_col}", time_col)
        <= max_gap_seconds * MICROS_PER_SECOND
    )
    lag_df = with_bounded_window(
        df, keys, time_col, build_lag_column, back=max_gap_seconds
    )
    return lag_df.withColumn("previous", when(is_within_gap, col("previous")))


def with_next_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    """Add `next`: time and values of the key's following row, if within `max_gap_seconds`."""

    def build_lead_column(window: WindowSpec) -> dict[str, Column]:
        return {"next": lead(struct(time_col, *value_cols)).over(window)}

    is_within_gap = (
        micros_between(time_col, f"next.{time_col}")
        <= max_gap_seconds * MICROS_PER_SECOND
    )
    lead_df = with_bounded_window(
        df, keys, time_col, build_lead_column, ahead=max_gap_seconds
    )
    return lead_df.withColumn("next", when(is_within_gap, col("next")))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add `previous`: `order_col` and values of the key's preceding row, with unbounded lookback.

    `order_col` must be unique within a key, and `slice_by` must be non-decreasing in that order.
    Each slice's last row is copied to the start of the key's next slice.
    """
    sliced_df = df.withColumn("_slice", slice_by)
    next_slice = lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            F.max(order_col).alias(order_col),
            *(max_by(name, order_col).alias(name) for name in value_cols),
        )
        .withColumn("_slice", next_slice)
        .filter(col("_slice").isNotNull())
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    return (
        sliced_df.withColumn("_own", lit(True))
        .unionByName(boundary_df, allowMissingColumns=True)
        .withColumn("previous", lag(struct(order_col, *value_cols)).over(window))
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregations: Mapping[str, tuple[AggregateFn, Column]],
    slice_by: Column,
) -> DataFrame:
    """Add running aggregates over all preceding rows of each key; null for the key's first row.

    `aggregations` maps each new column to `F.max`, `F.min` or `F.sum` and the value to aggregate.
    `order_col` must be unique within a key, and `slice_by` must be non-decreasing in that order.
    A summary row aggregating all earlier slices is prepended to each slice.
    """

    def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(_preceding_rows_frame(window))
            for name, (agg_fn, _) in aggregations.items()
        }

    input_exprs = {name: expr for name, (_, expr) in aggregations.items()}
    sliced_df = df.withColumns({"_slice": slice_by, "_own": lit(True), **input_exprs})
    prefix_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
        .withColumns(build_running_aggs(Window.partitionBy(*keys).orderBy("_slice")))
    )
    return (
        sliced_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumns(
            build_running_aggs(
                Window.partitionBy(*keys, "_slice").orderBy("_own", order_col)
            )
        )
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_balanced_slices(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition by a unique sort key into similar-sized slices, when time cannot split rows.

    The result is checkpointed because recomputing it could change the partition boundaries.
    """
    return checkpoint_df(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id())
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a task sends at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def global_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows overall, ranked from 1. Only those rows go to a single partition."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def with_global_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort all rows and number them from 1 by adding partition offsets to local row indexes.

    The sorted rows are checkpointed because a second sort could partition them differently.
    """
    indexed_df = checkpoint_df(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_task", shiftright("_id", _ROW_BITS))
    partition_offset = coalesce(
        F.sum("count").over(_preceding_rows_frame(Window.orderBy("_task"))), lit(0)
    )
    offsets_df = (
        indexed_df.groupBy("_task")
        .count()
        .select("_task", partition_offset.alias("_before"))
    )
    row_number = col("_before") + col("_id").bitwiseAND(2**_ROW_BITS - 1) + 1
    return indexed_df.join(broadcast(offsets_df), "_task").select(
        row_number.alias(output_col), *df.columns
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
