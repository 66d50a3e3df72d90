"""Numeric series packed into bounded-length arrays for vectorized operators."""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.sources.workspace import checkpoint_with_aggregates

# One week of minutes.
STEPS_PER_SLICE = 10_080

# Maximum number of doubles a task unpacks into one matrix (128 MB).
MAX_MATRIX_CELLS = 2**24

# Unpack rows in small batches because their cell indices use more memory than their values.
_ROWS_PER_CHUNK = 128


@dataclass(frozen=True)
class PackedSeries:
    """Series stored as one row per key and slice, with `offsets` and `values` array columns.

    The arrays are sorted by step and bounded by the slice size, regardless of history length.
    `key_count` is an estimate used to size the workload.
    """

    slices: DataFrame
    key_count: int

    @classmethod
    def of(
        cls, points_df: DataFrame, steps_per_slice: int = STEPS_PER_SLICE
    ) -> "PackedSeries":
        """Pack (key, step, value) rows. Steps must be integers unique per key, and values finite."""
        offset = pmod("step", lit(steps_per_slice)).cast("int").alias("offset")
        packed_df = (
            points_df.toDF("key", "step", "value")
            .groupBy("key", floor(col("step") / steps_per_slice).alias("slice"))
            .agg(sort_array(collect_list(struct(offset, "value"))).alias("points"))
            .select("key", "slice", "points.offset", "points.value")
            .toDF("key", "slice", "offsets", "values")
        )
        slices_df, [key_count] = checkpoint_with_aggregates(
            packed_df, approx_count_distinct("key")
        )
        return cls(slices_df, key_count)

    @cached_property
    def widths(self) -> dict[int, int]:
        """The number of distinct steps in each slice, across all keys."""
        steps_df = self.slices.select("slice", explode("offsets").alias("offset"))
        return dict(
            steps_df.groupBy("slice").agg(size(collect_set("offset"))).collect()
        )

    @property
    def widest(self) -> int:
        return max(self.widths.values(), default=1)

    def lengths(self) -> DataFrame:
        """Return the number of values per `key` as `length`."""
        return self.slices.groupBy("key").agg(F.sum(size("values")).alias("length"))

    def copies_for(self, assignments_df: DataFrame, group_col: str) -> DataFrame:
        """Replicate the slices of each `key` in `assignments_df` once per distinct `group_col`."""
        key_groups_df = (
            assignments_df.select("key", group_col)
            .distinct()
            .groupBy("key")
            .agg(collect_list(group_col))
        )
        joined_df = self.slices.join(key_groups_df.toDF("key", group_col), "key")
        return joined_df.withColumn(group_col, explode(group_col))


def assign_block(key_col: str, block_count: int) -> Column:
    """Hash keys evenly into `block_count` blocks."""
    return pmod(xxhash64(key_col), lit(block_count))


def unpack_to_matrix(
    table: pa.Table, offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack one slice's rows into a zero-filled matrix, a validity mask and column offsets.

    Columns correspond to `offsets`, which must be ascending and defaults to all offsets present.
    """
    batches = table.to_batches(_ROWS_PER_CHUNK)
    if offsets is None:
        counts = (
            np.bincount(batch["offsets"].flatten().to_numpy()) for batch in batches
        )
        offsets = reduce(np.union1d, map(np.flatnonzero, counts))
    # Values at any other offset go to an extra last column, which is dropped on return.
    offset_to_column = np.full(offsets[-1] + 2, len(offsets))
    offset_to_column[offsets] = np.arange(len(offsets))
    matrix = np.zeros((len(table), len(offsets) + 1))
    valid_mask = np.zeros(matrix.shape, bool)
    for start_row, batch in zip(accumulate(map(len, batches), initial=0), batches):
        offset_lists = batch["offsets"]
        cell_indices = (
            np.repeat(
                start_row + np.arange(len(batch)),
                offset_lists.value_lengths().to_numpy(),
            ),
            offset_to_column.take(offset_lists.flatten().to_numpy(), mode="clip"),
        )
        matrix[cell_indices] = batch["values"].flatten().to_numpy()
        valid_mask[cell_indices] = True
    return matrix[:, :-1], valid_mask[:, :-1], offsets
