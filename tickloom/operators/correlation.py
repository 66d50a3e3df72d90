"""Exact Pearson correlations for a given list of pairs of series.

Joining each pair with its two series would replicate a hot key's series once per pair. Instead,
keys are bucketed into blocks and each pair is assigned to the tile of its two blocks. A series is
shuffled once to every tile that needs it, and a skewed key is spread over a whole row of tiles.

A task buffers only the first block of its tile. The second is streamed in small chunks, each series
followed by its pairs, so neither those series nor the pairs are fully materialized in Python.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_first,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    shiftright,
    sqrt,
    stack,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.operators.joins import lookup_join
from tickloom.operators.series import (
    MAX_MATRIX_CELLS,
    PackedSeries,
    assign_block,
    unpack_to_matrix,
)
from tickloom.sources.workspace import checkpoint_with_aggregates

_MOMENTS = ("n", "mean_a", "mean_b", "centred_aa", "centred_bb", "centred_ab")
_SWAPPED_MOMENT_ORDER = [0, 2, 1, 4, 3, 5]
_MAX_PAIRS_PER_TILE = 1_000_000
_MIN_WORK_PER_TILE = 2_000_000
_STREAMED_CELLS = 2**19
_CACHE_CELLS = 2**15
# Replicating a pair to this many slices is cheaper than the two joins needed to prune them.
_FEW_SLICES_THRESHOLD = 3


def correlate(
    series: PackedSeries, pairs: DataFrame, block_count: int | None = None
) -> DataFrame:
    """Add `common_count` and `correlation` to distinct pairs of key_a and key_b.

    Only time steps where both keys have a value are used, and pairs with no overlap are dropped.
    The correlation is null if either series is constant over those steps.
    """
    pairs, [pair_count] = checkpoint_with_aggregates(pairs, count("*"))
    block_count = block_count or _choose_block_count(series, pair_count)
    tiles = _partition_by_tile(series, pairs, block_count)

    schema = StructType(
        [*pairs.schema, *(StructField(name, DoubleType()) for name in _MOMENTS)]
    )
    moments = tiles.mapInArrow(partial(_tile_moments, pairs.columns), schema)
    denom = sqrt(_pooled_comoment("a", "a")) * sqrt(_pooled_comoment("b", "b"))
    correlation = greatest(
        lit(-1.0), least(lit(1.0), _pooled_comoment("a", "b") / denom)
    )
    is_defined = _has_variance("a") & _has_variance("b") & (denom > 0) & ~isnan(denom)
    return moments.groupBy(*pairs.columns).agg(
        F.sum("n").cast("bigint").alias("common_count"),
        when(is_defined, correlation).alias("correlation"),
    )


def _partition_by_tile(
    series: PackedSeries, pairs: DataFrame, block_count: int
) -> DataFrame:
    """Union series and pairs, partition them by tile and slice, and sort into processing order.

    For tile t, buffered series have `place` 2t. Streamed series and pairs have `place` 2t + 1.
    """
    block_a = assign_block("key_a", block_count)
    block_b = assign_block("key_b", block_count)
    low = least(block_a, block_b)
    high = greatest(block_a, block_b)
    place = high * (high + 1) + 2 * low
    buffered_key = when(block_a <= block_b, col("key_a")).otherwise(col("key_b"))
    streamed_key = when(block_a <= block_b, col("key_b")).otherwise(col("key_a"))

    required_keys = pairs.select(
        stack(lit(2), buffered_key, place, streamed_key, place + 1).alias(
            "key", "place"
        )
    )
    pair_rows = _explode_common_slices(pairs, series).withColumns(
        {"key": streamed_key, "place": place + 1}
    )
    tile_count = block_count * (block_count + 1) // 2
    partition_count = tile_count * max(1, len(series.widths))
    partition_id = pmod(
        col("slice") * tile_count + shiftright("place", 1), lit(partition_count)
    )
    return (
        series.copies_for(required_keys, "place")
        .unionByName(pair_rows, allowMissingColumns=True)
        .repartitionById(partition_count, partition_id.cast("int"))
        .sortWithinPartitions("slice", "place", "key", asc_nulls_first("key_a"))
    )


def _explode_common_slices(pairs: DataFrame, series: PackedSeries) -> DataFrame:
    """Explode each pair into one row per `slice` in which both of its keys may have values."""
    if len(series.widths) <= _FEW_SLICES_THRESHOLD:
        all_slices = lit(list(series.widths)).cast("array<bigint>")
        return pairs.withColumn("slice", explode(all_slices))
    slices_by_key = series.slices.groupBy("key").agg(collect_list("slice"))
    joined = pairs
    for side in "ab":
        joined = lookup_join(
            joined, slices_by_key.toDF(f"key_{side}", f"slices_{side}"), [f"key_{side}"]
        )
    common_slices = array_intersect("slices_a", "slices_b")
    return joined.select(*pairs.columns, explode(common_slices).alias("slice"))


def _choose_block_count(series: PackedSeries, pair_count: int) -> int:
    """Return the smallest block count that keeps every core busy and fits each tile in memory."""
    cores = series.slices.sparkSession.sparkContext.defaultParallelism
    tiles_for_parallelism = min(
        4 * cores, pair_count * series.widest / _MIN_WORK_PER_TILE
    )
    tile_count = max(tiles_for_parallelism, pair_count / _MAX_PAIRS_PER_TILE)
    blocks_for_memory = 2 * series.key_count * series.widest / MAX_MATRIX_CELLS
    return math.ceil(max(1, math.sqrt(2 * tile_count) - 1, blocks_for_memory))


def _pooled_comoment(x: str, y: str) -> Column:
    """Sum centred products over all slices by combining within-slice and between-slice terms."""
    n = col("n")
    mean_x = col(f"mean_{x}")
    mean_y = col(f"mean_{y}")
    between = F.sum(n * mean_x * mean_y) - F.sum(n * mean_x) * F.sum(
        n * mean_y
    ) / F.sum(n)
    means_differ = (F.min(mean_x) < F.max(mean_x)) & (F.min(mean_y) < F.max(mean_y))
    return F.sum(f"centred_{x}{y}") + when(means_differ, between).otherwise(0.0)


def _has_variance(x: str) -> Column:
    return (F.sum(f"centred_{x}{x}") > 0) | (F.min(f"mean_{x}") < F.max(f"mean_{x}"))


class _Block(NamedTuple):
    keys: pa.Array
    matrix: np.ndarray
    present: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, record_batches: Iterable[pa.RecordBatch], offsets: np.ndarray | None = None
    ) -> "_Block":
        table = pa.Table.from_batches(record_batches)
        return cls(
            pa.concat_arrays(table["key"].chunks), *unpack_to_matrix(table, offsets)
        )


def _tile_moments(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each pair's `names` columns and per-slice moments from `_partition_by_tile` output."""

    def get_group_key(batch: pa.RecordBatch) -> tuple[int, int]:
        return batch["slice"][0].as_py(), batch["place"][0].as_py()

    buffered = expected_group_key = None
    for (slice_id, place), group in groupby(
        _split_by_slice_and_place(batches), get_group_key
    ):
        if place % 2 == 0:
            buffered = _Block.of(group)
            expected_group_key = (slice_id, place + 1)
        elif (slice_id, place) == expected_group_key:
            yield from _stream_pair_moments(buffered, group, names)
            buffered = None


def _split_by_slice_and_place(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changes = np.diff(batch["slice"].to_numpy()) | np.diff(
            batch["place"].to_numpy()
        )
        bounds = [0, *np.flatnonzero(changes) + 1, len(batch)]
        yield from (
            batch[start:stop] for start, stop in pairwise(bounds) if start < stop
        )


def _stream_pair_moments(
    buffered: _Block, record_batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield pair moments in chunks, carrying over the last series as its pairs may span chunks."""
    chunk_size = max(1, _STREAMED_CELLS // len(buffered.offsets))
    carryover = []
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in record_batches
        for start in range(0, len(batch), chunk_size)
    ):
        series = pa.concat_batches(
            [*carryover, chunk.filter(chunk["values"].is_valid())]
        )
        carryover = [series[-1:]]
        pairs = chunk.select([*names, "key"]).filter(chunk["values"].is_null())
        if len(series) and len(pairs):
            yield _pair_moments(pairs, buffered, _Block.of([series], buffered.offsets))


def _pair_moments(
    pairs: pa.RecordBatch, buffered: _Block, streamed: _Block
) -> pa.RecordBatch:
    is_a_streamed = pc.equal(pairs["key_a"], pairs["key"])
    buffered_idx = pc.index_in(
        pc.if_else(is_a_streamed, pairs["key_b"], pairs["key_a"]), buffered.keys
    )
    streamed_idx = pc.index_in(pairs["key"], streamed.keys)
    is_matched = pc.and_(buffered_idx.is_valid(), streamed_idx.is_valid())
    buffered_idx, streamed_idx, is_a_streamed = (
        np.asarray(column.filter(is_matched))
        for column in (buffered_idx, streamed_idx, is_a_streamed)
    )
    moments = np.zeros((len(_MOMENTS), len(buffered_idx)))
    batch_size = max(1, _CACHE_CELLS // len(buffered.offsets))
    for start in range(0, len(buffered_idx), batch_size):
        batch = slice(start, start + batch_size)
        i, j = buffered_idx[batch], streamed_idx[batch]
        common_mask = buffered.present[i] & streamed.present[j]
        moments[:, batch] = _moments(
            buffered.matrix[i], streamed.matrix[j], common_mask
        )
    result = pairs.drop_columns("key").filter(is_matched)
    for name, column in zip(
        _MOMENTS, np.where(is_a_streamed, moments[_SWAPPED_MOMENT_ORDER], moments)
    ):
        result = result.append_column(name, pa.array(column))
    return result.filter(pa.array(moments[0] > 0))


def _moments(
    a: np.ndarray, b: np.ndarray, common_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the count, means and co-moments of each pair over its common time steps.

    Each series is shifted by its first common value, so a constant one has exactly zero variance.
    """
    n = common_mask.sum(axis=1)
    first_idx = np.arange(len(a)), common_mask.argmax(axis=1)
    origin_a, origin_b = a[first_idx], b[first_idx]
    a, b = (a - origin_a[:, None]) * common_mask, (b - origin_b[:, None]) * common_mask
    shift_a, shift_b = (side.sum(axis=1) / np.maximum(n, 1) for side in (a, b))
    return (
        n,
        origin_a + shift_a,
        origin_b + shift_b,
        np.einsum("ij,ij->i", a, a) - n * shift_a * shift_a,
        np.einsum("ij,ij->i", b, b) - n * shift_b * shift_b,
        np.einsum("ij,ij->i", a, b) - n * shift_a * shift_b,
    )
