"""Count total and peak concurrent threshold exceedances for groups of series.

Joining groups to their members' values would produce one row per group and value, a row explosion
when a long series belongs to many groups. Instead, groups are bucketed into blocks, each series is
shuffled once per block that needs it, and exceedances are counted on arrays within each block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_if,
    explode,
    size,
    struct,
)

from tickloom.operators.joins import lookup_join
from tickloom.operators.series import (
    MAX_MATRIX_CELLS,
    STEPS_PER_SLICE,
    PackedSeries,
    assign_block,
)

_COUNT_COLUMNS = ["group", "slice", "total", "peak", "offset"]
_MAX_MEMBERS_PER_BLOCK = 1_000_000


def count_exceedances(
    points: DataFrame, groups: DataFrame, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Return total, key_count, peak and the earliest peak_step for each group exceeding its limit.

    `points` is the input to `PackedSeries.of`. `groups` has a unique integer `group`, its `limit`
    and an array of distinct `keys`. Each task holds at most about `max_cells` values in memory.
    """
    group_size = size("keys")
    member_count, max_size = (
        n or 1 for n in groups.agg(F.sum(group_size), F.max(group_size)).first()
    )
    steps_per_slice = max(1, min(STEPS_PER_SLICE, max_cells // max_size))
    series = PackedSeries.of(points, steps_per_slice)
    max_slice_length = series.slices.agg(F.max(size("values"))).first()[0] or 1
    block_count = max(
        groups.sparkSession.sparkContext.defaultParallelism,
        math.ceil(
            member_count / min(max_cells / max_slice_length, _MAX_MEMBERS_PER_BLOCK)
        ),
    )

    slice_maxima = series.slices.groupBy("key").agg(
        collect_list(struct("slice", array_max("values").alias("high"))).alias("highs")
    )
    members = groups.select("group", "limit", explode("keys").alias("key"))
    members = lookup_join(members, slice_maxima, ["key"]).select(
        *members.columns,
        assign_block("group", block_count).alias("block"),
        F.filter("highs", lambda x: x["high"] > col("limit"))["slice"].alias("slices"),
    )
    slice_counts = (
        members.select(
            "block", explode("slices").alias("slice"), "group", "limit", "key"
        )
        .groupBy("block", "slice")
        .cogroup(series.copies_for(members, "block").groupBy("block", "slice"))
        .applyInArrow(
            _count_in_block, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        )
    )
    negated_step = (-col("slice") * steps_per_slice - col("offset")).alias("earliness")
    totals = slice_counts.groupBy("group").agg(
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
        (-F.max(struct("peak", negated_step))["earliness"]).alias("peak_step"),
    )
    key_counts = members.groupBy("group").agg(
        count_if(size("slices") > 0).alias("key_count")
    )
    return totals.join(key_counts, "group")


def _count_in_block(members: pa.Table, rows: pa.Table) -> pa.Table:
    counts = []
    if len(members):
        offsets, values = (rows[name].to_numpy() for name in ("offsets", "values"))
        members = members.append_column("row", pc.index_in(members["key"], rows["key"]))
        groups = members.group_by(["group", "slice", "limit"]).aggregate(
            [("row", "list")]
        )
        for group in groups.to_pylist():
            exceedances = [
                offsets[row][values[row] > group["limit"]] for row in group["row_list"]
            ]
            step_counts = np.bincount(np.concatenate(exceedances))
            total = sum(map(len, exceedances))
            peak_offset = step_counts.argmax()
            counts.append(
                (
                    group["group"],
                    group["slice"],
                    total,
                    step_counts[peak_offset],
                    peak_offset,
                )
            )
    return pa.table(
        list(np.array(counts, np.int64).reshape(-1, len(_COUNT_COLUMNS)).T),
        _COUNT_COLUMNS,
    )
