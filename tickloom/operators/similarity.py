"""Find likely correlated series with locality-sensitive hashing (LSH), avoiding a cross join.

Each series is hashed to the signs of its random projections. The expected fraction of bits on
which two series differ is their angle divided by pi (Charikar, "Similarity Estimation Techniques
from Rounding Algorithms", 2002). Series that match on a whole band of bits are joined, and their
full signatures determine whether the pair is a candidate for an exact check.

Steps present in only one series increase the angle. Each series therefore gets enough bands to
find a match at the minimum overlap its length allows, regardless of the number of series.

Each series has two signatures. The raw signature finds pairs that share a dominant spike. The
damped signature compresses large values to find pairs where one series has a spike at a step
missing from the other, since such a spike does not affect their correlation.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from tickloom.operators.crowds import repartition_for_fanout
from tickloom.operators.joins import salted_join
from tickloom.operators.series import (
    MAX_MATRIX_CELLS,
    PackedSeries,
    assign_block,
    unpack_to_matrix,
)
from tickloom.sources.workspace import checkpoint_df

_SIGNATURE_BITS = 1024
_SIGNATURE_WORD_COLUMNS = [f"word{i}" for i in range(_SIGNATURE_BITS // 64)]
_KEYS_PER_BUCKET = 32
_KEYS_PER_SALT_BUCKET = 2_000
_FALSE_NEGATIVE_RATE = 0.05


def find_candidate_pairs(
    series: PackedSeries,
    min_correlation: float,
    min_common_steps: int,
    min_overlap: float,
    seed: int = 0,
) -> DataFrame:
    """Return distinct pairs key_a < key_b, with length_a and length_b, that may be correlated.

    Common steps must number at least `min_common_steps` and cover `min_overlap` of both series.
    For a pair that only just meets these thresholds and `min_correlation`, the false negative rate
    is at most 5%, provided its series vary as much on the common steps as on the others.
    """
    signatures_df = _compute_signatures(series, seed).filter(
        col("length") >= min_common_steps
    )
    signatures_df = checkpoint_df(repartition_for_fanout(signatures_df, "key"))
    step_count = sum(series.widths.values())
    # As the key count grows, use wider bands to keep buckets small and more bands to keep recall.
    band_width = max(
        2, math.ceil(math.log2(max(series.key_count, 1) / _KEYS_PER_BUCKET))
    )
    collision_prob = (
        1 - math.acos(min_correlation * min_overlap) / math.pi
    ) ** band_width
    masks = _band_masks(
        math.ceil(-math.log(_FALSE_NEGATIVE_RATE) / collision_prob), band_width, seed
    )

    length = col("length")
    # Length of the longest matching series, up to this one's, that can have the minimum overlap.
    max_match_length = least(length, step_count - (1 - min_overlap) * length)
    key_collision_prob = (
        1
        - _expected_hamming_fraction(
            length, max_match_length, min_overlap * length, min_correlation
        )
    ) ** band_width
    key_masks = F.slice(
        masks, 1, ceil(-math.log(_FALSE_NEGATIVE_RATE) / key_collision_prob).cast("int")
    )
    band_bits = (
        expr(f"words.{word} & mask[{i}]")
        for i, word in enumerate(_SIGNATURE_WORD_COLUMNS)
    )
    buckets_df = signatures_df.select(
        "*", posexplode(key_masks).alias("band", "mask")
    ).withColumn("bucket", xxhash64("view", "band", *band_bits))

    def build_join_side(suffix: str) -> DataFrame:
        col_names = ("key", "length", "words")
        return buckets_df.select(
            "bucket", *(col(name).alias(f"{name}_{suffix}") for name in col_names)
        )

    return (
        salted_join(
            build_join_side("a"),
            build_join_side("b"),
            ["bucket"],
            rows_per_lane=_KEYS_PER_SALT_BUCKET,
        )
        .filter(col("key_a") < col("key_b"))
        .filter(_may_correlate(min_correlation, min_overlap, step_count))
        .select("key_a", "key_b", "length_a", "length_b")
        .distinct()
    )


def _may_correlate(
    min_correlation: float, min_overlap: float, step_count: int
) -> Column:
    """Check whether the Hamming distance is plausible for a correlated pair at minimum overlap."""
    length_a = col("length_a")
    length_b = col("length_b")
    min_common_steps = greatest(
        min_overlap * greatest(length_a, length_b), length_a + length_b - step_count
    )
    expected_distance = _SIGNATURE_BITS * _expected_hamming_fraction(
        length_a, length_b, min_common_steps, min_correlation
    )
    five_sigma_margin = 2.5 * math.sqrt(_SIGNATURE_BITS)
    hamming_distance = sum(
        expr(f"bit_count(words_a.{word} ^ words_b.{word})")
        for word in _SIGNATURE_WORD_COLUMNS
    )
    return (hamming_distance <= expected_distance + five_sigma_margin) & (
        min_common_steps <= least(length_a, length_b)
    )


def _expected_hamming_fraction(
    length_a: Column, length_b: Column, common_steps: Column, correlation: float
) -> Column:
    """Return the expected fraction of differing bits, given the correlation on common steps."""
    return acos(correlation * common_steps / sqrt(length_a * length_b)) / math.pi


def _band_masks(band_count: int, band_width: int, seed: int) -> Column:
    rng = np.random.default_rng(seed)
    selected_bits = rng.permuted(
        np.tile(np.arange(_SIGNATURE_BITS) < band_width, (band_count, 1)), axis=1
    )
    masks = np.packbits(selected_bits, axis=1).view(np.int64).tolist()
    return from_json(lit(str(masks)), "array<array<bigint>>")


def _compute_signatures(series: PackedSeries, seed: int) -> DataFrame:
    """Compute the length and signature per key and view, summing projections across slices."""

    def project_group(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _project(table, (seed, group_key[0].as_py() % 2**32))

    @arrow_udf("array<bigint>")
    def pack_sign_bits(slice_projections: pa.Array) -> pa.Array:
        projections = (
            slice_projections.flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, _SIGNATURE_BITS)
        )
        slice_counts = slice_projections.value_lengths().to_numpy()
        totals = np.add.reduceat(projections, np.cumsum(slice_counts) - slice_counts)
        return _to_list_array(np.packbits(totals > 0, axis=1).view(np.int64))

    block_count = (
        1
        + 8 * series.key_count * max(series.widest, _SIGNATURE_BITS) // MAX_MATRIX_CELLS
    )
    return (
        series.slices.withColumn("block", assign_block("key", block_count))
        .groupBy("slice", "block")
        .applyInArrow(
            project_group,
            "key string, view bigint, length bigint, projections array<float>",
        )
        .groupBy("key", "view")
        .agg(
            F.sum("length").alias("length"), collect_list("projections").alias("parts")
        )
        .select("key", "view", "length", pack_sign_bits("parts").alias("words"))
        .withColumn(
            "words",
            struct(
                *(
                    col("words")[i].alias(word)
                    for i, word in enumerate(_SIGNATURE_WORD_COLUMNS)
                )
            ),
        )
    )


def _project(table: pa.Table, seed: tuple[int, int]) -> pa.Table:
    matrix, valid_mask, offsets = unpack_to_matrix(table)
    lengths = valid_mask.sum(axis=1)
    # A step's direction depends only on the seed and its offset, so it is identical across tasks.
    directions = np.random.default_rng(seed).standard_normal(
        (offsets[-1] + 1, _SIGNATURE_BITS)
    )[offsets]

    is_nonzero = matrix != 0
    log_magnitudes = np.log(np.abs(matrix), where=is_nonzero, out=np.zeros_like(matrix))
    geometric_mean = np.exp(
        log_magnitudes.sum(axis=1) / np.maximum(is_nonzero.sum(axis=1), 1)
    )
    damped = np.tanh(matrix / (4 * geometric_mean[:, None]))

    def project_view(view: int, values: np.ndarray) -> pa.Table:
        centred = (values - (values.sum(axis=1) / lengths)[:, None]) * valid_mask
        projections = _to_list_array((centred @ directions).astype(np.float32))
        columns = [table["key"], np.full(len(table), view), lengths, projections]
        return pa.table(columns, ["key", "view", "length", "projections"])

    return pa.concat_tables([project_view(0, matrix), project_view(1, damped)])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
