"""Per-line summaries for similarity join filters, built using only DataFrame functions.

The filters operate on words hashed to 32-bit tokens. Collisions can only cause false positives.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    call_function,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    posexplode,
    regexp_replace,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.line_filters import HOT_TOKEN_THRESHOLD, EXTRA_SHIFT
from tickloom.llm.tables import materialize
from tickloom.session import fallback_settings

_OTHER_WHITESPACE = "\t\x0b\x0c\r"

# At this many tokens or more, a 64-bit bitmap no longer rejects most dissimilar pairs.
_LONG_THRESHOLD = 60

# Every word updates a count, so keep all counts in the aggregation's vectorized fast hash map.
_COUNT_AGG_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


@dataclass(frozen=True)
class TokenOrder:
    """One-to-one mapping from word hashes to tokens that sort by ascending frequency.

    The top `bits` of a hash identify its bucket. XOR with the bucket's entry in `masks` replaces
    them with its frequency rank. Tokens below `frequent_from` occur in at most HOT_TOKEN_THRESHOLD
    lines.
    """

    bits: int
    masks: np.ndarray
    frequent_from: int

    @classmethod
    def of(cls, lines: DataFrame, bits: int) -> Self:
        counts = _bucket_counts(lines, bits)
        ranks = np.argsort(np.argsort(counts, kind="stable")) - len(counts) // 2
        masks = (ranks ^ np.arange(len(counts))) << (32 - bits)
        first_frequent = int((counts <= HOT_TOKEN_THRESHOLD).sum()) - len(counts) // 2
        return cls(bits, masks.astype(np.int32), first_frequent << (32 - bits))


def split_normalized_lines(text: Column) -> Column:
    """Split text into lines, replacing other ASCII whitespace with spaces.

    This lets tokenization split on a single character, which is by far the fastest option.
    """
    needs_normalizing = reduce(or_, (text.contains(char) for char in _OTHER_WHITESPACE))
    normalized = when(
        needs_normalizing, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(text)
    return split(normalized, "\n")


@contextmanager
def hashed_lines(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame of each non-blank line's `place`, `digest` and distinct words' `hashes`.

    It is persisted to executor disk until the context exits, so texts are tokenized only once.
    """
    words = array_except(split("text", " "), array(lit("")))
    lines = texts.select(
        "key", posexplode(split_normalized_lines(col("text"))).alias("number", "text")
    )
    hashed = lines.select(
        struct("key", "number").alias("place"),
        xxhash64("text").alias("digest"),
        transform(words, lambda word: F.hash(word)).alias("hashes"),
    )
    try:
        yield hashed.persist(StorageLevel.DISK_ONLY).filter(array_size("hashes") > 0)
    finally:
        hashed.unpersist(blocking=True)


def line_summaries(
    lines: DataFrame, token_order: TokenOrder, threshold: Fraction
) -> DataFrame:
    """Compute each hashed line's `size`, bitmaps and `prefix` of rarest tokens.

    Each token toggles one bit of the 64-bit `all_bits`, so Hamming distance is a lower bound on the
    number of differing tokens. Long lines also get `half_bits`, which covers half the hash space.
    """

    def to_token(word_hash: Column) -> Column:
        mask = get("masks", shiftrightunsigned(word_hash, 32 - token_order.bits))
        # The mask is never null, but arrays with a non-nullable element type sort faster.
        return word_hash.bitwiseXOR(coalesce(mask, lit(0)))

    def toggle_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), word_hash)
        )

    def toggle_bit_if_negative(bitmap: Column, word_hash: Column) -> Column:
        return call_function("if", word_hash < 0, toggle_bit(bitmap, word_hash), bitmap)

    masks = pa.table(
        {
            "masks": pa.ListArray.from_arrays(
                [0, len(token_order.masks)], token_order.masks
            )
        }
    )
    size = array_size("hashes").cast("bigint")
    empty_bitmap = lit(0).cast("bigint")
    missing_numerator = size * (threshold.denominator - threshold.numerator)
    max_missing = call_function("div", missing_numerator, lit(threshold.denominator))
    prefix_length = least(size, max_missing + 1 + shiftright(size, EXTRA_SHIFT))
    half_bits = when(
        size >= _LONG_THRESHOLD,
        aggregate("hashes", empty_bitmap, toggle_bit_if_negative),
    )
    # Spark inlines a column that is referenced only once, so the masks are not copied per row.
    return lines.withColumn(
        "masks", lines.sparkSession.createDataFrame(masks).scalar()
    ).select(
        "place",
        size.alias("size"),
        aggregate("hashes", empty_bitmap, toggle_bit).alias("all_bits"),
        half_bits.alias("half_bits"),
        F.slice(sort_array(transform("hashes", to_token)), 1, prefix_length).alias(
            "prefix"
        ),
    )


def _bucket_counts(lines: DataFrame, bits: int) -> np.ndarray:
    """Count the word hashes of all lines in each of 2**bits buckets."""
    bucket = shiftrightunsigned("hash", 32 - bits).alias("bucket")
    # Each task shuffles a count for nearly every bucket regardless of input size, so use one per core.
    coalesced = lines.coalesce(lines.sparkSession.sparkContext.defaultParallelism)
    by_bucket = coalesced.select(explode("hashes").alias("hash")).groupBy(bucket)
    with fallback_settings(lines.sparkSession, _COUNT_AGG_SETTINGS):
        sparse_counts = materialize(by_bucket.count()).toArrow()
    counts = np.zeros(2**bits, np.int64)
    counts[sparse_counts["bucket"].to_numpy()] = sparse_counts["count"].to_numpy()
    return counts
