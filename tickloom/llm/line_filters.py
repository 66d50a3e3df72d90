"""Partition-local prefix extraction and candidate filtering for line deduplication.

The filters operate on 32-bit word hashes. Collisions can only cause false positives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    slice_by_size,
    lengths_to_positions,
    row_sums,
)
from tickloom.llm.batches import CHUNK_BYTES, byte_lengths
from tickloom.llm.words import Words

SUMMARY_SCHEMA = """
    number int, digest bigint, size bigint, low_bits bigint, high_bits bigint,
    prefix array<int>, rare_count bigint
"""

# Long lines often share a rare token by chance, so require one extra shared token per 2**7 tokens.
EXTRA_SHIFT = 7

# Maximum lines per token that one task compares. Tokens with more are deferred to a tiled join.
HOT_TOKEN_THRESHOLD = 2**12

_CLASSES_PER_DOUBLING = 4
_RARE_DOUBLINGS = 5

# Each rare token posting is packed into one bigint for shuffling and sorting. Lines longer than
# _MAX_SIZE are treated as having no rare tokens.
POSTING_SORT_KEY = "shiftleft(bigint(token), 32) + shiftleft(size, 16) + rank"
_MAX_SIZE = 2**16 - 1


def meets_jaccard_threshold[T](overlap: T, total: T, threshold: Fraction) -> T:
    """Check the Jaccard threshold given two sets' overlap and summed sizes, as arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total * threshold.numerator
    )


def bucket_counts(batches: Iterator[pa.RecordBatch], num_buckets: int) -> np.ndarray:
    """Count word occurrences per hash bucket across all batches."""
    counts = np.zeros(num_buckets, np.int64)
    for texts in (batch["text"] for batch in batches):
        for row_slice in slice_by_size(byte_lengths(texts), CHUNK_BYTES):
            np.add.at(
                counts,
                _bucket_indices(Words.split(texts[row_slice]).hashes(), num_buckets),
                1,
            )
    return counts


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(counts, 1)) * _CLASSES_PER_DOUBLING).astype(
        np.uint8
    )


def max_rare_class(classes: np.ndarray) -> int:
    """Return the highest frequency class for which one task can handle all of a token's lines.

    In a large corpus every bucket has a high count, so the cutoff scales with the median bucket. A
    rare token's count is at most the larger of HOT_TOKEN_THRESHOLD and 2**_RARE_DOUBLINGS times the
    median, a tiny fraction of the total.
    """
    median_cutoff = int(np.median(classes)) + _RARE_DOUBLINGS * _CLASSES_PER_DOUBLING
    return max(int(frequency_classes(np.array(HOT_TOKEN_THRESHOLD))), median_cutoff)


def summarize_lines(
    classes: np.ndarray, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map `key` and `text` rows to the key and SUMMARY_SCHEMA fields of each non-blank line."""
    rare_cutoff = max_rare_class(classes)
    for batch in batches:
        split_texts = pc.split_pattern(batch["text"], "\n")
        keys = batch["key"].take(pc.list_parent_indices(split_texts))
        line_numbers = lengths_to_positions(
            split_texts.value_lengths().to_numpy()
        ).astype(np.int32)
        lines = pa.record_batch(
            {"key": keys, "number": line_numbers, "text": split_texts.flatten()}
        )
        lines = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["text"]), ""))
        for chunk in (
            lines[row_slice]
            for row_slice in slice_by_size(byte_lengths(lines["text"]), CHUNK_BYTES)
        ):
            summary = _summarize(chunk["text"], classes, rare_cutoff, threshold)
            yield pa.record_batch(
                {"key": chunk["key"], "number": chunk["number"], **summary}
            )


def filter_candidate_postings(
    threshold: Fraction,
    batches: Iterator[pa.RecordBatch],
    crowd: int = HOT_TOKEN_THRESHOLD,
) -> Iterator[pa.RecordBatch]:
    """Yield the `line` and `rank` of each posting in a pair that passes the filters.

    Input must be sorted by POSTING_SORT_KEY. Hot tokens (more than `crowd` rows) bypass the filters,
    and only enough rows to detect a hot token are buffered between batches.
    """
    pending = []
    for batch in batches:
        postings = pa.concat_batches([*pending, batch])
        tokens = postings["posting"].to_numpy() >> 32
        last_token_start = int(np.searchsorted(tokens, tokens[-1]))
        pending_start = max(last_token_start, len(postings) - crowd - 1)
        pending = [postings[pending_start:]]
        yield _match_postings(postings[:last_token_start], threshold, crowd)
        yield _match_postings(
            postings[last_token_start:pending_start], threshold, crowd=0
        )
    yield from (_match_postings(postings, threshold, crowd) for postings in pending)


def _bucket_indices(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_buckets - 1)


def _summarize(
    lines: pa.Array, classes: np.ndarray, rare_cutoff: int, threshold: Fraction
) -> dict:
    words = Words.split(lines)
    codes, vocabulary = words.encode()
    hashes = Words.split(vocabulary).hashes()
    token_classes = classes[_bucket_indices(hashes, len(classes))]
    rarest_first = np.argsort(
        token_classes.astype(np.uint64) << 32 | hashes & (2**32 - 1)
    )
    ranks = np.empty_like(rarest_first)
    ranks[rarest_first] = np.arange(len(ranks))

    entries = np.sort(words.owners << 32 | ranks[codes])
    entries = entries[np.diff(entries, prepend=-1) > 0]
    tokens = rarest_first[entries & (2**32 - 1)]
    sizes = np.bincount(entries >> 32)
    offsets = lengths_to_offsets(sizes)
    token_hashes = hashes[tokens]
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(sizes, max_missing + 1 + (sizes >> EXTRA_SHIFT))
    prefixes = tokens[
        np.repeat(offsets[:-1], prefix_lengths) + lengths_to_positions(prefix_lengths)
    ]
    prefix_offsets = lengths_to_offsets(prefix_lengths)

    def compute_bitmap(half: int) -> np.ndarray:
        """Compute half of a 128-bit XOR bitmap. Lines differ in at least as many tokens as bits."""
        bit_masks = (token_hashes >> 63 ^ half) << (token_hashes >> 57 & 63)
        return np.bitwise_xor.reduceat(bit_masks, offsets[:-1]).view(np.int64)

    return {
        "digest": row_sums(token_hashes, offsets).view(np.int64),
        "size": sizes,
        "low_bits": compute_bitmap(0),
        "high_bits": compute_bitmap(1),
        "prefix": pack_lists(hashes[prefixes].astype(np.int32), prefix_offsets),
        "rare_count": row_sums(token_classes[prefixes] <= rare_cutoff, prefix_offsets)
        * (sizes <= _MAX_SIZE),
    }


def _match_postings(
    postings: pa.RecordBatch, threshold: Fraction, crowd: int
) -> pa.RecordBatch:
    """Find candidates by comparing each posting with subsequent ones that pass the length filter."""
    sort_keys = postings["posting"].to_numpy()
    size = sort_keys >> 16 & _MAX_SIZE
    rank = sort_keys & _MAX_SIZE
    low, high = (
        postings[name].to_numpy().view(np.uint64) for name in ("low_bits", "high_bits")
    )
    max_match_size = np.minimum(
        size * threshold.denominator // threshold.numerator, _MAX_SIZE
    )
    ends = np.searchsorted(
        sort_keys >> 16, (sort_keys >> 16) - size + max_match_size, "right"
    )
    _, token_counts = np.unique(sort_keys >> 32, return_counts=True)
    is_candidate = np.repeat(token_counts > crowd, token_counts)
    left, offset = np.flatnonzero(~is_candidate), 1
    while len(left := left[left + offset < ends[left]]):
        right, offset = left + offset, offset + 1
        total = size[left] + size[right]
        hamming_distance = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
            high[left] ^ high[right]
        )
        if (
            is_match := meets_jaccard_threshold(
                total - hamming_distance, 2 * total, threshold
            )
        ).any():
            min_suffix = np.minimum(size[left] - rank[left], size[right] - rank[right])
            is_match &= meets_jaccard_threshold(
                min_suffix + (size[left] >> EXTRA_SHIFT), total, threshold
            )
            is_candidate[left[is_match]] = is_candidate[right[is_match]] = True
    return pa.record_batch({"line": postings["line"], "rank": rank}).filter(
        is_candidate
    )
