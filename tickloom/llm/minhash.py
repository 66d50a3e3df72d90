"""Word shingling, MinHash signatures and pairwise text comparison within a single task."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import lengths_to_row_indices, mix64
from tickloom.llm.words import Words, rolling_hashes

_CHUNK_CELLS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and MinHash LSH parameters for linking texts.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is
    pruned with probability 2e-6. Both false negative rates fall quickly as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 <= self.tolerance < 1:
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def chance_of_link(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) given the MinHash match count, under a uniform prior.

        The posterior is Beta(num_matches + 1, num_compared - num_matches + 1), whose tail is a
        binomial sum.
        """
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return sum(
            math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
            for k in range(num_matches + 1)
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return each step's signature slice and the minimum cumulative matches to keep a pair."""
        steps, min_matches = [], 0
        for start in range(0, self.values, self.values_per_step):
            stop = min(start + self.values_per_step, self.values)
            while (
                min_matches < stop
                and self.chance_of_link(min_matches, stop) < self.tolerance
            ):
                min_matches += 1
            steps.append((slice(start, stop), min_matches))
        return steps

    def is_reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` lowercased words as sorted 64-bit hashes.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    words = Words.split(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = mix64(rolling_hashes(word_hashes, width))
    sets = []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start < width:
            sets.append(
                mix64(rolling_hashes(word_hashes[start:stop], max(1, stop - start)))
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def compute_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return one row of MinHash values per set, with each value XOR-folded to 16 bits."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full((len(sets), num_hashes), 2**32 - 1, np.uint32)
    chunk_size = _CHUNK_CELLS // num_hashes
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), chunk_size):
            hashes = multipliers[:, None] * shingles[start : start + chunk_size].astype(
                np.uint32
            )
            np.minimum(row, hashes.min(axis=1), out=row)
    return (min_hashes ^ (min_hashes >> 16)).astype(np.uint16)


def prune_candidate_pairs(
    pairs: np.ndarray, signatures: np.ndarray, steps: list[tuple[slice, int]]
) -> np.ndarray:
    """Compare signatures incrementally, dropping pairs that are unlikely to reach the threshold.

    Each column of `pairs` is one candidate pair. See Satuluri and Parthasarathy, "Bayesian Locality
    Sensitive Hashing for Fast Similarity Search" (2012).
    """
    matches = np.zeros(pairs.shape[1], np.int64)
    for hash_slice, min_matches in steps:
        chunk = np.ascontiguousarray(signatures[:, hash_slice])
        matches += (chunk.take(pairs[0], axis=0) == chunk.take(pairs[1], axis=0)).sum(
            axis=1
        )
        pairs = pairs[:, matches >= min_matches]
        matches = matches[matches >= min_matches]
    return pairs


def compute_intersection_sizes(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Return each pair's exact intersection size, using bitsets of shingles in two or more sets."""
    _, codes, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[codes] > 1
    columns = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
    rows = lengths_to_row_indices([len(shingles) for shingles in sets])[is_shared]
    bitsets = np.zeros(
        (len(sets), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    flat_indices, bit_offsets = np.divmod(rows * bitsets.shape[1] * 64 + columns, 64)
    np.add.at(bitsets.ravel(), flat_indices, 1 << bit_offsets.view(np.uint64))
    chunks = np.array_split(
        pairs, pairs.shape[1] * bitsets.shape[1] // _CHUNK_CELLS + 1, axis=1
    )
    popcounts = (
        np.bitwise_count(bitsets[left] & bitsets[right]) for left, right in chunks
    )
    return np.concatenate([counts.sum(axis=1, dtype=np.int64) for counts in popcounts])
