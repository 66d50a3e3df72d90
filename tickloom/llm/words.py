"""Vectorized word tokenization over UTF-8 bytes, without allocating a Python object per word."""

import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import regex

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_bytes,
    lengths_to_positions,
    mix64,
    unpack_bytes,
)

# Any odd number works as the base of a polynomial hash modulo 2**64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def build_char_class_table(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of its last matching character class, or 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars, regex.V1):
            class_table[match.start() : match.end()] = class_id
    return class_table


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as byte spans in a shared buffer.

    Word i is `data[starts[i]:ends[i]]`. Text t contains words `offsets[t]:offsets[t+1]`.
    """

    data: np.ndarray
    kinds: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: np.ndarray | None = None) -> Self:
        """Split texts into words, on ASCII whitespace by default.

        Given a table from `build_char_class_table`, each run of the same nonzero class is a word.
        """
        data, text_offsets = unpack_bytes(texts)
        if class_table is None:
            classes = ((data != 0x20) & ((data < 0x09) | (data > 0x0D))).view(np.uint8)
        else:
            classes = _classify_bytes(data, class_table)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & (classes != 0))
        ends = np.flatnonzero(is_boundary[1:] & (classes != 0)) + 1
        return cls(
            data,
            classes,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_row_indices(self.counts)

    def encode(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words, returning their vocabulary indices and the vocabulary."""
        word_bytes = pack_bytes(
            self.data[self.kinds != 0], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = word_bytes.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processing it in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
            return mix64(
                (uint64_view[starts] << unused_bits)
                + remaining.view(np.uint64) * _HASH_BASE
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * (lengths_to_positions(extra_blocks) + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def code_point_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of each text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        bounds = np.stack((self.text_offsets[text_indices], byte_offsets))
        return np.diff(bounds - np.searchsorted(continuations, bounds), axis=0)[0]


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each `width`-word window in O(log width) array operations."""
    windows, span = hashes, 1
    for bit in f"{width:b}"[1:]:
        multiplier = np.uint64(pow(int(_HASH_BASE), span, 2**64))
        windows = windows[:-span] * multiplier + windows[span:]
        span = span * 2
        if bit == "1":
            windows = windows[:-1] * _HASH_BASE + hashes[span:]
            span = span + 1
    return windows


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        class_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes
