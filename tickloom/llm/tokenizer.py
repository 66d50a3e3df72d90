"""Encode text to token IDs using the vocabulary file of a public tokenizer."""

import base64
import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column

from tickloom.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes
from tickloom.llm.batches import apply_to_texts

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# Larger chunks contain more duplicate words, which only need to be encoded once.
_CHUNK_BYTES = 8 * 2**20

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent to SPLIT_PATTERN, but avoids a regex stack overflow on very long whitespace runs.
_STACK_SAFE_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!", r"(?>\s{256}(?=\s\s))*\s+(?!")


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer. `encode` returns each text's token IDs as packed `id_type` integers."""

    encode: Callable[[pa.Array], pa.BinaryArray]
    id_type: np.dtype
    end_of_text: int

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(unpack_bytes(self.encode(texts))[1]) // self.id_type.itemsize
        )


@dataclass(frozen=True)
class Tokenizer:
    """A `.tiktoken`, `.json` or `.model` vocabulary whose contents are serialized to executors.

    Special token strings that appear in a document are encoded as ordinary text.
    """

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(Path(path).name, Path(path).read_bytes())

    @classmethod
    def named(cls, file_name: str = DEFAULT_FILE, folder: str | None = None) -> Self:
        """Read a vocabulary from `folder`, which defaults to $TOKENIZER_DIR."""
        return cls.from_file(Path(folder or os.environ["TOKENIZER_DIR"]) / file_name)

    @property
    def version(self) -> str:
        """The file stem plus a content hash, which changes whenever the vocabulary does."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def load(self) -> Encoder:
        loaders = {
            ".tiktoken": _load_tiktoken,
            ".json": _load_huggingface,
            ".model": _load_sentencepiece,
        }
        if Path(self.file_name).suffix not in loaders:
            raise ValueError(f"{self.file_name} is none of {', '.join(loaders)}")
        return loaders[Path(self.file_name).suffix](self.content)

    def ids_of_text(self) -> Column:
        """Return the packed token IDs of the untruncated `text` column (empty for null text)."""
        return self._column(lambda encoder, texts: encoder.encode(texts), "binary")

    def count_of_text(self) -> Column:
        """Return the token count of the untruncated `text` column (zero for null text)."""
        return self._column(Encoder.count, "bigint")

    def _column(
        self, func: Callable[[Encoder, pa.Array], pa.Array], result_type: str
    ) -> Column:
        encoder_cache = []

        def apply_with_cached_encoder(texts: pa.Array) -> pa.Array:
            if not encoder_cache:
                encoder_cache.append(self.load())
            return func(encoder_cache[0], texts)

        return apply_to_texts(apply_with_cached_encoder, result_type, _CHUNK_BYTES)


def _load_huggingface(content: bytes) -> Encoder:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    vocab_size = model.get_vocab_size()
    eot_id = model.token_to_id("<|endoftext|>")
    return _make_per_text_encoder(
        lambda text: model.encode(text, add_special_tokens=False).ids,
        vocab_size,
        vocab_size if eot_id is None else eot_id,
    )


def _load_sentencepiece(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    vocab_size = model.vocab_size()
    return _make_per_text_encoder(
        model.encode, vocab_size, vocab_size if model.eos_id() < 0 else model.eos_id()
    )


def _make_per_text_encoder(
    encode_text: Callable[[str], Sequence[int]], vocab_size: int, eot_id: int
) -> Encoder:
    id_type = _id_type(vocab_size)

    def encode(texts: pa.Array) -> pa.BinaryArray:
        packed = [
            np.array(encode_text(text.as_py()), id_type).tobytes() for text in texts
        ]
        return pa.array(packed, pa.binary())

    return Encoder(encode, id_type, eot_id)


def _load_tiktoken(content: bytes) -> Encoder:
    """Build a byte-level BPE encoder that encodes each distinct word only once per batch."""
    fields = content.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    model = tiktoken.Encoding(
        "ranks", pat_str=_STACK_SAFE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocab_size = max(ranks.values()) + 1
    per_text_encoder = _make_per_text_encoder(
        model.encode_ordinary, vocab_size, vocab_size
    )
    token_byte_lengths = np.zeros(vocab_size, np.int64)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode_concatenated(words: pa.Array) -> pa.BinaryArray:
        data, offsets = unpack_bytes(words)
        ids = model.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        bounds = np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
        return pack_bytes(ids.astype(per_text_encoder.id_type), bounds)

    def encode(texts: pa.Array) -> pa.BinaryArray:
        data, text_offsets = unpack_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        first_word_indices = np.searchsorted(split_points, text_offsets)
        words = pack_bytes(data, split_points).dictionary_encode()
        codes = words.indices.to_numpy()
        distinct_words = words.dictionary.view(pa.string())
        # Words between two safe split points can be concatenated; words at a text boundary cannot.
        is_boundary = np.zeros(len(distinct_words), bool)
        is_boundary[codes[first_word_indices[first_word_indices < len(codes)]]] = True
        is_boundary[codes[first_word_indices[first_word_indices > 0] - 1]] = True
        interior = distinct_words.filter(~is_boundary)
        boundary = distinct_words.filter(is_boundary)
        encoded = pa.concat_arrays(
            [encode_concatenated(interior), per_text_encoder.encode(boundary)]
        )
        positions = (
            np.where(
                is_boundary,
                len(interior) + np.cumsum(is_boundary),
                np.cumsum(~is_boundary),
            )
            - 1
        )
        ids, offsets = unpack_bytes(encoded.take(positions).take(codes))
        return pack_bytes(ids, offsets[first_word_indices])

    return Encoder(encode, per_text_encoder.id_type, vocab_size)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and byte offsets where SPLIT_PATTERN splits regardless of context.

    The latter fall between a visible one- or two-byte character and a following space.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:] = data.view(np.int8) > 0x20
    is_split[2:] |= data[:-1] >= 0xC3
    is_split[:-1] &= data == 0x20
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _id_type(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 2**16 else "<u4")
