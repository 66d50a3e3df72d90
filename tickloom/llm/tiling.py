"""Greedy string tiling of two sequences of word hashes, using running Karp-Rabin matching.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.words import rolling_hashes


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly mark the longest unmarked match of at least `min_length` words as a tile.

    Ties are broken by position in the item, then by position in the text. The search length halves
    on each pass, so long matches are marked before short ones are enumerated.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = 2 * max(min_length, len(item))
    while search_length > min_length and item_unmarked.any():
        search_length = max(min_length, search_length // 2)
        heap = list(
            _find_maximal_matches(
                item, item_unmarked, text, text_unmarked, search_length
            )
        )
        heapq.heapify(heap)
        while heap:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            item_span = slice(item_pos, item_pos - neg_length)
            text_span = slice(text_pos, text_pos - neg_length)
            unmarked = item_unmarked[item_span] & text_unmarked[text_span]
            if unmarked.all():
                item_unmarked[item_span] = text_unmarked[text_span] = False
                tiles.append(Tile(item_pos, text_pos, -neg_length))
                continue
            run_bounds = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(run_bounds[::2], run_bounds[1::2]):
                if stop - start >= search_length:
                    heapq.heappush(
                        heap, (start - stop, item_pos + start, text_pos + start)
                    )
    return tiles


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, text start) per unmarked match of `search_length` or longer."""
    # Index windows by hash and previous word. If that word matches too, the match started earlier.
    window_index = defaultdict(lambda: defaultdict(list))
    for item_pos, window_hash, prev_word in _iter_unmarked_windows(
        item, item_unmarked, search_length
    ):
        window_index[window_hash][prev_word].append(item_pos)
    for text_pos, window_hash, prev_word in _iter_unmarked_windows(
        text, text_unmarked, search_length
    ):
        for item_prev_word, item_positions in window_index.get(window_hash, {}).items():
            if prev_word is not None and prev_word == item_prev_word:
                continue
            for item_pos in item_positions:
                max_length = min(len(item) - item_pos, len(text) - text_pos)
                item_span = slice(item_pos, item_pos + max_length)
                text_span = slice(text_pos, text_pos + max_length)
                is_match = (
                    (item[item_span] == text[text_span])
                    & item_unmarked[item_span]
                    & text_unmarked[text_span]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= search_length:
                    yield -length, item_pos, text_pos


def _iter_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield each unmarked window's start, hash and previous word (None if marked or absent)."""
    marked_cumsum = lengths_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
    prev_words = np.where(
        (starts > 0) & unmarked[starts - 1], words[starts - 1].astype(object), None
    )
    return zip(
        starts.tolist(),
        rolling_hashes(words, width)[starts].tolist(),
        prev_words.tolist(),
    )
