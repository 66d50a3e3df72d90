"""Word and line metrics computed over full texts, used as input to the quality rules.

A word is a sequence of characters delimited by ASCII whitespace.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickloom.llm.arrays import row_sums
from tickloom.llm.batches import apply_to_texts, make_struct_array
from tickloom.llm.words import Words

SYMBOLS = b"#*$%&|<>"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for on with as was be by at this are from
    der die das und den von zu mit ist des sich nicht auf für ein eine im dem
    le la les de et un une du est que qui dans pour pas sur au
    el los las y en del se por con no para es su al lo
""".split()

# Maps each metric name to the regex for the words it counts.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"""^[("'“‘«¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[)"'”’»]?[.,;:!?]?$""",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_exclaiming_words": "!",
    "n_closing_words": r"""[.?!。][)"'”’»]?$""",
}

METRIC_NAMES = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_distinct_words", "top_word_uses", "n_stop_words", *_WORD_PATTERNS),
)


def text_metrics() -> Column:
    """Return a struct of the METRIC_NAMES for `text`, all zero if it is null or has no words.

    `word_chars` counts the code points in words, and `n_symbols` counts occurrences of SYMBOLS.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in METRIC_NAMES)
    return apply_to_texts(_compute_metrics, schema, portion_bytes=2**21)


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words.split(texts)
    (codes, vocabulary), text_indices = words.encode(), words.owners
    # Each term ID identifies a distinct (text, word) pair, regardless of how often it occurs.
    term_ids, term_keys = _factorize(text_indices * len(vocabulary) + codes)
    term_text_indices, term_codes = np.divmod(term_keys, max(1, len(vocabulary)))
    term_offsets = np.searchsorted(term_text_indices, np.arange(len(texts) + 1))
    term_counts = np.bincount(term_ids)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return row_sums(
            word_values.to_numpy(zero_copy_only=False)[term_codes] * term_counts,
            term_offsets,
        )

    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[words.data]
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_repeat_words": row_sums(
            _in_repeated_window(term_ids, text_indices), words.offsets
        ),
        "n_distinct_words": np.diff(term_offsets),
        "top_word_uses": max_term_counts,
        "n_stop_words": sum_per_text(pc.is_in(vocabulary, pa.array(STOP_WORDS))),
        **_line_counts(texts),
    }
    for name, pattern in _WORD_PATTERNS.items():
        metrics[name] = sum_per_text(pc.match_substring_regex(vocabulary, pattern))
    return make_struct_array(**{name: metrics[name] for name in METRIC_NAMES})


def _in_repeated_window(term_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text.

    Trigrams are compared exactly, so hash collisions cannot affect the result.
    """
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    ngram_ids = term_ids[starts]
    for offset in (1, 2):
        ngram_ids, _ = _factorize(ngram_ids * len(term_ids) + term_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(term_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines_by_text.flatten()), "")
    lines = lines_by_text.flatten().filter(has_word).dictionary_encode()
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    base = max(1, len(lines.dictionary))
    distinct_line_rows = (
        np.unique(text_indices * base + lines.indices.to_numpy()) // base
    )
    counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": counts,
        "n_dup_lines": counts - np.bincount(distinct_line_rows, minlength=len(texts)),
    }


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's integer code, and the distinct keys in order of first appearance."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
