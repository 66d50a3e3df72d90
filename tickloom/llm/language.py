"""Language identification with support for mixed-language texts.

A word is a run of letters in one script. The script determines its candidate languages, which are
scored with character n-grams. Viterbi decoding then finds the sequence of word labels with the
highest total score, applying a penalty for each language switch.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tickloom.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    lengths_to_positions,
    row_sums,
    unpack_bytes,
)
from tickloom.llm.batches import apply_to_texts, make_struct_array
from tickloom.llm.feature_counts import count_features, log_likelihoods, softmax
from tickloom.llm.tables import load_documents
from tickloom.llm.words import Words, build_char_class_table

UNDETERMINED = "und"

# Recognized Unicode scripts. Letters from all other scripts share one additional class.
SCRIPTS = """
    Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya
    Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer
    Mongolian Hiragana Katakana Han
""".split()

RESULT_SCHEMA = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"

_LETTER = r"[\p{L}\p{M}]"
_SCRIPT_CLASSES = len(SCRIPTS) + 2
_NGRAM_HASH_BITS = 16
_MAX_NGRAM_ORDER = 4
# Lower bound on a word's score for a language, unless the word's script excludes that language.
_MIN_SCORE = -8.0
_EXCLUDED_SCORE = -1e4
# Memory scales with words * languages, so the chunk size shrinks as languages are added.
_CHUNK_CELLS = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model. Matrices have one column per language, most frequent first."""

    languages: list[str]
    script_table: np.ndarray
    is_candidate: np.ndarray
    gram_scores: np.ndarray

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its best candidate."""
        ngrams, offsets, first_chars = _hash_ngrams(vocabulary)
        scores = row_sums(
            sum(self.gram_scores.take(buckets, axis=0) for buckets in ngrams), offsets
        )
        allowed = self.is_candidate[self.script_table[first_chars]]
        best_scores = scores.max(axis=1, keepdims=True, where=allowed, initial=-np.inf)
        relative_scores = np.maximum(
            (scores - best_scores) / _MAX_NGRAM_ORDER, _MIN_SCORE
        )
        # A script with no candidate language is uninformative, so all languages score 0.
        fallback_scores = np.where(
            allowed.any(axis=1, keepdims=True), np.float32(_EXCLUDED_SCORE), 0
        )
        return np.where(allowed, relative_scores, fallback_scores)


def fit_language_model(
    docs: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`.

    A language is a candidate for each script that exceeds `min_script_share` of its letters. Model
    size depends only on the number of languages. Input rows are not deduplicated.
    """
    script_patterns = (rf"[{_LETTER}&&\p{{Script={name}}}]" for name in SCRIPTS)
    table = build_char_class_table(r"\p{L}", *script_patterns)
    num_features = 2**_NGRAM_HASH_BITS + _SCRIPT_CLASSES + 1
    languages, counts = count_features(
        docs, "lang", partial(_histogram, table), num_features
    )
    by_frequency = np.argsort(-counts[:, -1], kind="stable")
    ngram_counts, script_counts = np.split(
        counts[by_frequency, :-1], [2**_NGRAM_HASH_BITS], axis=1
    )
    is_candidate = script_counts > min_script_share * script_counts.sum(
        axis=1, keepdims=True
    )
    ngram_counts[:, 0] = 0
    languages = [languages[index] for index in by_frequency]
    return LanguageModel(
        languages, table, is_candidate.T, log_likelihoods(ngram_counts)
    )


def detect_language(model: LanguageModel, switch_penalty: float = 12.0) -> Column:
    """Return a struct column of `lang`, `score` and `spans`, computed from `text` alone.

    Spans are half-open code point ranges covering their first letter through their last. `lang` is
    the language whose spans contain the most letters. `score` is their fraction of all letters,
    multiplied by the language's posterior probability given those letters.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties, such as for a text in an unknown script, go to the more frequent language.
    """
    chunk_bytes = _CHUNK_CELLS // max(4, len(model.languages))
    return apply_to_texts(
        partial(_detect_language_batch, model, switch_penalty),
        RESULT_SCHEMA,
        chunk_bytes,
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each row of `scores`, which concatenates sequences of `lengths`.

    Decoding is vectorized across sequences, longest first, so each loop iterates once per position.
    """
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = lengths_to_positions(lengths)
    offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = offsets[steps] + np.repeat(length_ranks, lengths)
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, packed_indices] = scores.T
    transitions = list(
        zip(
            offsets[:-2].tolist(), offsets[1:-1].tolist(), np.diff(offsets)[1:].tolist()
        )
    )
    for prev_start, start, num_active in transitions:
        prev_scores = trellis[:, prev_start : prev_start + num_active]
        prev_scores -= prev_scores.max(axis=0)
        trellis[:, start : start + num_active] += np.maximum(prev_scores, -penalty)
    states = trellis.argmax(axis=0)
    keeps_state = trellis >= -penalty
    columns = np.arange(len(scores))
    for prev_start, start, num_active in reversed(transitions):
        prev_slice = slice(prev_start, prev_start + num_active)
        next_states = states[start : start + num_active]
        np.copyto(
            states[prev_slice],
            next_states,
            where=keeps_state[next_states, columns[prev_slice]],
        )
    return states[packed_indices]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and spans. The 20% `held_out` split is not trained on."""
    docs = load_documents(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), detect_language(model).alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def _hash_ngrams(
    vocabulary: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash the n-gram at each character of the space-padded words, giving one bucket array per order.

    N-grams that would cross a word boundary map to bucket 0. Also returns each word's character
    offset and the code point of its first letter.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    text = unpack_bytes(padded)[0].tobytes().decode() + " " * _MAX_NGRAM_ORDER
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(lengths)
    hashes = np.zeros(offsets[-1], np.uint32)
    in_bounds = np.ones(offsets[-1], bool)
    ngrams = []
    for order in range(_MAX_NGRAM_ORDER):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[order : order + len(hashes)]
        ) * 0x9E3779B1
        ngrams.append((hashes >> (32 - _NGRAM_HASH_BITS)) * in_bounds)
        in_bounds[np.maximum(offsets[1:] - 1 - order, offsets[:-1])] = False
    return ngrams, offsets, code_points[offsets[:-1] + 1]


def _histogram(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one vector of n-gram counts, per-script letter counts and the number of texts."""
    codes, vocabulary = Words.split(texts, table).encode()
    ngrams, offsets, first_chars = _hash_ngrams(vocabulary)
    word_counts = np.bincount(codes).astype(float)
    lengths = np.diff(offsets)
    weights = np.repeat(word_counts, lengths)
    ngram_counts = sum(
        np.bincount(buckets, weights, 2**_NGRAM_HASH_BITS) for buckets in ngrams
    )
    script_counts = np.bincount(
        table[first_chars], word_counts * (lengths - 2), _SCRIPT_CLASSES
    )
    return np.concatenate((ngram_counts, script_counts, [len(texts)])).astype(np.int64)


def _detect_language_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    languages = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    is_scorable = pc.and_(pc.match_substring_regex(texts, r"\p{L}"), num_languages > 0)
    words = Words.split(pc.if_else(is_scorable, texts, ""), model.script_table)
    codes, vocabulary = words.encode()
    scores = (
        model.word_scores(vocabulary).take(codes, axis=0)
        if num_languages
        else np.zeros((0, 1))
    )
    labels = viterbi(scores, words.counts, penalty)
    text_indices = words.owners
    num_states = scores.shape[1]

    text_label_keys = text_indices * num_states + labels
    span_offsets = np.append(
        np.flatnonzero(np.diff(text_label_keys, prepend=-1)), len(text_label_keys)
    )
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    span_text_indices = text_indices[first_words]
    span_labels = labels[first_words]
    text_offsets = np.searchsorted(span_text_indices, np.arange(len(texts) + 1))
    spans = make_struct_array(
        start=words.code_point_offsets(words.starts[first_words], span_text_indices),
        end=words.code_point_offsets(words.ends[last_words], span_text_indices),
        lang=languages.take(span_labels),
    )

    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    letter_counts = np.bincount(
        text_label_keys, word_lengths, len(texts) * num_states
    ).reshape(-1, num_states)
    top_labels = letter_counts.argmax(axis=1)
    rows = np.arange(len(texts))
    span_scores = (
        row_sums(scores, span_offsets)
        * (span_labels == top_labels[span_text_indices])[:, None]
    )
    posterior = softmax(row_sums(span_scores, text_offsets))[rows, top_labels]
    return make_struct_array(
        lang=languages.take(np.where(words.counts > 0, top_labels, num_languages)),
        score=posterior
        * letter_counts[rows, top_labels]
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=pack_lists(spans, text_offsets),
    )
