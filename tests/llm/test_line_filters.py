import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import replace_random_words, generate_text
from tickloom.llm.line_filters import (
    HOT_TOKEN_THRESHOLD,
    EXTRA_SHIFT,
    bucket_counts,
    frequency_classes,
    summarize_lines,
    filter_candidate_postings,
)


@pytest.mark.parametrize("least", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("batch_rows", [7, 10_000])
@pytest.mark.parametrize("crowd", [4, HOT_TOKEN_THRESHOLD])
def test_similar_lines_retain_enough_shared_postings(least, batch_rows, crowd):
    rng, lines = random.Random(batch_rows), []
    for size in rng.choices(range(1, 400), k=80):
        words = generate_text(rng, size).split(" ")
        for word_count in (size, size - rng.randint(0, size // 4)):
            lines.append(
                replace_random_words(
                    rng, " ".join(words[:word_count]), rng.randint(0, size // 12)
                )
            )
    texts = [pa.record_batch({"key": [0], "text": ["\n".join(lines)]})]
    [summaries] = summarize_lines(
        frequency_classes(bucket_counts(texts, 2**16)), least, texts
    )
    postings = pa.Table.from_pylist(
        [
            {
                **line,
                "line": line["number"],
                "posting": (token << 32) + (line["size"] << 16) + rank,
            }
            for line in summaries.to_pylist()
            for rank, token in enumerate(line["prefix"])
        ]
    ).sort_by("posting")

    candidate_tokens = [set() for _ in lines]
    prefixes = summaries["prefix"].to_pylist()
    for batch in filter_candidate_postings(
        least, postings.to_batches(batch_rows), crowd
    ):
        for hit in batch.to_pylist():
            candidate_tokens[hit["line"]].add(prefixes[hit["line"]][hit["rank"]])
    word_sets = [set(line.split()) for line in lines]
    for (left, left_tokens), (right, right_tokens) in combinations(
        zip(word_sets, candidate_tokens), 2
    ):
        if len(left & right) >= least * len(left | right):
            assert (
                len(left_tokens & right_tokens)
                > min(len(left), len(right)) >> EXTRA_SHIFT
            )
    assert sum(map(len, candidate_tokens)) < 0.8 * len(postings)


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_hot_token_emits_each_line_once(batch_rows):
    # Lines that share a token differ too much in size for any pair to be similar.
    line_counts = {1: 4, 2: 5, 3: 1, 4: 12}
    packed_postings = [
        (token << 32) + (2**n << 16)
        for token, count in line_counts.items()
        for n in range(count)
    ]
    bit_columns = dict.fromkeys(("low_bits", "high_bits"), [0] * len(packed_postings))
    postings = pa.table(
        {"posting": packed_postings, "line": range(len(packed_postings)), **bit_columns}
    )
    hits = filter_candidate_postings(
        Fraction(4, 5), postings.to_batches(batch_rows), crowd=4
    )
    assert pa.Table.from_batches(hits)["line"].to_pylist() == [
        *range(4, 9),
        *range(10, 22),
    ]


@pytest.mark.parametrize("uses_per_bucket", [0, 10**7])
def test_rare_tokens_are_detected_regardless_of_bucket_load(uses_per_bucket):
    frequent_counts = bucket_counts([pa.record_batch({"text": ["the of and"]})], 2**16)
    classes = frequency_classes(
        np.full(2**16, uses_per_bucket) + frequent_counts * 10**11
    )
    texts = [
        pa.record_batch({"key": [0], "text": ["the of and quince medlar\nthe of and"]})
    ]
    [summaries] = summarize_lines(classes, Fraction(4, 5), texts)
    assert summaries["rare_count"].to_pylist() == [2, 0]
