import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    add_invalid_utf8_document,
    with_conflicting_columns,
)
from tests.support import make_df, sample_dir
from tickloom.llm.decontamination import (
    LeakCriteria,
    benchmark_contamination,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tickloom.llm.tables import BENCHMARK_SCHEMA, load_benchmark, load_documents
from tickloom.llm.tiling import greedy_tiles

TEMPLATE = "which of the following statements is the correct one"


def reference_greedy_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for item_start, word in enumerate(item):
            for text_start in (
                n for n, text_word in enumerate(text) if text_word == word
            ):
                pairs = [
                    *zip(item[item_start:], text[text_start : text_start + len(item)]),
                    (0, 1),
                ]
                length = next(
                    n for n, (left, right) in enumerate(pairs) if left != right
                )
                best = (item_start, text_start, length) if length > best[2] else best
        item_start, text_start, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = [-1] * length, [-2] * length


def make_items_and_documents():
    rng = random.Random(14)
    items = [f"{TEMPLATE} {generate_text(rng, rng.randint(12, 40))}" for _ in range(8)]

    def embed_in_text(passage):
        return f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"

    def reverse_chunks(item):
        words = item.split(" ")
        chunks = [
            " ".join(words[start : start + 5]) for start in range(0, len(words), 5)
        ]
        return " ".join(
            f"{chunk} {generate_text(rng, rng.randint(0, 3))}" for chunk in chunks[::-1]
        )

    leaks = [
        items[0],
        embed_in_text(items[1].upper().replace(" ", ", ")),
        embed_in_text(reverse_chunks(items[2])),
    ]
    leaks += [
        embed_in_text(f"{items[3]} {items[4]}"),
        f"{generate_text(rng, 20_000)} {items[5]}",
    ]
    clean = [embed_in_text(TEMPLATE) for _ in range(10)] + [
        embed_in_text(f"{TEMPLATE} " * 9)
    ]
    borderline = [
        embed_in_text(replace_random_words(rng, item, rng.randint(2, 7)))
        for item in items * 3
    ]
    items += [items[0], None, "", "too short"]
    return (
        [*enumerate(items), (0, items[0]), (None, items[1])],
        leaks,
        clean,
        borderline,
    )


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 5))
def test_greedy_tiles_matches_reference(item, text, min_length):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == reference_greedy_tiles(item, text, min_length)


@pytest.mark.parametrize(
    "leak", [LeakCriteria(), LeakCriteria(min_tile=2, min_coverage=0.8)]
)
def test_find_leaks_matches_brute_force_tiling(spark, leak):
    items, *text_groups = make_items_and_documents()
    rows = [*enumerate(sum(text_groups, [])), (None, text_groups[0][0])]

    def tokenize(text):
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    expected = Counter()
    for doc_id, text in rows:
        for item_id, item in set(items):
            tiles = reference_greedy_tiles(
                tokenize(item), tokenize(text), leak.min_tile
            )
            coverage = sum(length for _, _, length in tiles) / max(
                1, len(tokenize(item))
            )
            expected[doc_id, item_id, coverage, *tiles] += coverage >= leak.min_coverage
    docs = documents(spark, [*rows, rows[0], *make_edge_case_rows(900)])
    actual = find_leaks(docs, make_df(spark, items, BENCHMARK_SCHEMA), leak).collect()
    assert (
        Counter((*tuple(row)[1:4], *map(tuple, row.tiles)) for row in actual)
        == +expected
    )


def test_contaminated_rows_are_reported_and_dropped(spark):
    items, leaks, clean, _ = make_items_and_documents()
    rows = [
        *enumerate(leaks),
        (0, leaks[0]),
        *enumerate(clean, 100),
        (100, clean[0]),
        (200, None),
    ]
    docs = with_conflicting_columns(
        add_invalid_utf8_document(documents(spark, rows), 201)
    )
    benchmark = make_df(spark, items[:-1], BENCHMARK_SCHEMA)
    report = flag_contamination(docs, benchmark).orderBy("doc_id").collect()
    flagged = [
        (row.doc_id, row.item_id, row.n_items) for row in report if row.contaminated
    ]
    assert flagged == [(0, 0, 2), (0, 0, 2), (1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 5, 1)]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        100,
        *range(100, 111),
        200,
        201,
    ]


def test_empty_tables_report_no_contamination(spark):
    docs = documents(spark, [(1, TEMPLATE)])
    benchmark = make_df(spark, [(1, TEMPLATE)], BENCHMARK_SCHEMA)
    assert drop_contaminated(docs, make_df(spark, [], BENCHMARK_SCHEMA)).count() == 1
    assert flag_contamination(documents(spark, []), benchmark).collect() == []


def test_flags_sample_documents_containing_benchmark_items(spark):
    data_dir = sample_dir("sf0.01")
    items = [row.text.upper() for row in load_benchmark(spark, data_dir).collect()]
    texts = {
        row.doc_id: row.text.upper()
        for row in load_documents(spark, data_dir).collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = benchmark_contamination(spark, data_dir).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
