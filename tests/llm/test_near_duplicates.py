import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    add_invalid_utf8_document,
    with_conflicting_columns,
)
from tickloom.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    shingle_sets,
    compute_signatures,
)
from tickloom.llm.near_duplicates import drop_near_duplicates, similarity_classes


def corpus():
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\n words"]
    for size, num_variants in ((30, 6), (150, 90), (400, 12), (20_000, 3)):
        original = generate_text(rng, size)
        texts += [
            replace_random_words(rng, original, rng.randint(0, size // 30))
            for _ in range(num_variants)
        ]
    chain_words = generate_text(rng, 500).split(" ")
    shared_prefix = generate_text(rng, 80)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(30)
    ]
    # This pair shares 8 of 10 shingles, exactly meeting the Jaccard similarity threshold.
    texts += ["a b c d e f g h i j k l", "a b c d e f g h i j k l m n"]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        *[(-99, texts[30])] * 40,
        (None, texts[31]),
        (None, "no id and no copy"),
    ]


def brute_force_similarity_classes(rows):
    """Yield each row's document ID, class ID, class size and link count by comparing all pairs."""
    shingles = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        shingles.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    intersections = np.array(
        [[len(left & right) for right in shingles] for left in shingles]
    )
    unions = (
        intersections.diagonal()[:, None] + intersections.diagonal() - intersections
    )
    reachable = adjacency = (
        (intersections > 0) & (5 * intersections >= 4 * unions)
    ) | np.eye(len(rows), dtype=bool)
    for _ in range(len(rows).bit_length()):
        reachable = reachable @ reachable
    for (doc_id, _), links, members in zip(rows, adjacency, reachable):
        ids = [
            row[0]
            for row, is_member in zip(rows, members)
            if is_member and row[0] is not None
        ]
        yield doc_id, min(ids, default=None), members.sum(), links.sum() - 1


@pytest.mark.parametrize("block_nodes", [512, 7])
def test_classes_and_link_counts_match_brute_force(spark, block_nodes):
    actual = similarity_classes(documents(spark, corpus()), block_nodes=block_nodes)
    assert Counter(map(tuple, actual.collect())) == Counter(
        brute_force_similarity_classes(corpus())
    )


# With a block size of 2, the largest cluster is oversized and is first connected by a spanning tree.
@pytest.mark.parametrize("block_nodes", [512, 2])
def test_deduplication_keeps_one_full_row_per_class(spark, block_nodes):
    docs = with_conflicting_columns(
        add_invalid_utf8_document(documents(spark, corpus()), 9999)
    )
    deduplicated_df = drop_near_duplicates(docs, block_nodes=block_nodes)
    assert deduplicated_df.columns == docs.columns
    expected = {
        class_id for _, class_id, _, _ in brute_force_similarity_classes(corpus())
    } | {9999}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_link_probability_matches_posterior_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    expected = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().chance_of_link(22, 32) == pytest.approx(
        expected, rel=1e-3
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, rng = SimilarityConfig(), random.Random(9)

    def count_retained_pairs(shift):
        words = [generate_text(rng, 200).split(" ") for _ in range(500)]
        texts = [
            " ".join(text[start : start + 94]) for text in words for start in (0, shift)
        ]
        signatures = compute_signatures(shingle_sets(pa.array(texts), 5), config.values)
        matches = signatures[::2] == signatures[1::2]
        assert matches.mean() == pytest.approx((90 - shift) / (90 + shift), abs=0.01)
        assert matches.mean(axis=1).std() < 0.045
        pairs = np.arange(len(texts)).reshape(-1, 2).T
        return prune_candidate_pairs(pairs, signatures, config.pruning_steps()).shape[1]

    assert count_retained_pairs(shift=10) == 500
    assert count_retained_pairs(shift=30) <= 2
