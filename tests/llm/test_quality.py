import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_invalid_utf8_document,
    with_conflicting_columns,
)
from tests.support import sample_dir
from tickloom.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    estimate_accuracies,
    fit_label_model,
    score_quality,
    compute_text_metrics,
    quality_verdicts,
)
from tickloom.llm.tables import load_labels


def reference_text_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbol_count, duplicate_line_count = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated),
        failed,
    )


def make_good_and_junk_documents():
    rng = random.Random(12)
    good = [
        generate_text(rng, rng.randint(60, 400), rng.choice(["en", "de", "fr"]))
        for _ in range(150)
    ]
    # Corrupt generated text to produce low-quality documents.
    corruptions = (
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda _: "1 2",
    )
    junk = [
        " ".join(map(corrupt, generate_text(rng, 90).split()))
        for corrupt in corruptions
        for _ in range(8)
    ]
    return list(enumerate(good)), list(enumerate(junk, 500))


def test_text_metrics_match_reference(spark, tmp_path):
    rng, fragments = random.Random(13), [
        "a ",
        "b ",
        "c\n",
        "é#",
        "\n",
        "\t",
        "\r",
        "<\u00a0>",
        " ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 200)))) for n in range(200)
    ]
    rows += [
        (200, "a b"),
        (201, "c a b c"),
        (202, "x x x x"),
        (203, generate_text(rng, 400_000)),
    ]
    rows += [*make_edge_case_rows(900), rows[0]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = quality_verdicts(spark, str(tmp_path)).collect()
    expected = [(row[0], *reference_text_metrics(row[1] or "")) for row in rows]
    assert Counter(tuple(row)[:7] for row in actual) == Counter(expected)
    assert not any(row.kept for row in actual if row.base_failed)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < [0.3, 0.9, 0.6, 0.8, 0.5]
    estimated, class_prior = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [*estimated, class_prior] == pytest.approx([*accuracies, 0.7], abs=0.02)


def test_random_rule_gets_low_accuracy_and_rejects_no_documents(spark):
    good, junk = make_good_and_junk_documents()
    metrics_df = compute_text_metrics(documents(spark, good + junk), "doc_id")
    model = fit_label_model(
        metrics_df, [*RULES, Rule("odd_length", "n_words % 2 = 1", "true")]
    )
    assert model.accuracies[-1] < 0.6 < 0.9 < model.accuracies[0]
    accepted_rows = score_quality(metrics_df, model).filter("kept").collect()
    assert sorted(row.doc_id for row in accepted_rows) == [doc_id for doc_id, _ in good]
    assert any(row.objected == ["odd_length"] for row in accepted_rows)


def test_quality_filter_preserves_good_rows_and_all_columns(spark):
    good, junk = make_good_and_junk_documents()
    good += [good[0], (None, good[1][1])]
    docs = add_invalid_utf8_document(
        documents(spark, good + junk + make_edge_case_rows(900)), 999
    )
    filtered_df = drop_low_quality(with_conflicting_columns(docs))
    assert filtered_df.columns == with_conflicting_columns(docs).columns
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        good
    )
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_verdicts_match_held_out_labels(spark):
    data_dir = sample_dir("sf0.1")
    verdicts_df = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    labelled = verdicts_df.join(load_labels(spark, data_dir), "doc_id").collect()
    assert np.mean([row.kept for row in labelled if row.quality == 1]) > 0.995
    assert np.mean([row.kept for row in labelled if row.quality == 0]) < 0.03
