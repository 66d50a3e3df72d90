import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    add_invalid_utf8_document,
    with_conflicting_columns,
)
from tests.support import sample_dir
from tickloom.llm.language import (
    document_languages,
    fit_language_model,
    detect_language,
    viterbi,
)
from tickloom.llm.tables import load_documents


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    languages = [*SYLLABLES, "en"] * 10
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return fit_language_model(documents(spark, rows + make_edge_case_rows(900)))


def predictions(docs, model):
    return dict(
        with_conflicting_columns(docs)
        .select("doc_id", detect_language(model))
        .collect()
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_finds_optimal_path(penalty):
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    split_indices = np.cumsum(lengths)[:-1]
    states = viterbi(scores, lengths, penalty)

    def score_path(emissions, path):
        return emissions[np.arange(len(emissions)), list(path)].sum() - penalty * sum(
            np.diff(path) != 0
        )

    for emissions, path in zip(
        np.split(scores, split_indices), np.split(states, split_indices)
    ):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)


def test_spans_split_on_language_switches_but_not_loanwords(spark, model):
    rng = random.Random(3)
    parts = [
        generate_text(rng, 60, "de"),
        generate_text(rng, 25, "fr"),
        "поста",
        generate_text(rng, 30, "de"),
    ]
    loanword_text = f"{generate_text(rng, 20)} schungkeit {generate_text(rng, 20)}"
    results = predictions(
        documents(spark, [(1, " ".join(parts)), (2, loanword_text)]), model
    )
    assert [span.lang for span in results[1].spans] == ["de", "fr", "ru", "de"]
    span_texts = [" ".join(parts)[span.start : span.end] for span in results[1].spans]
    assert span_texts == [part.rstrip(".") for part in parts]
    assert results[1].lang == "de" and 0.7 < results[1].score < 0.9
    assert [span.lang for span in results[2].spans] == ["en"] and results[
        2
    ].score > 0.99


def test_handles_edge_case_texts(spark, model):
    long_text = generate_text(random.Random(4), 40_000, "es")
    rows = [(1, None), (2, ""), (3, "12 ... \u0301"), (4, "ελληνικά"), (5, long_text)]
    results = predictions(
        add_invalid_utf8_document(documents(spark, rows + make_edge_case_rows(900)), 6),
        model,
    )
    assert [tuple(results[doc_id]) for doc_id in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert (results[4].lang, results[4].score) == (
        "en",
        pytest.approx(1 / len(SYLLABLES)),
    )
    assert results[5].spans[-1].end >= len(long_text) - 1 and results[5].lang == "es"
    assert results[6].lang in SYLLABLES
    assert all(0 <= result.score <= 1 for result in results.values())


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(documents(spark, []))
    assert (
        predictions(documents(spark, [(1, "some words")]), untrained)[1].lang == "und"
    )
    assert predictions(documents(spark, []), untrained) == {}


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = load_documents(spark, sample_dir("sf0.01"))
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert {row.lang_pred for row in rows} <= set(true_labels.values())
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
