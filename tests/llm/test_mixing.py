import random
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
from tests.support import make_df, sample_dir
from tickloom.llm.mixing import (
    JUNK,
    TARGET_WEIGHTS,
    fit_classifier,
    fit_rates,
    labelled_domains,
    mixing_rates,
    plan_mixture,
    resample,
)
from tickloom.llm.tables import LABELS_SCHEMA, load_documents, load_labels
from tickloom.llm.tokenizer import Tokenizer


def fit_random_mixture(spark, weights, **options):
    """Fit sampling rates to random three-domain posteriors; return the mixture, rates and token matrix."""
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 1000, 300)
    posteriors = rng.dirichlet([1.0, 0.4, 0.2], 300)
    rows = list(zip(range(300), tokens.tolist(), posteriors.tolist()))
    posteriors_df = make_df(
        spark, rows, "id int, n_tokens bigint, posteriors array<double>"
    )
    mixture = fit_rates(posteriors_df, ["a", "b", "c"], weights, **options)
    rates = np.array([row.rate for row in mixture.rates.orderBy("id").collect()])
    return mixture, rates, tokens[:, None] * posteriors


def test_rates_meet_feasible_targets(spark):
    mixture, rates, tokens = fit_random_mixture(
        spark, {"a": 3, "b": 3, "c": 4, "absent": 5}, epochs=0.5
    )
    assert rates @ tokens / tokens.sum() == pytest.approx([0.15, 0.15, 0.2], abs=2e-3)
    assert list(mixture.expected.values()) == pytest.approx(rates @ tokens)
    assert rates.min() == 0 and rates.max() <= 4 and mixture.steps > 1


def test_infeasible_targets_yield_least_squares_solution(spark, caplog):
    _, rates, tokens = fit_random_mixture(spark, {"c": 1}, max_rate=2.0, tolerance=1e-5)
    assert "out of reach" in caplog.text
    posteriors = tokens / np.maximum(tokens.sum(axis=1, keepdims=True), 1)
    residual = rates @ tokens - [0, 0, tokens.sum()]
    gradient = posteriors @ np.linalg.solve(posteriors.T @ tokens, residual)
    # At the optimum, any rate with a clearly nonzero gradient must be at the corresponding bound.
    assert set(rates[gradient > 0.2]) == {0} and set(rates[gradient < -0.2]) == {2}


def test_resampling_matches_plan_regardless_of_partitioning(spark):
    rng = random.Random(15)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["en"] * 300 + ["de"] * 100)
    ]
    classifier = fit_classifier(
        documents(spark, rows).withColumnRenamed("lang", "domain")
    )
    rows += [
        *make_edge_case_rows(900),
        rows[-1],
        (500, generate_text(rng, 2_000), "en"),
    ]

    def build_plan(partitions):
        docs = with_conflicting_columns(
            add_invalid_utf8_document(documents(spark, rows, partitions), 999)
        )
        return docs, plan_mixture(
            docs, classifier, Tokenizer.named(), {"en": 1, "de": 1}
        )

    (docs, mixture), (_, single_partition_mixture) = build_plan(3), build_plan(1)
    copies, sampled_tokens = Counter(), np.zeros(2)
    for row in single_partition_mixture.rates.collect():
        copies[row.doc_id] += row.copies
        sampled_tokens += np.array(row.posteriors) * row.n_tokens * row.copies
        assert abs(row.copies - row.rate) < 1 and sum(row.posteriors) == pytest.approx(
            1
        )
    resampled_df = resample(docs, mixture)
    assert resampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == +copies
    assert sampled_tokens / sampled_tokens.sum() == pytest.approx([0.5, 0.5], abs=0.04)


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["empty", "unlabelled"]
)
def test_resampling_preserves_row_count_without_labels(spark, rows):
    docs = documents(spark, rows)
    classifier = fit_classifier(
        labelled_domains(docs, make_df(spark, [], LABELS_SCHEMA))
    )
    mixture = plan_mixture(docs, classifier, Tokenizer.named(), TARGET_WEIGHTS)
    assert resample(docs, mixture).count() == len(rows)


def test_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    docs = load_documents(spark, data_dir)
    labels = load_labels(spark, data_dir)
    classifier = fit_classifier(labelled_domains(docs, labels.filter("doc_id % 4 > 0")))
    holdout_df = labelled_domains(docs, labels.filter("doc_id % 4 = 0"))
    rows = holdout_df.select("domain", classifier.posteriors()).collect()
    assert JUNK in classifier.domains
    assert (
        np.mean(
            [
                classifier.domains[np.argmax(posteriors)] == domain
                for domain, posteriors in rows
            ]
        )
        > 0.95
    )


def test_sample_corpus_matches_target_weights(spark):
    totals = Counter()
    for row in mixing_rates(spark, sample_dir("sf0.01")).collect():
        totals.update(
            {name: row.rate * row.n_tokens * p for name, p in row.posteriors.items()}
        )
    shares = {name: tokens / totals.total() for name, tokens in totals.items()}
    assert shares == pytest.approx(TARGET_WEIGHTS, abs=2e-3)
