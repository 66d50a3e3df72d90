"""Resample a corpus to target token proportions per domain, using soft domain assignments.

A classifier trained on labelled documents gives each document a posterior over the domains, and its
tokens are attributed to the domains in those proportions. Each document then gets a sampling rate,
its expected number of copies. Rates are fitted by projected gradient descent on the squared
distance between the expected domain totals and the targets; each step runs one aggregation.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.arrays import pack_lists, row_sums
from tickloom.llm.batches import apply_to_texts
from tickloom.llm.feature_counts import count_features, log_likelihoods, softmax
from tickloom.llm.tables import (
    document_key,
    key_documents,
    load_documents,
    load_labels,
    materialize,
)
from tickloom.llm.tokenizer import Tokenizer
from tickloom.llm.words import Words
from tickloom.operators.joins import lookup_join

log = logging.getLogger(__name__)

JUNK = "junk"
TARGET_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14, JUNK: 0.0}

_WORD_BUCKETS = 2**15
_CHUNK_CELLS = 2**23
# Gradient steps build up one nested expression, which is materialized when it reaches this depth.
_STEPS_PER_TABLE = 10
# Keeps gradient steps finite when the classifier cannot distinguish two domains.
_DAMPING = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed word features. `word_scores` has one column per domain."""

    domains: list[str]
    log_priors: np.ndarray
    word_scores: np.ndarray

    def posteriors(self, max_effective_words: int = 20) -> Column:
        """Return the array of domain probabilities for `text`, or the priors if it has no words.

        Words are not independent, so a long text's log-likelihood is scaled down to that of
        `max_effective_words` average words. This prevents a text that mixes two domains from being
        assigned entirely to one.
        """
        predict = partial(self._predict, max_effective_words)
        return apply_to_texts(
            predict, "array<double>", _CHUNK_CELLS // max(8, len(self.domains))
        )

    def _predict(self, max_effective_words: int, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        scores = row_sums(
            self.word_scores.take(_bucket_indices(words), axis=0), words.offsets
        )
        scale = max_effective_words / np.maximum(words.counts, max_effective_words)
        posteriors = softmax(self.log_priors + scores * scale[:, None])
        return pack_lists(
            posteriors.ravel(), np.arange(len(texts) + 1) * len(self.domains)
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates per document, with target and expected token totals per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    steps: int


def fit_classifier(examples: DataFrame) -> DomainClassifier:
    """Train the classifier on the full `text` of every row with a non-null `domain`."""
    domains, counts = count_features(examples, "domain", _histogram, _WORD_BUCKETS + 1)
    doc_counts = counts[:, -1]
    return DomainClassifier(
        domains, np.log(doc_counts / doc_counts.sum()), log_likelihoods(counts[:, :-1])
    )


def fit_rates(
    scored_docs: DataFrame,
    domains: list[str],
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
) -> Mixture:
    """Fit a sampling `rate` in [0, `max_rate`] to materialized rows of `n_tokens` and `posteriors`.

    The token budget is `epochs` times the tokens in `scored_docs`, split across domains by
    `weights`. Missing weights default to zero, and weights are renormalized over `domains`. If no
    domain has a positive weight, all rates equal `epochs`.

    Gradient descent starts from those uniform rates, so it changes them only as much as needed. It
    converges when a step changes no domain total by more than `tolerance` times the budget.
    Infeasible targets are approximated as closely as the bounds allow, and a warning is logged.
    """
    if min(weights.values(), default=0) < 0 or not 0 < epochs <= max_rate:
        raise ValueError(
            "weights must not be negative, and epochs must lie in (0, max_rate]"
        )
    rates_df = scored_docs.withColumn("rate", lit(float(epochs)))
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    gram = _gram_matrix(scored_docs, len(domains))
    expected = epochs * gram.sum(axis=1)
    token_budget = expected.sum()
    targets = (
        token_budget * domain_weights / domain_weights.sum()
        if domain_weights.any()
        else expected
    )

    # Residuals are weighted by the inverse Gram matrix and rates by their token counts. In these
    # norms the gradient's Lipschitz constant is at most 1, so a full step never overshoots.
    inverse_gram = np.linalg.pinv(
        gram + _DAMPING * np.diag(gram.sum(axis=1)), hermitian=True
    )
    rate = col("rate")
    steps = 0
    max_delta = np.abs(expected - targets).max(initial=0)
    while steps < max_steps and max_delta > tolerance * token_budget:
        gradient = _dot("posteriors", inverse_gram @ (expected - targets))
        rate = least(greatest(rate - gradient, lit(0.0)), lit(max_rate))
        steps = steps + 1
        if steps % _STEPS_PER_TABLE == 0:
            rates_df = materialize(rates_df.withColumn("rate", rate))
            rate = col("rate")
        previous = expected
        expected = _domain_totals(rates_df.withColumn("rate", rate), len(domains))
        max_delta = np.abs(expected - previous).max()

    mixture = Mixture(
        rates_df.withColumn("rate", rate),
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
        steps,
    )
    if np.any(np.abs(expected - targets) > 100 * tolerance * token_budget):
        log.warning(
            "targets %s are out of reach; expect %s", mixture.targets, mixture.expected
        )
    return mixture


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    tokenizer: Tokenizer,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Compute `key`, `doc_id`, `n_tokens`, `posteriors`, `rate` and `copies` for every row.

    `copies` is the stochastically rounded rate; the random value depends only on `seed`, the ID and
    the text. Duplicate rows each count towards the totals and each get that many copies. A null or
    empty text has no tokens, and its rate is based on the priors.
    """
    scored_docs = docs.select(
        document_key(),
        "doc_id",
        tokenizer.count_of_text().alias("n_tokens"),
        classifier.posteriors().alias("posteriors"),
    )
    mixture = fit_rates(
        materialize(scored_docs), classifier.domains, weights, epochs, max_rate
    )
    uniform_sample = shiftrightunsigned(xxhash64(lit(seed), "key"), 16) / 2**48
    return replace(
        mixture,
        rates=mixture.rates.withColumn("copies", floor(col("rate") + uniform_sample)),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each full row `copies` times. `mixture` must have been planned for `docs`."""
    copy_counts = (
        mixture.rates.filter("copies != 1")
        .groupBy("key")
        .agg(F.max("copies").alias("copies"))
    )
    repeat_array = array_repeat(lit(0), coalesce("copies", lit(1)).cast("int"))
    docs_with_copies = lookup_join(key_documents(docs), copy_counts, ["key"], "left")
    return docs_with_copies.select("row", explode(repeat_array)).select("row.*")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's `text` and `domain`: its language, or JUNK if low quality."""
    quality_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    domain = when(col("quality") == 0, JUNK).when(col("quality") > 0, col("lang"))
    labelled_docs = lookup_join(
        docs.select("doc_id", "text", "lang"), quality_labels, ["doc_id"]
    )
    return labelled_docs.select("text", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies for the target mixture."""
    docs = load_documents(spark, data_dir)
    classifier = fit_classifier(labelled_domains(docs, load_labels(spark, data_dir)))
    rates_df = plan_mixture(docs, classifier, Tokenizer.named(), TARGET_WEIGHTS).rates
    posterior_map = map_from_arrays(
        lit(classifier.domains).cast("array<string>"), "posteriors"
    )
    return rates_df.select(
        "doc_id", "n_tokens", "rate", "copies", posterior_map.alias("posteriors")
    )


def _bucket_indices(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64) & (_WORD_BUCKETS - 1)


def _histogram(texts: pa.Array) -> np.ndarray:
    """Return the word count of each hash bucket, followed by the number of texts."""
    return np.append(
        np.bincount(_bucket_indices(Words.split(texts)), minlength=_WORD_BUCKETS),
        len(texts),
    )


def _dot(array_col: str, coefficients: np.ndarray) -> Column:
    products = zip_with(array_col, lit(coefficients.tolist()), lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _gram_matrix(scored_docs: DataFrame, num_domains: int) -> np.ndarray:
    """Sum the outer product of each document's posteriors, weighted by its token count."""
    by_domain = scored_docs.select("n_tokens", "posteriors", posexplode("posteriors"))
    sums = _weighted_sums(col("n_tokens") * col("col"), num_domains)
    gram = np.zeros((num_domains, num_domains))
    for domain, row in by_domain.groupBy("pos").agg(sums).collect():
        gram[domain] = row
    return gram


def _domain_totals(rates_df: DataFrame, num_domains: int) -> np.ndarray:
    return np.array(
        rates_df.agg(
            _weighted_sums(col("rate") * col("n_tokens"), num_domains)
        ).first()[0]
    )


def _weighted_sums(weight: Column, num_domains: int) -> Column:
    return array(
        *(F.sum(weight * col("posteriors")[domain]) for domain in range(num_domains))
    )
