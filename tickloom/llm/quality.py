"""Quality filtering by weak supervision, estimating rule accuracies from agreement between rules.

Each rule is a labelling function that votes good, votes bad or abstains. The label model assumes
that each vote is correct with a rule-specific probability, independently of other votes (Ratner et
al., "Data Programming", 2016). Expectation-maximization estimates these accuracies from the whole
corpus without labels. Each document is then scored by its posterior probability of being good, so a
single unreliable rule cannot reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    expr,
    lit,
    struct,
    when,
)

from tickloom.llm.tables import load_documents, materialize
from tickloom.llm.text_measures import text_metrics


class Rule(NamedTuple):
    """SQL predicates on text metrics. `bad_if` takes precedence; abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        vote = when(expr(self.bad_if), -1).when(expr(self.good_if), 1).otherwise(0)
        return when(col("n_words") > 0, vote).otherwise(0)


RULES = (
    Rule(
        "plain_words", "n_plain_words < 0.55 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule(
        "stop_words",
        "n_stop_words < 0.02 * n_words",
        "n_stop_words BETWEEN 0.1 * n_words AND 0.6 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < 1.5 * sqrt(n_words)",
        "top_word_uses < 0.15 * n_words AND n_plain_words > 0.55 * n_words",
    ),
    Rule(
        "sentences",
        "n_closing_words > 0.5 * n_words OR n_closing_words < 0.005 * n_words",
    ),
    Rule("dominant_word", "top_word_uses > 0.3 * n_words + 2"),
    Rule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("few_letters", "n_letter_words < 0.8 * n_words"),
    Rule("capitals", "n_capital_words > 0.3 * n_words"),
    Rule("exclamations", "n_exclaiming_words > 0.2 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
)

# Hard filter: matching texts are rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# One row per vote pattern is collected to the driver, up to 3**MAX_RULES rows.
MAX_RULES = 14

# Prior accuracy of each rule, and the strength of that prior as a pseudocount of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_HIGHEST_ACCURACY = 0.99


@dataclass(frozen=True)
class LabelModel:
    rules: Sequence[Rule]
    accuracies: Sequence[float]
    good_share: float

    def posterior(self) -> Column:
        """Return the probability that a document is good, given the rule votes on its metrics."""
        weighted_votes = (
            rule.vote() * float(_logit(accuracy))
            for rule, accuracy in zip(self.rules, self.accuracies)
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share))))))


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols` and the metrics of `text` for every row."""
    metrics_df = docs.select(*passthrough_cols, text_metrics().alias("measures"))
    return metrics_df.select(*metrics_df.columns[:-1], "measures.*")


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model from vote pattern counts, aggregated in a single pass over all rows."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    pattern = sum((rule.vote() + 1) * 3**i for i, rule in enumerate(rules))
    pattern_counts = metrics_df.groupBy(pattern.alias("pattern")).count().toArrow()
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3
        - 1
    )
    accuracies, good_share = estimate_accuracies(
        votes, pattern_counts["count"].to_numpy()
    )
    return LabelModel(rules, accuracies.tolist(), good_share)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 1000
) -> tuple[np.ndarray, float]:
    """Estimate each rule's accuracy and the share of good documents by expectation-maximization.

    Each row of `votes` is a pattern of -1, 0 and 1, and `counts` holds its frequency. Accuracies
    are clipped to at least 0.5, which also prevents label switching between good and bad.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    good_share = 0.5
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(max_steps):
        good_counts = counts / (
            1 + np.exp(-_logit(good_share) - votes @ _logit(accuracies))
        )
        correct_votes = (
            good_counts @ (votes > 0)
            + (counts - good_counts) @ (votes < 0)
            + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        previous_params = np.append(accuracies, good_share)
        accuracies = np.clip(correct_votes / total_votes, 0.5, _HIGHEST_ACCURACY)
        good_share = float((good_counts.sum() + 1) / (counts.sum() + 2))
        if np.allclose(
            previous_params, np.append(accuracies, good_share), rtol=0, atol=1e-9
        ):
            break
    return accuracies, good_share


def score_quality(
    metrics_df: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add `base_failed`, the posterior `quality`, `kept` and the failed rule names (`objected`).

    A document is kept if it does not match BASE_FAILURE and its quality is at least `min_quality`.
    If the text is null or has no words, all rules abstain and it is a base failure. Scoring depends
    only on the row's text, so duplicates get the same result and IDs may be null.
    """
    failed_rules = (when(rule.vote() < 0, rule.name) for rule in model.rules)
    return metrics_df.withColumns(
        {
            "base_failed": expr(BASE_FAILURE),
            "quality": model.posterior(),
            "objected": array_compact(array(*failed_rules)),
        }
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the full rows `score_quality` keeps. Metrics are computed twice to avoid a shuffle."""
    model = fit_label_model(compute_text_metrics(docs), rules)
    scored_docs = score_quality(
        compute_text_metrics(docs, struct("*").alias("row")), model, min_quality
    )
    return scored_docs.filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its probability of being good and whether it is kept."""
    metrics_df = materialize(
        compute_text_metrics(load_documents(spark, data_dir), "doc_id")
    )
    return score_quality(metrics_df, fit_label_model(metrics_df)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objected"),
    )


def _logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))
