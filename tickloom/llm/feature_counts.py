"""Per-class counts of hashed text features, the sufficient statistics for a naive Bayes model."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.llm.arrays import slice_by_size
from tickloom.llm.batches import CHUNK_BYTES, byte_lengths, sanitize_text
from tickloom.llm.tables import materialize

MAX_CLASSES = 256


def count_features(
    examples: DataFrame,
    label_col: str,
    histogram_fn: Callable[[pa.Array], np.ndarray],
    num_features: int,
) -> tuple[list[str], np.ndarray]:
    """Return the sorted class labels and a matrix of feature counts with one row per class.

    `histogram_fn` maps texts to `num_features` counts. Counts are pre-aggregated per partition, and
    at most MAX_CLASSES * num_features values are collected to the driver; more classes raise an
    error. Rows with a null label are ignored.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(num_features, np.int64))
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for row_slice in slice_by_size(byte_lengths(texts), CHUNK_BYTES):
                    counts_by_label[label.as_py()] += histogram_fn(texts[row_slice])
                _check_class_count(len(counts_by_label))
        for label, counts in counts_by_label.items():
            features = np.flatnonzero(counts)
            labels = pa.repeat(label, len(features))
            yield pa.record_batch(
                {"label": labels, "feature": features, "count": counts[features]}
            )

    counts = materialize(
        examples.select(
            col(label_col).cast("string").alias("label"), sanitize_text().alias("text")
        )
        .filter(col("label").isNotNull())
        .mapInArrow(aggregate_partition, "label string, feature bigint, count bigint")
        .groupBy("label", "feature")
        .agg(F.sum("count").alias("count"))
    )
    classes = sorted(
        row[0] for row in counts.select("label").distinct().take(MAX_CLASSES + 1)
    )
    _check_class_count(len(classes))
    sparse_counts = counts.toArrow()
    matrix = np.zeros((len(classes), num_features), np.int64)
    rows = pc.index_in(sparse_counts["label"], pa.array(classes, pa.string()))
    matrix[rows.to_numpy(), sparse_counts["feature"].to_numpy()] = sparse_counts[
        "count"
    ].to_numpy()
    return classes, matrix


def log_likelihoods(counts: np.ndarray, smoothing: float = 0.02) -> np.ndarray:
    """Compute log P(feature | class), with one row per feature.

    Each class is interpolated with the pooled distribution, which has weight `smoothing`. Unlike
    additive smoothing, this does not bias unseen features toward the class with the fewest examples.
    """
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    per_class = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.ascontiguousarray(
        np.log((1 - smoothing) * per_class + smoothing * pooled).T, np.float32
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(
        scores - scores.max(axis=1, keepdims=True, initial=-np.inf), dtype=np.float64
    )
    return weights / weights.sum(axis=1, keepdims=True)


def _check_class_count(count: int) -> None:
    if count > MAX_CLASSES:
        raise ValueError(f"the labels name more than {MAX_CLASSES} classes")
