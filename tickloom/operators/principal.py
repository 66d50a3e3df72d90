"""Compute the leading eigenvector of Z @ Z.T for a sparse keys-by-steps matrix Z.

If Z has few keys or few steps, one pass computes the Gram matrix of that dimension; both Gram
matrices have the same nonzero eigenvalues. Otherwise the Lanczos method multiplies by Z using joins
and keeps every vector in a DataFrame, so no large Gram matrix is ever materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    struct,
    xxhash64,
)

from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import checkpoint_df

# Limits the Gram matrix to 32 MB.
MAX_SHORT_SIDE = 2_048

_BASIS_SIZE = 20
_MAX_RESTARTS = 50
_TOLERANCE = 1e-11


def first_principal_component(
    entries: DataFrame, max_short_side: int = MAX_SHORT_SIDE
) -> tuple[DataFrame, float]:
    """Return the `loading` per `key`, scaled to unit norm and a positive sum, and the eigenvalue.

    `entries` has columns key, step and value. It is read several times and must not be all zero.
    """
    for dimension, solve in (
        ("step", _solve_by_step_gram),
        ("key", _solve_by_key_gram),
    ):
        labels = (
            entries.select(dimension).distinct().limit(max_short_side + 1).collect()
        )
        if not labels:
            return entries.select("key", col("value").alias("loading")), 0.0
        if len(labels) <= max_short_side:
            return solve(entries, pa.array(sorted(label for (label,) in labels)))
    return _solve_by_lanczos(entries)


def _solve_by_key_gram(entries: DataFrame, keys: pa.Array) -> tuple[DataFrame, float]:
    gram_matrix, _ = _sum_outer_products(
        _to_sparse_vectors(entries, "step", "key"), keys
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    loadings = eigenvectors[:, -1] * math.copysign(1, eigenvectors[:, -1].sum())
    loadings_df = entries.sparkSession.createDataFrame(
        pa.table({"key": keys, "loading": loadings})
    )
    return loadings_df, float(eigenvalues[-1])


def _solve_by_step_gram(entries: DataFrame, steps: pa.Array) -> tuple[DataFrame, float]:
    vectors_df = checkpoint_df(_to_sparse_vectors(entries, "key", "step"))
    gram_matrix, step_sums = _sum_outer_products(vectors_df, steps)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    weights = eigenvectors[:, -1] / math.sqrt(eigenvalues[-1])
    weights *= math.copysign(1, step_sums @ weights)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "loading": _to_dense_matrix(batch, steps) @ weights,
                }
            )

    return vectors_df.mapInArrow(compute_loadings, "key string, loading double"), float(
        eigenvalues[-1]
    )


def _to_sparse_vectors(entries: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Build one sparse vector per `group_col` value, stored as `label` and `value` arrays."""
    points = collect_list(struct(col(label_col).alias("label"), "value")).alias(
        "points"
    )
    return (
        entries.groupBy(group_col)
        .agg(points)
        .select(group_col, "points.label", "points.value")
    )


def _sum_outer_products(
    vectors_df: DataFrame, labels: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the vectors' outer products and the sum of the vectors themselves."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(labels) + 1, len(labels)))
        for batch in batches:
            block = _to_dense_matrix(batch, labels)
            total += np.vstack([block.T @ block, block.sum(axis=0)])
        yield pa.record_batch([np.arange(len(total)), list(total)], ["line", "sums"])

    matrix_rows = (
        vectors_df.mapInArrow(sum_partition, "line bigint, sums array<double>")
        .groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
        .collect()
    )
    total = np.array(
        [row.sums.toArray() for row in sorted(matrix_rows, key=lambda row: row.line)]
    )
    return total[:-1], total[-1]


def _to_dense_matrix(batch: pa.RecordBatch, labels: pa.Array) -> np.ndarray:
    block = np.zeros((len(batch), len(labels)))
    row_indices = np.repeat(
        np.arange(len(batch)), batch["label"].value_lengths().to_numpy()
    )
    col_indices = pc.index_in(batch["label"].flatten(), labels).to_numpy()
    block[row_indices, col_indices] = batch["value"].flatten().to_numpy()
    return block


def _solve_by_lanczos(entries: DataFrame) -> tuple[DataFrame, float]:
    # Use a pseudo-random initial vector so that it has a component along every eigenvector.
    initial_loading = 1 + xxhash64("key") / 2.0**63
    vector_df = entries.select("key").distinct().withColumn("loading", initial_loading)
    for _ in range(_MAX_RESTARTS):
        vector_df, eigenvalue, converged = _refine_eigenpair(entries, vector_df)
        if converged:
            sign = math.copysign(1, vector_df.agg(F.sum("loading")).first()[0])
            return vector_df.withColumn("loading", col("loading") * sign), eigenvalue
    raise ArithmeticError("the leading eigenvector did not converge")


def _refine_eigenpair(
    entries: DataFrame, vector_df: DataFrame
) -> tuple[DataFrame, float, bool]:
    """Run one Lanczos cycle from `vector_df`; return the best eigenpair and whether it converged.

    For each key, `basis` holds its entry in each orthonormal basis vector, and `rest` holds its
    entry in the residual that becomes the next basis vector.
    """
    basis_df = vector_df.select(
        "key", array().cast("array<double>").alias("basis"), "loading"
    )
    basis_df = basis_df.withColumnRenamed("loading", "rest")
    projected_matrix = np.zeros((_BASIS_SIZE, _BASIS_SIZE))
    norm = _residual_norm(basis_df)
    for size in range(1, _BASIS_SIZE + 1):
        basis_vector = col("rest") / norm
        product_df = _gram_matvec(
            entries, basis_df.select("key", basis_vector.alias("factor"))
        )
        basis_df = basis_df.select(
            "key", array_append("basis", basis_vector).alias("basis")
        )
        basis_df = checkpoint_df(basis_df.join(product_df, "key"))
        # Reorthogonalize: the second pass removes basis components left by rounding in the first.
        for _ in range(2):
            dot_products = (F.sum(col("basis")[i] * col("rest")) for i in range(size))
            coefficients = np.array(basis_df.agg(*dot_products).first())
            projected_matrix[size - 1, :size] += coefficients
            basis_df = basis_df.withColumn(
                "rest", col("rest") - _linear_combination(coefficients)
            )
        norm = _residual_norm(basis_df)
        eigenvalues, eigenvectors = np.linalg.eigh(projected_matrix[:size, :size])
        converged = norm * abs(eigenvectors[-1, -1]) <= _TOLERANCE * eigenvalues[-1]
        if converged:
            break
    eigenvector_df = basis_df.select(
        "key", _linear_combination(eigenvectors[:, -1]).alias("loading")
    )
    return eigenvector_df, float(eigenvalues[-1]), converged


def _gram_matvec(entries: DataFrame, key_vector_df: DataFrame) -> DataFrame:
    weighted_sum = F.sum(col("value") * col("factor"))
    step_vector_df = (
        lookup_join(entries, key_vector_df, ["key"])
        .groupBy("step")
        .agg(weighted_sum.alias("factor"))
    )
    return (
        lookup_join(entries, step_vector_df, ["step"])
        .groupBy("key")
        .agg(weighted_sum.alias("rest"))
    )


def _linear_combination(weights: np.ndarray) -> Column:
    return sum(col("basis")[i] * float(weight) for i, weight in enumerate(weights))


def _residual_norm(basis_df: DataFrame) -> float:
    return math.sqrt(basis_df.agg(F.sum(col("rest") ** 2)).first()[0])
