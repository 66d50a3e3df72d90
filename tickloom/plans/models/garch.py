"""Per-coin GARCH(1,1) with variance targeting: the long-run variance is the mean squared return.

In units of the long-run variance, the conditional variance is `1 + alpha * excess`, where `excess`
starts at 0 and is updated to `beta * excess + (squared return - 1)` after each return. This linear
recurrence depends only on beta, so a coin's history can be processed as weekly slices in parallel
tasks. The slices' log-likelihoods are then summed for all candidate (alpha, beta) pairs at once.
"""

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    col,
    lit,
    log,
    max_by,
    pandas_udf,
    size,
    struct,
    transform,
)

from tickloom.operators.recurrences import slice_initial_state
from tickloom.operators.series import PackedSeries
from tickloom.plans.inputs import minute_returns
from tickloom.sources.tables import load_bars

MIN_RETURNS = 60

# The search grid covers multiples of 0.05 with alpha + beta < 1. For each beta it also includes
# alphas that bring the sum close to 1, to fit series with highly persistent volatility.
_GRID_STEPS = 20
_HIGH_PERSISTENCE = (0.98, 0.995)
_BETAS = np.arange(_GRID_STEPS) / _GRID_STEPS
_CANDIDATES = [
    (float(alpha), beta_index)
    for beta_index, beta in enumerate(_BETAS)
    for alpha in [
        *_BETAS[: _GRID_STEPS - beta_index],
        *(round(s - beta, 3) for s in _HIGH_PERSISTENCE),
    ]
    if alpha > 0 or beta == 0
]
_ALPHAS, _BETA_PLACES = map(np.array, zip(*_CANDIDATES))


def fit_garch(returns: PackedSeries) -> DataFrame:
    """Grid-search each coin's maximum-likelihood alpha and beta, and forecast its next variance."""

    @pandas_udf("array<double>")
    def excess_increments_udf(slices: pd.Series, scales: pd.Series) -> pd.Series:
        rows = zip(slices, scales)
        return pd.Series(
            [_excess_variance_increments(values**2 / scale) for values, scale in rows]
        )

    @pandas_udf("array<double>")
    def neg_log_likelihoods_udf(
        slices: pd.Series, scales: pd.Series, initial_states: pd.Series
    ) -> pd.Series:
        rows = zip(slices, scales, initial_states)
        return pd.Series(
            [
                _negative_log_likelihoods(values**2 / scale, state)
                for values, scale, state in rows
            ]
        )

    slice_window = Window.partitionBy("key").orderBy("slice")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum(size("values")).over(full_window)
    sum_of_squares = F.sum(
        aggregate("values", lit(0.0), lambda acc, r: acc + r * r)
    ).over(full_window)
    zeros = array_repeat(lit(0.0), len(_BETAS))
    slices = (
        returns.slices.withColumns(
            {"return_count": count, "base_variance": sum_of_squares / count}
        )
        .where((col("return_count") >= MIN_RETURNS) & (col("base_variance") > 0))
        .withColumn(
            "decays", transform(lit(_BETAS), lambda beta: beta ** size("values"))
        )
        .withColumn("added", excess_increments_udf("values", "base_variance"))
        .withColumn(
            "start",
            slice_initial_state(slice_window, zeros, col("decays"), col("added")),
        )
        .withColumn(
            "misfits",
            array_to_vector(
                neg_log_likelihoods_udf("values", "base_variance", "start")
            ),
        )
    )
    coins = slices.groupBy("key", "return_count", "base_variance").agg(
        vector_to_array(Summarizer.sum(col("misfits"))).alias("misfits"),
        max_by(struct("start", "decays", "added"), "slice").alias("last"),
    )

    best_index = (array_position("misfits", array_min("misfits")) - 1).cast("int")
    fitted = coins.withColumns(
        {
            "alpha": lit(_ALPHAS)[best_index],
            "place": lit(_BETA_PLACES.astype(np.int32))[best_index],
        }
    )
    last, beta_index = col("last"), col("place")
    excess = (
        last["start"][beta_index] * last["decays"][beta_index]
        + last["added"][beta_index]
    )
    constant = col("return_count") * log(2 * math.pi * col("base_variance"))
    return fitted.select(
        col("key").alias("coin_id"),
        "return_count",
        "base_variance",
        "alpha",
        (col("place") / _GRID_STEPS).alias("beta"),
        (-0.5 * (constant + array_min("misfits"))).alias("log_likelihood"),
        (col("base_variance") * (1 + col("alpha") * excess)).alias("next_variance"),
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each coin and forecast the variance of its next minute's return."""
    return fit_garch(PackedSeries.of(minute_returns(load_bars(spark, data_dir))))


def _excess_variance_increments(squared_returns: np.ndarray) -> np.ndarray:
    """Return each beta's excess variance after these scaled squared returns, starting from 0."""
    return _BETAS[:, None] ** np.arange(len(squared_returns))[::-1] @ (
        squared_returns - 1
    )


def _negative_log_likelihoods(
    squared_returns: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Return -2 * log-likelihood of one slice for each candidate, up to an additive constant."""
    excess = np.empty((len(_BETAS), len(squared_returns)))
    excess[:, 0], excess[:, 1:] = initial_state, squared_returns[:-1] - 1
    # Prefix scan: each pass doubles the number of recurrence terms accumulated.
    stride = 1
    while stride < len(squared_returns):
        excess[:, stride:] += _BETAS[:, None] ** stride * excess[:, :-stride]
        stride *= 2
    variances = 1 + _ALPHAS[:, None] * excess[_BETA_PLACES]
    return np.log(variances).sum(axis=1) + (squared_returns / variances).sum(axis=1)
