"""Minute-level anomaly detection against per-coin baselines.

Each minute has three features: price change, price range and volume change. The anomaly score is
the Mahalanobis distance from the coin's mean feature vector, so a combination that is rare for
the coin scores high even when no single feature is extreme. The baseline is fitted twice, the
second time excluding the outliers found in the first pass, so that one large spike does not mask
smaller ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    var_pop,
    when,
)

from tickloom.functions.numbers import finite_or_null, is_positive, log_ratio
from tickloom.functions.times import DAY, MINUTE, period_index, period_start
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import with_previous
from tickloom.plans.inputs import filter_priced_ticks
from tickloom.sources.tables import load_ticks
from tickloom.sources.workspace import checkpoint_df

FEATURES = ("move_pct", "range_pct", "volume_change_pct")
MIN_MINUTES = 10

# With normally distributed features, 1 in 10,000 minutes would exceed this distance.
ANOMALY_SCORE_THRESHOLD = 4.594

# Added to each variance so that a 0.01% change is not anomalous, even for a pegged coin.
_NOISE_VARIANCE = 0.01**2


def extract_minute_features(ticks: DataFrame) -> DataFrame:
    """Compute features for each minute with a priced tick, as log ratios scaled by 100.

    Changes across a gap are divided by the square root of the elapsed minutes, assuming a random
    walk. A coin's first minute has only a range; its price and volume changes default to zero.
    """
    minute_stats = (
        filter_priced_ticks(ticks)
        .groupBy("coin_id", period_start("api_timestamp", MINUTE).alias("window_start"))
        .agg(
            avg("price").alias("price"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(finite_or_null("volume_24h")).alias("volume"),
        )
    )
    day, minute = (period_index("window_start", seconds) for seconds in (DAY, MINUTE))
    lagged = with_previous(
        minute_stats, ["coin_id"], "window_start", ["price", "volume"], day
    )
    gap_scale = coalesce(
        sqrt(minute - period_index("previous.window_start", MINUTE)), lit(1)
    )

    def log_change_pct(new_col: str, old_col: str) -> Column:
        both_positive = is_positive(new_col) & is_positive(old_col)
        return when(both_positive, 100 * log_ratio(new_col, old_col)).otherwise(0.0)

    return lagged.select(
        "coin_id",
        "window_start",
        (log_change_pct("price", "previous.price") / gap_scale).alias("move_pct"),
        log_change_pct("high", "low").alias("range_pct"),
        (log_change_pct("volume", "previous.volume") / gap_scale).alias(
            "volume_change_pct"
        ),
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Fit each coin's feature `means` and the LDL decomposition of its covariance matrix.

    `slopes[i][j]` is the regression coefficient of feature i on the residual of an earlier feature
    j, and `variances[i]` is its residual variance. Unlike inverting the covariance matrix, this is
    numerically stable when a single spike makes the features nearly collinear.
    """
    slopes, variances = [], []
    for name in FEATURES:
        feature_slopes = []
        for prev_name, prev_slopes, variance in zip(FEATURES, slopes, variances):
            explained_cov = sum(
                a * b * v for a, b, v in zip(feature_slopes, prev_slopes, variances)
            )
            feature_slopes.append(
                (covar_pop(name, prev_name) - explained_cov) / variance
            )
        residual_var = var_pop(name) - sum(
            a * a * v for a, v in zip(feature_slopes, variances)
        )
        variances.append(greatest(residual_var, lit(0.0)) + _NOISE_VARIANCE)
        slopes.append(feature_slopes)
    return features.groupBy("coin_id").agg(
        count("*").alias("minute_count"),
        array([avg(name) for name in FEATURES]).alias("means"),
        array([array(feature_slopes) for feature_slopes in slopes]).alias("slopes"),
        array(variances).alias("variances"),
    )


def score_minutes(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `anomaly_score`, which is null for coins without a baseline."""
    means, slopes, variances = map(col, ("means", "slopes", "variances"))
    residuals = []
    for i, name in enumerate(FEATURES):
        expected = sum(slopes[i][j] * residual for j, residual in enumerate(residuals))
        residuals.append(col(name) - means[i] - expected)
    squared_distance = sum(
        residual * residual / variances[i] for i, residual in enumerate(residuals)
    )
    joined = lookup_join(features, baselines, ["coin_id"], "left")
    return joined.select(
        *features.columns, sqrt(squared_distance).alias("anomaly_score")
    )


def find_anomalies(
    ticks: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return per-minute features, scores and `is_anomaly`. Coins with too few minutes score null."""
    features = checkpoint_df(extract_minute_features(ticks))
    initial_baselines = fit_baselines(features).filter(
        col("minute_count") >= MIN_MINUTES
    )
    inliers = score_minutes(features, initial_baselines).filter(
        col("anomaly_score") <= threshold
    )
    scored = score_minutes(features, fit_baselines(inliers))
    return scored.withColumn(
        "is_anomaly", coalesce(col("anomaly_score") > threshold, lit(False))
    )


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each coin's minutes for anomalous combinations of price change, range and volume."""
    return find_anomalies(load_ticks(spark, data_dir))
