"""K-means clustering of coins by bar statistics, e.g. into pegged, illiquid, liquid and volatile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
)

from tickloom.functions.bars import log_range
from tickloom.plans.inputs import filter_valid_bars
from tickloom.sources.tables import load_bars
from tickloom.sources.workspace import checkpoint_df

CLUSTER_FEATURES = ("flat_share", "mean_log_range", "log_range_deviation")
MIN_BARS = 30

_COINS_PER_TASK = 100_000
_SEEDS = range(20)


def compute_coin_features(bars: DataFrame) -> DataFrame:
    """Compute clustering features for each coin with at least `MIN_BARS` valid bars."""
    return (
        filter_valid_bars(bars)
        .groupBy("coin_id")
        .agg(
            count("*").alias("bar_count"),
            avg((col("min_price") == col("max_price")).cast("double")).alias(
                "flat_share"
            ),
            avg(log_range()).alias("mean_log_range"),
            stddev_pop(log_range()).alias("log_range_deviation"),
        )
        .filter(col("bar_count") >= MIN_BARS)
    )


def cluster_coins(bars: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Return each coin's features and `cluster_id`, using k-means on the standardized features.

    No cluster is empty; `cluster_count` is reduced only if there are fewer distinct feature vectors.
    Features are rounded and rows are sorted first, so the seeded initialization is deterministic.
    """
    coins = checkpoint_df(compute_coin_features(bars))
    features = [F.round(name, 9) for name in CLUSTER_FEATURES]
    summary = coins.agg(
        count("*").alias("coins"),
        count_distinct(*features).alias("distinct"),
        array([avg(feature) for feature in features]).alias("means"),
        array([stddev_pop(feature) for feature in features]).alias("deviations"),
    ).first()
    cluster_count = min(cluster_count, summary.distinct)
    if cluster_count < 2:
        return coins.withColumn("cluster_id", lit(0))

    def standardize(feature: Column, mean: float, stddev: float) -> Column:
        return (feature - mean) / stddev if stddev else lit(0.0)

    scaled_features = array(
        list(map(standardize, features, summary.means, summary.deviations))
    )
    vectors = checkpoint_df(
        coins.repartition(1 + summary.coins // _COINS_PER_TASK, "coin_id")
        .sortWithinPartitions("coin_id")
        .withColumn("features", array_to_vector(scaled_features))
    )
    total_sum_of_squares = summary.coins * sum(map(bool, summary.deviations))
    return (
        _fit_kmeans(vectors, cluster_count, total_sum_of_squares / 2)
        .transform(vectors)
        .drop("features")
    )


def _fit_kmeans(
    vectors: DataFrame, cluster_count: int, target_cost: float
) -> KMeansModel:
    """Of the fits with no empty cluster, return the first to meet `target_cost`, else the best."""
    kmeans = KMeans(k=cluster_count, tol=1e-3, maxIter=300, predictionCol="cluster_id")
    candidates = []
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(vectors)
        if min(model.summary.clusterSizes) > 0:
            if model.summary.trainingCost <= target_cost:
                return model
            candidates.append(model)
    if not candidates:
        raise RuntimeError(
            f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
        )
    return min(
        candidates, key=lambda model: round(model.summary.trainingCost / target_cost, 6)
    )


def coin_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins by bar statistics so that each cluster can have its own alert threshold."""
    clustered = cluster_coins(load_bars(spark, data_dir))
    return clustered.select("coin_id", "flat_share", "mean_log_range", "cluster_id")
