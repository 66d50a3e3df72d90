"""Co-movement analysis of coins based on one-minute returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickloom.defaults import LEAD_COIN
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import correlate
from tickloom.operators.crowds import repartition_for_fanout
from tickloom.operators.joins import lookup_join
from tickloom.operators.principal import first_principal_component
from tickloom.operators.series import PackedSeries
from tickloom.operators.similarity import find_candidate_pairs
from tickloom.plans.inputs import minute_returns, explode_watchlists
from tickloom.sources.tables import load_bars, load_watchlists
from tickloom.sources.workspace import checkpoint_df

# Minimum sample size, in minutes, for a meaningful correlation.
MIN_MINUTES = 30

_COIN_PAIR_RENAMES = {
    "key_a": "coin_a",
    "key_b": "coin_b",
    "common_count": "minute_count",
}
_COINS_PER_CHUNK = 64


def regress_on_lead_coin(bars: DataFrame, lead_coin: str) -> DataFrame:
    """Compute every other coin's beta and correlation to the lead coin over overlapping minutes."""
    is_lead = col("coin_id") == lead_coin
    lead_returns = minute_returns(bars.filter(is_lead)).select(
        "minute", col("log_return").alias("lead")
    )
    paired_returns = lookup_join(
        minute_returns(bars.filter(~is_lead)), lead_returns, ["minute"]
    )

    covariance = covar_pop("log_return", "lead")
    lead_variance, coin_variance = (
        when(F.min(name) < F.max(name), var_pop(name))
        for name in ("lead", "log_return")
    )
    return (
        paired_returns.groupBy("coin_id")
        .agg(
            count("*").alias("minute_count"),
            try_divide(covariance, lead_variance).alias("beta"),
            try_divide(covariance, sqrt(lead_variance * coin_variance)).alias(
                "correlation"
            ),
        )
        .filter(col("minute_count") >= MIN_MINUTES)
    )


def lead_coin_beta(
    spark: SparkSession, data_dir: str, lead_coin: str = LEAD_COIN
) -> DataFrame:
    """Compute the beta of each coin's minute returns against the lead coin."""
    return regress_on_lead_coin(load_bars(spark, data_dir), lead_coin)


def correlate_watched_pairs(watchlists: DataFrame, returns: PackedSeries) -> DataFrame:
    """Compute the correlation once for each pair of coins that share a watchlist.

    The output requires enumerating the pairs. To limit the fan-out, coins with too few returns are
    filtered out first and identical watchlists are deduplicated. Each watchlist is then split into
    chunks that are expanded in separate tasks, so a very long one does not cause task skew.
    """
    eligible = returns.lengths().filter(col("length") >= MIN_MINUTES).select("key")
    members = explode_watchlists(watchlists).select(
        "watchlist_id", col("coin_id").alias("key")
    )
    distinct_lists = (
        lookup_join(members, eligible, ["key"], "semi")
        .groupBy("watchlist_id")
        .agg(sort_array(collect_list("key")).alias("coins"))
        .groupBy("coins")
        .count()
    )
    chunk_start = explode(sequence(lit(1), size("coins"), lit(_COINS_PER_CHUNK)))
    suffix = F.slice("coins", "start", size("coins")).alias("rest")
    pairs = (
        repartition_for_fanout(
            distinct_lists.withColumn("start", chunk_start).select("count", suffix),
            "rest",
        )
        .select(
            "*",
            posexplode(F.slice("rest", 1, _COINS_PER_CHUNK)).alias("place", "key_a"),
        )
        .withColumn("key_b", explode(F.slice("rest", col("place") + 2, size("rest"))))
        .groupBy("key_a", "key_b")
        .agg(F.sum("count").alias("watchlist_count"))
    )
    correlations = correlate(returns, pairs).filter(col("common_count") >= MIN_MINUTES)
    return correlations.withColumnsRenamed(_COIN_PAIR_RENAMES)


def watchlist_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the minute returns of each pair of coins that share a watchlist."""
    returns = PackedSeries.of(minute_returns(load_bars(spark, data_dir)))
    return correlate_watched_pairs(load_watchlists(spark, data_dir), returns)


def group_comoving_coins(
    watchlists: DataFrame, bars: DataFrame, min_correlation: float = 0.8
) -> DataFrame:
    """Assign each coin to its connected component in the graph of correlated watchlist pairs."""
    returns = PackedSeries.of(minute_returns(bars))
    pairs = correlate_watched_pairs(watchlists, returns)
    edges = pairs.filter(col("correlation") >= min_correlation)
    components = connected_components(edges, "coin_a", "coin_b").toDF(
        "coin_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    coins = returns.lengths().select(col("key").alias("coin_id"))
    return coins.join(
        lookup_join(components, sizes, ["group_id"]), "coin_id", "left"
    ).select(
        "coin_id",
        coalesce("group_id", "coin_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated watchlist coins so that their alerts can be bundled."""
    return group_comoving_coins(
        load_watchlists(spark, data_dir), load_bars(spark, data_dir)
    )


def find_highly_correlated_pairs(
    bars: DataFrame, min_correlation: float = 0.9, min_overlap: float = 0.5
) -> DataFrame:
    """Find highly correlated pairs that overlap on at least `min_overlap` of each coin's returns.

    Candidates are generated by hashing, so a few pairs may be missed. Each candidate is then
    verified with an exact correlation.
    """
    returns = PackedSeries.of(minute_returns(bars))
    candidates = find_candidate_pairs(
        returns, min_correlation, MIN_MINUTES, min_overlap
    )
    min_count = greatest(
        lit(MIN_MINUTES), min_overlap * greatest("length_a", "length_b")
    )
    return (
        correlate(returns, candidates)
        .filter(
            (col("common_count") >= min_count) & (col("correlation") >= min_correlation)
        )
        .drop("length_a", "length_b")
        .withColumnsRenamed(_COIN_PAIR_RENAMES)
    )


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all coins for pairs with near-identical returns, e.g. a coin and its wrapped token."""
    return find_highly_correlated_pairs(load_bars(spark, data_dir))


def extract_market_factor(bars: DataFrame) -> DataFrame:
    """Compute coin loadings on the first principal component of the standardized minute returns."""
    returns = checkpoint_df(minute_returns(bars))
    stats = checkpoint_df(
        returns.groupBy("coin_id")
        .agg(
            count("*").alias("return_count"),
            avg("log_return").alias("mean"),
            stddev_pop("log_return").alias("deviation"),
            (F.min("log_return") < F.max("log_return")).alias("varies"),
        )
        .filter((col("return_count") >= MIN_MINUTES) & col("varies"))
    )
    z_score = (col("log_return") - col("mean")) / col("deviation")
    entries = lookup_join(returns, stats, ["coin_id"]).select(
        "coin_id", "minute", z_score
    )
    loadings, eigenvalue = first_principal_component(
        entries.toDF("key", "step", "value")
    )

    # The sum of a coin's squared z-scores equals its return count.
    sum_squares = stats.select(F.sum("return_count")).scalar()
    return stats.join(loadings.withColumnRenamed("key", "coin_id"), "coin_id").select(
        "coin_id",
        "return_count",
        "loading",
        (eigenvalue / sum_squares).alias("explained_share"),
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the dominant market factor."""
    return extract_market_factor(load_bars(spark, data_dir))
