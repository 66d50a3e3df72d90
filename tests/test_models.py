"""Validate fitted models against reference implementations and held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    at,
    bar,
    make_bars_df,
    records,
    run_sql,
    make_tick,
    make_ticks_df,
    arrow_to_tuples,
    parametrize_queries,
)
from tickloom.plans.market.comovement import market_factor_loadings
from tickloom.plans.models.anomalies import (
    ANOMALY_SCORE_THRESHOLD,
    FEATURES,
    find_anomalies,
    tick_anomaly_scores,
)
from tickloom.plans.models.clusters import cluster_coins, coin_behaviour_clusters
from tickloom.plans.models.garch import garch_volatility_fit
from tickloom.plans.models.next_bar import (
    next_bar_alert_model,
    predict_alerts,
    predict_ranges,
    volatility_forecast,
)
from tickloom.plans.models.plain_sql import COIN_FEATURES, HELD_OUT_EXAMPLES
from tickloom.plans.plain_sql import RETURNS
from tickloom.sources.tables import load_bars


def returns_by_coin(data_dir):
    """Pivot log returns to one row per minute and one column per coin."""
    returns = run_sql(f"FROM {RETURNS}", data_dir).to_pandas()
    return returns.pivot(
        index="bar_start", columns="coin_id", values="log_return"
    ).sort_index()


def run_garch(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and next variance; alpha and beta may be arrays."""
    base_variance = np.mean(returns**2)
    log_likelihood, variance = 0, base_variance
    for value in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + value**2 / variance) / 2
        )
        variance = (
            (1 - alpha - beta) * base_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def area_under_roc(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (~labels).sum())


@parametrize_queries(garch_volatility_fit)
def test_garch_likelihood_matches_or_exceeds_grid_search(result, data_dir):
    series = {
        coin_id: column.dropna().to_numpy()
        for coin_id, column in returns_by_coin(data_dir).items()
    }
    series = {
        coin_id: values
        for coin_id, values in series.items()
        if len(values) >= 60 and values.any()
    }
    param_grid = np.array(
        [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    ).T

    fits = arrow_to_tuples(result)
    assert [fit[0] for fit in fits] == sorted(series)
    for coin_id, count, base_variance, alpha, beta, *fit_outputs in fits:
        returns = series[coin_id]
        assert (count, base_variance) == pytest.approx(
            (len(returns), np.mean(returns**2)), rel=1e-9, abs=0
        )
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert fit_outputs == pytest.approx(
            run_garch(returns, alpha, beta), rel=1e-8, abs=0
        )
        assert fit_outputs[0] >= run_garch(returns, *param_grid)[0].max() - 1e-6


@parametrize_queries(market_factor_loadings)
def test_factor_loadings_match_dense_eigendecomposition(result, data_dir):
    returns = returns_by_coin(data_dir)
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    actual = arrow_to_tuples(result)
    assert [row[:2] for row in actual] == list(returns.count().items())
    if actual:
        matrix = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
        loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
        explained_variance_ratio = eigenvalues[-1] / eigenvalues.sum()
        assert [row[2:] for row in actual] == [
            pytest.approx((loading, explained_variance_ratio)) for loading in loadings
        ]


@parametrize_queries(coin_behaviour_clusters, on=["sf0.01", "sf0.1"])
def test_clusters_are_compact_converged_and_deterministic(spark, result, data_dir):
    actual = arrow_to_tuples(result)
    features = (
        run_sql(COIN_FEATURES, data_dir).to_pandas().set_index("coin_id").sort_index()
    )
    assert [row[:3] for row in actual] == [
        pytest.approx(row[:3]) for row in features.itertuples()
    ]

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = np.array([row[3] for row in actual])
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    assert [
        row[3] for row in records(coin_behaviour_clusters(spark, data_dir))
    ] == list(labels)


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    rows = [
        bar(f"{kind}-{coin_index}", minute, 100.0, 100.0, 100.0 + kind)
        for kind in range(kinds)
        for coin_index in range(3)
        for minute in range(30)
    ]
    clustered_df = cluster_coins(
        make_bars_df(spark, *rows, bar("rare", 0, 1.0), bar(None, 0, math.nan))
    )
    assert records(clustered_df.groupBy("cluster_id").count()) == [
        (kind, 3) for kind in range(kinds)
    ]


@parametrize_queries(next_bar_alert_model)
def test_alert_forecasts_cover_exactly_the_last_day(result, data_dir):
    actual = arrow_to_tuples(result)
    expected = arrow_to_tuples(run_sql(HELD_OUT_EXAMPLES, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(0 <= probability <= 1 for *_, probability in actual)


@parametrize_queries(volatility_forecast)
def test_range_forecasts_cover_exactly_the_last_day(result, data_dir):
    actual = arrow_to_tuples(result)
    expected = arrow_to_tuples(run_sql(HELD_OUT_EXAMPLES, data_dir))
    assert [row[:3] for row in actual] == [
        (*row[:2], pytest.approx(row[3])) for row in expected
    ]
    assert all(math.isfinite(prediction) for *_, prediction in actual)


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecasts_outperform_baselines_on_held_out_day(spark, data_dir, tmp_path):
    ground_truth = run_sql(HELD_OUT_EXAMPLES, data_dir).to_pandas()

    predictions_df = next_bar_alert_model(spark, data_dir, report=f"{tmp_path}/alerts")
    scored = ground_truth.merge(predictions_df.toArrow().to_pandas())
    model_metric, baseline_auc = (
        area_under_roc(scored[column], scored.next_alerts)
        for column in ("alert_probability", "range")
    )
    assert model_metric >= baseline_auc + 0.03
    [reported_aucs] = records(spark.read.parquet(f"{tmp_path}/alerts"))
    assert reported_aucs == pytest.approx((model_metric, baseline_auc), abs=1e-6)

    scored = (
        volatility_forecast(spark, data_dir, f"{tmp_path}/ranges").toArrow().to_pandas()
    )
    [(model_metric, *baseline_rmses)] = records(
        spark.read.parquet(f"{tmp_path}/ranges")
    )
    errors = scored.predicted_log_range - scored.next_log_range
    assert model_metric == pytest.approx(math.sqrt((errors**2).mean()))
    assert model_metric <= 0.9 * min(baseline_rmses)


@pytest.mark.parametrize("predict", [predict_alerts, predict_ranges])
def test_forecasts_have_no_lookahead_bias(spark, hostile_dir, predict):
    bars_df = load_bars(spark, hostile_dir)
    full_predictions = {
        row[:2]: row[3] for row in records(predict(bars_df).predictions)
    }
    cutoff = sorted(start for _, start in full_predictions)[len(full_predictions) // 2]
    truncated_predictions = records(
        predict(bars_df.where(col("window_start") <= cutoff)).predictions
    )
    assert truncated_predictions
    assert [row[3] for row in truncated_predictions] == [
        full_predictions[row[:2]] for row in truncated_predictions
    ]


def test_anomaly_detection_uses_per_coin_baselines(spark):
    rng = random.Random(9)
    rows = [make_tick("rare", 0, 1.0), make_tick("rare", 60, 9.0)]
    for coin_id, noise_scale in (("calm", 0.0005), ("wild", 0.02)):
        price = 100.0
        for minute in range(200):
            price *= 1 + {50: 0.01, 150: 9.0}.get(
                minute, rng.uniform(-noise_scale, noise_scale)
            )
            rows.append(
                make_tick(
                    coin_id, 60 * minute, price, volume=1.0 if minute < 100 else 2.0
                )
            )

    scored_df = find_anomalies(make_ticks_df(spark, *rows))
    expected = [
        ("calm", 50),
        ("calm", 100),
        ("calm", 150),
        ("wild", 100),
        ("wild", 150),
    ]
    actual = records(scored_df.where("is_anomaly"), "coin_id", "window_start")
    assert actual == [(coin_id, at(60 * minute)) for coin_id, minute in expected]
    assert (
        records(scored_df.where("anomaly_score IS NULL"), "coin_id") == [("rare",)] * 2
    )


@parametrize_queries(tick_anomaly_scores)
def test_anomaly_scores_match_mahalanobis_distance_from_inliers(result):
    def compute_mahalanobis(points, reference_points):
        centered = points - reference_points.mean(axis=0)
        inverse_covariance = np.linalg.inv(
            np.cov(reference_points.T, ddof=0) + 0.01**2 * np.eye(len(FEATURES))
        )
        return np.sqrt((centered @ inverse_covariance * centered).sum(axis=1))

    for _, coin_rows in result.to_pandas().groupby("coin_id"):
        points, expected = coin_rows[list(FEATURES)].to_numpy(), np.nan
        if len(points) >= 10:
            expected = compute_mahalanobis(
                points,
                points[compute_mahalanobis(points, points) <= ANOMALY_SCORE_THRESHOLD],
            )
        np.testing.assert_allclose(
            coin_rows.anomaly_score, expected, rtol=1e-6, atol=1e-9
        )


@parametrize_queries(tick_anomaly_scores, on=["sf0.01"])
def test_anomaly_rate_is_low_on_typical_market_data(result):
    rows = result.to_pylist()
    assert 0 < sum(row["is_anomaly"] for row in rows) <= 0.05 * len(rows)
