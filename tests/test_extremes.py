"""Tests that extreme prices and timestamps for one coin do not fail a market-wide job."""

import math

from tests.support import (
    assert_same_rows,
    run_sql,
    arrow_to_tuples,
    parametrize_queries,
)
from tickloom.plans.layers.gold import gold_backfill_upsert
from tickloom.plans.layers.plain_sql import GOLD_BACKFILL_UPSERT
from tickloom.plans.market import comovement, ticks
from tickloom.plans.models import anomalies, clusters, garch, next_bar


@parametrize_queries(
    anomalies.tick_anomaly_scores,
    clusters.coin_behaviour_clusters,
    comovement.market_factor_loadings,
    comovement.watchlist_pair_correlation,
    garch.garch_volatility_fit,
    next_bar.volatility_forecast,
    ticks.realized_volatility,
    on=["extreme"],
)
def test_results_stay_finite(result):
    rows = arrow_to_tuples(result)
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@parametrize_queries(gold_backfill_upsert, on=["extreme"])
def test_backfill_handles_extreme_dates(result, data_dir):
    assert_same_rows(result, run_sql(GOLD_BACKFILL_UPSERT, data_dir))
