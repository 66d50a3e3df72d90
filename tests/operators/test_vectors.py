"""Tests for the packed series, matrix and graph operators, using NumPy as the reference."""

import tracemalloc
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import make_df, get_query_plan, records
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import correlate
from tickloom.operators.exceedances import count_exceedances
from tickloom.operators.principal import first_principal_component
from tickloom.operators.series import PackedSeries, unpack_to_matrix
from tickloom.operators.similarity import find_candidate_pairs

POINT_COLUMNS = ["key", "step", "value"]


def key(number):
    return f"k{number:05d}"


def make_points_df(spark, matrix):
    """Convert a keys-by-steps matrix to a long-format DataFrame, skipping missing (NaN) values."""
    row_indices, steps = np.nonzero(~np.isnan(matrix))
    keys = pa.array(map(key, range(len(matrix)))).take(row_indices)
    return spark.createDataFrame(
        pa.table([keys, steps - 20, matrix[row_indices, steps]], POINT_COLUMNS)
    )


def with_missing_values(rng, matrix, fraction):
    return np.where(rng.random(matrix.shape) < fraction, np.nan, matrix)


@pytest.mark.parametrize(("steps_per_slice", "block_count"), [(1_000, 1), (7, 3)])
def test_correlate_uses_pairwise_complete_observations(
    spark, steps_per_slice, block_count
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(5, 1, (8, 60))
    matrix[0] = 0.1
    matrix[1, 30:], matrix[2, :30] = np.nan, np.nan
    matrix = with_missing_values(rng, matrix, 0.2)
    pairs = list(combinations(range(len(matrix)), 2))

    result_df = correlate(
        PackedSeries.of(make_points_df(spark, matrix), steps_per_slice),
        make_df(
            spark, [(key(a), key(b)) for a, b in pairs], "key_a string, key_b string"
        ),
        block_count,
    )
    correlations = pd.DataFrame(matrix.T).corr()
    assert records(result_df) == [
        (
            key(a),
            key(b),
            overlap,
            None if a == 0 else pytest.approx(correlations[a][b], rel=1e-9),
        )
        for a, b in pairs
        if (overlap := np.isfinite(matrix[a] + matrix[b]).sum())
    ]


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_correlate_streams_tiles_across_arrow_batch_boundaries(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = np.random.default_rng(2)
    matrix = with_missing_values(
        rng, rng.normal(np.arange(12)[:, None], 1, (12, 60)), 0.3
    )
    pairs = list(combinations(range(len(matrix)), 2))
    key_pairs = [(key(a), key(b)) for a, b in [*pairs, (3, 99), (98, 4)]]

    series = PackedSeries.of(make_points_df(session, matrix), 25)
    result_df = correlate(
        series, make_df(session, key_pairs, "key_a string, key_b string"), 2
    )
    correlations = pd.DataFrame(matrix.T).corr()
    assert records(result_df, "key_a", "key_b", "correlation") == [
        (key(a), key(b), pytest.approx(correlations[a][b], rel=1e-9)) for a, b in pairs
    ]
    assert "GroupsInArrow" not in get_query_plan(result_df)


def test_unpack_peak_memory_is_under_twice_the_matrix_size():
    bounds = np.arange(4_001, dtype=np.int32) * 500
    offsets = np.tile(np.arange(500), 4_000)
    arrays = [
        pa.ListArray.from_arrays(bounds, offsets.astype(dtype))
        for dtype in (np.int32, float)
    ]
    tracemalloc.start()
    matrix, _, _ = unpack_to_matrix(pa.table(arrays, ["offsets", "values"]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (matrix == np.arange(500)).all()
    assert peak_bytes < 2 * matrix.nbytes


@pytest.mark.parametrize("max_cells", [10**6, 50], ids=["one_slice", "many_slices"])
def test_exceedances_are_counted_per_group(spark, max_cells):
    rng = np.random.default_rng(5)
    matrix = with_missing_values(rng, rng.integers(0, 6, (6, 60)), 0.3)
    members = {1: [0], 2: [0, 1, 2, 3, 4, 5], 3: [5, 0, 2], 4: [1, 2], 5: [3, 4]}
    groups = [
        (limit, limit, [*map(key, rows), "unknown"]) for limit, rows in members.items()
    ]
    groups = make_df(
        spark, [*groups, (9, 0, [])], "group bigint, limit double, keys array<string>"
    )

    result_df = count_exceedances(make_points_df(spark, matrix), groups, max_cells)
    assert records(result_df, "group", "total", "key_count", "peak", "peak_step") == [
        (
            limit,
            exceeds.sum(),
            exceeds.any(axis=1).sum(),
            step_counts.max(),
            step_counts.argmax() - 20,
        )
        for limit, rows in members.items()
        if (step_counts := (exceeds := matrix[rows] > limit).sum(axis=0)).any()
    ]


def test_lsh_finds_correlated_pairs_with_few_false_positives(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(400, 200))
    matrix[1:100:2] = matrix[0:100:2] + 0.4 * matrix[1:100:2]
    series = PackedSeries.of(
        make_points_df(spark, with_missing_values(rng, matrix, 0.05)),
        steps_per_slice=90,
    )

    candidates = set(
        records(find_candidate_pairs(series, 0.9, 30, 0.5), "key_a", "key_b")
    )
    expected_pairs = {(key(number), key(number + 1)) for number in range(0, 100, 2)}
    assert len(expected_pairs - candidates) <= 1
    assert len(candidates) < 2 * len(expected_pairs)


@pytest.mark.parametrize("key_count", [400, 4_000, 12_000])
def test_recall_at_min_overlap_stays_high_as_key_count_grows(spark, key_count):
    """Each series has 200 of 300 steps. Correlated pairs overlap on 104, contiguous or scattered."""
    rng = np.random.default_rng(key_count)
    matrix = rng.normal(size=(key_count, 300))
    matrix[1:400:2] = matrix[0:400:2] + 0.41 * matrix[1:400:2]
    for pair in range(key_count // 2):
        steps = rng.permutation(300) if pair % 2 else np.arange(300)
        matrix[2 * pair, steps[200:]] = matrix[
            2 * pair + 1, np.roll(steps, 4)[:100]
        ] = np.nan
    series = PackedSeries.of(make_points_df(spark, matrix))

    candidates = set(
        records(find_candidate_pairs(series, 0.9, 30, 0.5), "key_a", "key_b")
    )
    for start in (0, 2):
        expected_pairs = {
            (key(number), key(number + 1)) for number in range(start, 400, 4)
        }
        assert len(expected_pairs & candidates) >= 0.9 * len(expected_pairs)
    assert len(candidates) < 0.003 * key_count**2


@pytest.mark.parametrize(
    ("keys", "steps"),
    [(50, 12), (12, 50), (30, 30)],
    ids=["few_steps", "few_keys", "iterated"],
)
def test_first_principal_component_matches_numpy_svd(spark, keys, steps):
    rng = np.random.default_rng(3)
    signal = np.outer(rng.normal(1, 1, keys), rng.normal(size=steps))
    matrix = with_missing_values(rng, signal + rng.normal(0, 0.3, signal.shape), 0.1)

    loadings, eigenvalue = first_principal_component(
        make_points_df(spark, matrix), max_short_side=20
    )
    vectors, singular_values, _ = np.linalg.svd(np.nan_to_num(matrix))
    expected = vectors[:, 0] * np.sign(vectors[:, 0].sum())
    assert eigenvalue == pytest.approx(singular_values[0] ** 2, rel=1e-9)
    assert [loading for _, loading in records(loadings)] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("edges_per_batch", [1, 7, 1_000])
def test_connected_components_handles_chains_stars_and_cliques(spark, edges_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = [int(node) for node in np.random.default_rng(4).permutation(40)]
    star = [(150, leaf) for leaf in range(100, 150)]
    clique = list(combinations(range(200, 205), 2))
    edges = [*pairwise(chain), *star, *clique, (201, 200), (202, 202)]
    result_df = connected_components(make_df(session, edges, "a int, b int"), "a", "b")
    nodes = sorted({node for edge in edges for node in edge})
    assert records(result_df) == [(node, node // 100 * 100) for node in nodes]
