from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.functions.geometry import BoxTree, Tile
from riskmill.operators.neighbours import (
    APPROX_PROBE_SHARES,
    MINKOWSKI_POWERS,
    TilingConfig,
    find_nearest_neighbours,
    knn_self_join,
)
from riskmill.plans import modelling, sampling
from tests.support import (
    brute_force_neighbours,
    to_pandas,
    load_labels,
    prepare_reference_features,
    make_features_df,
)

BROADCAST_TILING = TilingConfig()
SMALL_TILES = TilingConfig(
    broadcast_points=0, min_points=40, max_points=40, max_queries=25
)
MANY_CELLS = replace(SMALL_TILES, samples_per_cell=4)
CROWDED_CELLS = replace(SMALL_TILES, max_cells=3)


def generate_points(seed, size):
    """Generate integer-valued points so distances tie. A third are identical; a few are outliers."""
    points = (
        np.random.default_rng(seed).integers(0, [2, 3, 40, 40], (size, 4)).astype(float)
    )
    points[::3] = [1, 1, 20, 20]
    points[1::97] *= 1000
    return points


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 1500),
    st.integers(1, 12),
    st.sampled_from([1, 2]),
)
def test_tile_search_matches_brute_force(seed, size, k, power):
    points = generate_points(seed, size) + 1e6
    queries = generate_points(seed + 1, 60) + 1e6
    _, indices, distances, _ = Tile(points, power).nearest(queries, k)
    expected_indices, expected_distances = brute_force_neighbours(
        queries, points, k, power
    )
    assert indices.tolist() == expected_indices.ravel().tolist()
    np.testing.assert_allclose(distances, expected_distances.ravel())


@pytest.mark.parametrize(
    "metric, tiling",
    [
        ("euclidean", BROADCAST_TILING),
        ("euclidean", MANY_CELLS),
        ("manhattan", MANY_CELLS),
        ("euclidean", CROWDED_CELLS),
    ],
)
def test_knn_join_is_exact_for_any_tiling(spark, metric, tiling):
    points = generate_points(1, 900)
    queries = generate_points(2, 400)
    actual = find_nearest_neighbours(
        make_features_df(spark, "query_id", queries),
        make_features_df(spark, "point_id", points),
        5,
        metric,
        tiling,
    )
    actual = to_pandas(actual, "query_id", "neighbour_rank")
    indices, distances = brute_force_neighbours(
        queries, points, 5, MINKOWSKI_POWERS[metric]
    )
    assert actual.point_id.tolist() == indices.ravel().tolist()
    np.testing.assert_allclose(actual.distance, distances.ravel())


@pytest.mark.parametrize("metric", MINKOWSKI_POWERS)
@pytest.mark.parametrize(
    "tiling", [BROADCAST_TILING, TilingConfig(0, min_points=400, max_points=400)]
)
def test_approximate_search_recall_exceeds_90_percent(
    spark, medium_data, metric, tiling
):
    points = prepare_reference_features(medium_data).to_numpy()
    queries = prepare_reference_features(medium_data, "screenings")[::40]
    input_dfs = make_features_df(
        spark, "query_id", queries.to_numpy()
    ), make_features_df(spark, "point_id", points)
    actual = find_nearest_neighbours(
        *input_dfs, 5, metric, tiling, APPROX_PROBE_SHARES[metric]
    )
    actual = (
        to_pandas(actual, "query_id", "neighbour_rank")
        .distance.to_numpy()
        .reshape(-1, 5)
    )
    _, exact_distances = brute_force_neighbours(
        queries.to_numpy(), points, 5, MINKOWSKI_POWERS[metric]
    )
    is_true_neighbour = actual <= exact_distances[:, -1:] + 1e-9
    assert (
        is_true_neighbour.all(axis=1) if metric == "euclidean" else is_true_neighbour
    ).mean() >= 0.92


@pytest.mark.parametrize("metric", MINKOWSKI_POWERS)
def test_probes_per_query_grow_sublinearly_with_cell_count(medium_data, metric):
    points, queries = (
        prepare_reference_features(medium_data).to_numpy(),
        prepare_reference_features(medium_data, "screenings")[::40],
    )
    queries, power = queries.to_numpy(), MINKOWSKI_POWERS[metric]
    kth_distances = brute_force_neighbours(queries, points, 5, power)[1][:, -1]

    def compute_mean_probes(cell_size, probe_share):
        probes = BoxTree.fit(points, cell_size).within(
            queries, (probe_share * kth_distances) ** power, power
        )
        return probes.shape[1] / len(queries)

    coarse_probes, fine_probes = (
        compute_mean_probes(size, APPROX_PROBE_SHARES[metric]) for size in (320, 20)
    )
    assert fine_probes < min(2.5 * coarse_probes, 0.5 * compute_mean_probes(20, 1.0))


def test_self_join_includes_duplicates_but_excludes_self_matches(spark):
    df = make_features_df(spark, "id", np.array([[0.0]] * 5 + [[3.0]]))
    actual = to_pandas(knn_self_join(df, "id", 2), "query_id", "neighbour_rank")
    assert actual.point_id.tolist() == [1, 2, 0, 2, 0, 1, 0, 1, 0, 1, 0, 1]
    assert actual.distance.tolist() == [0] * 10 + [3, 3]
    assert knn_self_join(df, "id", 9).count() == 6 * 5


def test_minority_neighbours(spark, medium_data):
    patients = prepare_reference_features(medium_data)
    minority = patients[load_labels(medium_data, patients.index) == 1]
    indices, distances = brute_force_neighbours(
        minority.to_numpy(), minority.to_numpy(), 6, 2
    )
    non_self_mask = indices != np.arange(len(minority))[:, None]
    actual = to_pandas(
        sampling.minority_neighbours(spark, medium_data), "patient_id", "neighbour_rank"
    )
    assert (
        actual.neighbour_id.tolist() == minority.index[indices[non_self_mask]].tolist()
    )
    np.testing.assert_allclose(actual.distance, distances[non_self_mask], atol=1e-9)


def test_finds_nearest_patients_for_every_screening(spark, awkward_data):
    patients = prepare_reference_features(awkward_data)
    screenings = prepare_reference_features(awkward_data, "screenings")
    _, distances = brute_force_neighbours(
        screenings.to_numpy(), patients.to_numpy(), 5, 1
    )
    actual = sampling.approx_nearest_patients(spark, awkward_data, probe_share=1)
    actual = to_pandas(actual, "screening_id", "neighbour_rank")
    np.testing.assert_allclose(actual.distance, distances.ravel(), atol=1e-9)
    offsets = (
        screenings.loc[actual.screening_id] - patients.loc[actual.patient_id].to_numpy()
    )
    np.testing.assert_allclose(actual.distance, np.abs(offsets).sum(axis=1), atol=1e-9)
    assert not actual.duplicated(["screening_id", "patient_id"]).any()


def test_knn_scores(spark, awkward_data):
    patients = prepare_reference_features(awkward_data)
    screenings = prepare_reference_features(awkward_data, "screenings")
    indices, distances = brute_force_neighbours(
        screenings.to_numpy(), patients.to_numpy(), 5, 2
    )
    votes = load_labels(awkward_data, patients.index)[indices]
    actual = to_pandas(
        modelling.knn_scores(spark, awkward_data, probe_share=1), "screening_id"
    )
    assert actual.screening_id.tolist() == screenings.index.tolist()
    np.testing.assert_allclose(actual.probability, votes.mean(axis=1))
    np.testing.assert_allclose(
        actual.weighted_probability, np.average(votes, 1, 1 / distances)
    )


def test_cross_cell_merge_avoids_window_and_breaks_ties_by_lowest_id(spark, capsys):
    points = generate_points(3, 300)
    queries = generate_points(4, 60)
    tagged_df = make_features_df(spark, "point_id", points).selectExpr(
        "-point_id AS tag", "*"
    )
    neighbours_df = find_nearest_neighbours(
        make_features_df(spark, "query_id", queries), tagged_df, 5, tiling=MANY_CELLS
    )
    neighbours_df.explain()
    assert "Window" not in capsys.readouterr().out
    indices, _ = brute_force_neighbours(queries, points, 5, 2)
    assert (
        -to_pandas(neighbours_df, "query_id", "neighbour_rank").tag
    ).tolist() == indices.ravel().tolist()
