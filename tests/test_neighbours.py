"""Tests for nearest-neighbour search and borderline oversampling against a brute-force search."""

import numpy as np
import pandas as pd
import pytest
from riskframe.plans.sampling import borderline
from riskframe.sources.folders import read_current_version
from tests import brute_force


@pytest.fixture(scope="module")
def points(tables, results):
    results.start(
        borderline.borderline_oversample,
        borderline.borderline_points,
        borderline.approx_minority_neighbours,
    )
    return brute_force.scaled_points(tables.application_train, tables.features)


@pytest.fixture(scope="module")
def labels(tables):
    return tables.application_train.set_index("sk_id_curr").target


@pytest.fixture(scope="module")
def nearest(points, labels):
    return {
        row_id: brute_force.nearest_neighbors(points, row_id, 10)
        for row_id in labels.index[labels == 1]
    }


def test_borderline_status_matches_exact_majority_neighbour_count(
    results, labels, nearest
):
    actual = results(borderline.borderline_points)
    assert sorted(actual.sk_id_curr) == sorted(nearest)
    for row_id, majority_count, status in actual.itertuples(index=False):
        assert majority_count == (labels[nearest[row_id].index] == 0).sum()
        assert status == (
            "noise"
            if majority_count == 10
            else "danger" if majority_count >= 5 else "safe"
        )


def test_approx_neighbours_have_high_recall(results, points, labels, nearest):
    actual = results(borderline.approx_minority_neighbours)
    actual = actual.sort_values(["sk_id_curr", "distance", "neighbour_id"])
    assert actual.neighbour_rank.tolist() == list(range(1, 11)) * len(nearest)
    assert not actual.duplicated(["sk_id_curr", "neighbour_id"]).any()
    assert (actual.sk_id_curr != actual.neighbour_id).all()
    assert actual.neighbour_target.tolist() == labels[actual.neighbour_id].tolist()
    offsets = (
        points.loc[actual.sk_id_curr].to_numpy()
        - points.loc[actual.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-12
    )
    kth_distance = actual.sk_id_curr.map(lambda row_id: nearest[row_id].iloc[-1])
    assert (actual.distance <= kth_distance + 1e-12).mean() > 0.9


def test_synthetic_rows_interpolate_between_borderline_points_and_neighbours(
    spark, results, points, labels, nearest
):
    synthetic = results(borderline.borderline_oversample)
    minority = points[labels == 1]
    assert sorted(synthetic.synthetic_no) == list(
        range((labels == 0).sum() * 66 // 100 - len(minority))
    )
    assert (synthetic.target == 1).all() and synthetic.fraction.between(
        0, 1, "left"
    ).all()
    assert 0.45 < synthetic.fraction.mean() < 0.55
    danger_ids = {
        row_id
        for row_id, knn in nearest.items()
        if 5 <= (labels[knn.index] == 0).sum() <= 9
    }
    assert set(synthetic.base_id) == danger_ids
    for base_id, neighbour_ids in synthetic.groupby("base_id").neighbour_id:
        assert set(neighbour_ids) <= set(
            brute_force.nearest_neighbors(minority, base_id, 5).index
        )
    start = points.loc[synthetic.base_id].to_numpy()
    end = points.loc[synthetic.neighbour_id].to_numpy()
    interpolated = start + synthetic.fraction.to_numpy()[:, None] * (end - start)
    np.testing.assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-9)

    output_dir = results.output_dir(borderline.borderline_oversample)
    assert read_current_version(
        spark, f"{output_dir}/oversampled_points"
    ).count() == len(points) + len(synthetic)
