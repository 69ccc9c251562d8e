"""Tests for per-tree histogram and gradient computation on synthetic binned data."""

import numpy as np
import pytest

from riskframe.learning import boosting
from riskframe.learning.blocks import LocalBlockDataset
from riskframe.learning.bundles import FeatureBundles
from riskframe.operators.sampling import ClassSizes


@pytest.mark.parametrize("leaf_rows", [0, 300, 10**6])
def test_feature_bundles_produce_exact_per_feature_histograms(leaf_rows):
    rng = np.random.default_rng(1)
    num_bins = np.array([64, 1, 2, 256, 3, 2, 40, 4, 2, 9, 64, 3])
    features = rng.integers(0, num_bins[:, None], (len(num_bins), 900)).astype(np.uint8)
    values = rng.integers(-9, 9, 900) + 1j * rng.integers(0, 9, 900)
    feature_indices = [11, *range(10)]
    bundles = FeatureBundles(
        features, feature_indices, num_bins[feature_indices], leaf_rows
    )
    for leaves in (
        [np.arange(900)],
        [np.arange(0, 900, 3), np.arange(0), np.arange(1, 500, 3)],
    ):
        expected = [
            [
                values[rows][features[i, rows] == b].sum()
                for i in feature_indices
                for b in range(num_bins[i])
            ]
            for rows in leaves
        ]
        np.testing.assert_array_equal(bundles.sums(leaves, values), expected)


def test_gradients_are_computed_once_per_row_per_tree_regardless_of_chunk_size(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 16, (3, 2000)).astype(np.uint8)
    labels = (rng.integers(0, 16, 2000) < features[0]).astype(np.int8)
    estimator = boosting.BoostedTrees(n_estimators=4)
    class_sizes = ClassSizes(*np.bincount(labels))

    def train_trees():
        dataset = LocalBlockDataset(
            [(np.arange(2000, dtype=np.uint64), features, labels)], 0
        )
        fit_spec = boosting.TreeFitSpec(estimator, class_sizes, 0, [0, 1, 2])
        return np.vstack(boosting.boost(dataset, [fit_spec], [np.arange(15.0)] * 3)[0])

    expected = train_trees()
    chunk_sizes = []
    original_tanh = np.tanh
    monkeypatch.setattr(
        np,
        "tanh",
        lambda margins: chunk_sizes.append(len(margins)) or original_tanh(margins),
    )
    monkeypatch.setattr(boosting, "_PART_ROWS", 700)
    np.testing.assert_array_equal(train_trees(), expected)
    assert sum(chunk_sizes) == 4 * 2000
