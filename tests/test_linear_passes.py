"""Tests for the peak memory usage of one linear training pass, using synthetic data."""

import tracemalloc

import numpy as np

from riskframe.learning import linear
from riskframe.learning.blocks import Block


def test_training_pass_does_not_copy_entire_block():
    rng = np.random.default_rng(10)
    ids = np.arange(40_000)
    features = rng.normal(size=(100, len(ids)))
    labels = (ids % 2).astype(np.int8)
    train_mask = ids % 5 > 0
    initial_state = linear._OptimizerState(np.zeros(101), np.zeros(101))
    block = Block(ids, features, labels, train_mask[None])
    tracemalloc.start()
    ((_, (losses, gradient, hessian)),) = linear._compute_block_sums(
        {0: (0, initial_state)}, block
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < features.nbytes / 2
    signed_features = (np.vstack([features, np.ones(len(ids))]) * (2 * labels - 1))[
        :, train_mask
    ]
    assert set(losses) == {train_mask.sum()}
    np.testing.assert_allclose(gradient, -2 * signed_features.sum(axis=1), atol=1e-8)
    np.testing.assert_allclose(
        hessian, 2 * signed_features @ signed_features.T, atol=1e-8
    )
