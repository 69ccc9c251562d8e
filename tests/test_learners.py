"""Tests for the learners on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest

from riskframe.errors import NotConvergedError
from riskframe.learning import blocks
from riskframe.learning.boosting import BoostedTrees
from riskframe.learning.linear import ModifiedHuber
from riskframe.learning.validation import fit_learners
from riskframe.operators.packed import PackedTable
from tests.support import make_dataframe

ROWS, TRAINING_ROWS = 6000, 4000
TRAINING_FILTER = f"id < {TRAINING_ROWS}"

SMALL_ESTIMATOR = BoostedTrees(n_estimators=12, learning_rate=0.3, max_depth=3)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(7)
    features = np.vstack([rng.normal(size=(4, ROWS)), np.ones(ROWS)])
    log_odds = 1.5 * features[0] + 2.5 * (np.abs(features[1]) > 1) - 3
    return features, (rng.logistic(size=ROWS) < log_odds).astype(int), log_odds


@pytest.fixture(scope="module")
def table(spark, sample):
    features, labels, _ = sample
    df = make_dataframe(
        spark, id=range(ROWS), label=labels, numbers=features.T.tolist()
    )
    return PackedTable(df, ["slope", "bend", "noise", "more noise", "constant"])


def test_linear_fit_converges_with_extreme_outliers(spark, sample):
    features = sample[0][:, :60].copy()
    labels = sample[1][:60]
    features[2, :2] *= 1e6
    df = make_dataframe(spark, id=range(60), label=labels, numbers=features.T.tolist())
    fit_specs = [(ModifiedHuber(), "true"), (ModifiedHuber(), "label = 0")]
    model, single_class_model = fit_learners(PackedTable(df, list("abcde")), fit_specs)
    signs = 2 * labels - 1
    loss_gradients = (
        -2 * signs * np.clip(1 - signs * model.margins(features), 0, 2) / 60
    )
    np.testing.assert_allclose(
        features @ loss_gradients, -0.0001 * np.array(model.weights), atol=1e-4
    )
    assert single_class_model.objective < 1e-12


def test_linear_fit_raises_if_not_converged_within_max_passes(table):
    with pytest.raises(NotConvergedError):
        fit_learners(table, [(ModifiedHuber(max_passes=2), TRAINING_FILTER)])


def test_cache_eviction_does_not_change_model(spark, table, monkeypatch):
    fit_specs = [
        (replace(SMALL_ESTIMATOR, n_estimators=3, subsample=0.5), TRAINING_FILTER)
    ]
    expected = fit_learners(table, fit_specs)
    original_total = blocks.ClusterBlocks.total

    def clear_cache_and_aggregate(*args):
        spark.catalog.clearCache()
        return original_total(*args)

    monkeypatch.setattr(blocks, "MAX_COPIED_BYTES", 0)
    monkeypatch.setattr(blocks.ClusterBlocks, "total", clear_cache_and_aggregate)
    assert fit_learners(table, fit_specs) == expected
