"""Tests for what distributed tree training computes, caches and collects, using synthetic data."""

import numpy as np
import pytest

from riskframe.learning import blocks, boosting
from riskframe.learning.boosting import BoostedTrees, TreeFitSpec, fit_trees
from riskframe.operators.packed import PackedTable
from riskframe.operators.sampling import ClassSizes
from tests.support import make_dataframe


def make_examples(spark, num_rows):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(num_rows, 3))
    labels = (features.sum(axis=1) > rng.normal(size=num_rows)).astype(int)
    df = make_dataframe(
        spark, id=range(num_rows), label=labels, numbers=features.tolist()
    )
    return PackedTable(df, list("abc"))


@pytest.fixture
def block():
    ids = np.arange(100, dtype=np.uint64)
    columns = (ids[None] % 10).astype(np.uint8)
    labels = (ids % 10 < 2).astype(np.int8)
    return blocks.Block(
        ids, columns, labels, np.array([ids < 100, ids < 30, ids > 100])
    )


def test_block_stores_margins_only_for_each_models_training_rows(block):
    fits = {
        idx: (TreeFitSpec(BoostedTrees(), ClassSizes(80, 20), idx, [0]), [])
        for idx in range(3)
    }
    margins = boosting._update_margins(fits, block).margins
    assert {idx: len(model_margins) for idx, model_margins in margins.items()} == {
        0: 100,
        1: 30,
    }


def test_histogram_is_built_only_for_smaller_child_of_split(block):
    fit_spec = TreeFitSpec(BoostedTrees(min_leaf_rows=1), ClassSizes(80, 20), 0, [0])
    grower = boosting._Grower(fit_spec, np.array([10]))
    block = boosting._update_margins({0: (fit_spec, [])}, block)
    cached_histograms = ()
    grower.start_tree()
    for built_counts, cached_counts in ([100], [100]), ([20], [20, 80]):
        requests = {0: grower.order()}
        ((_, histograms),) = boosting._build_histograms(requests, block)
        best_splits, cached_histograms = boosting._choose_splits(
            requests, 0, histograms, cached_histograms
        )
        assert (histograms[0].tolist(), cached_histograms[0].tolist()) == (
            built_counts,
            cached_counts,
        )
        grower.split(*best_splits)


def test_distributed_fold_models_match_local_models_after_cache_loss(
    spark, monkeypatch
):
    table = make_examples(spark, 900)
    row_filters = ["id >= 300", "id % 3 > 0", "id < 600", "id < 0"]
    learners = [
        BoostedTrees(n_estimators=num_trees, num_leaves=num_leaves, subsample=subsample)
        for num_trees, num_leaves, subsample in [
            (1, 3, 1.0),
            (3, 6, 0.6),
            (2, 4, 1.0),
            (1, 2, 1.0),
        ]
    ]
    expected = fit_trees(table, learners, row_filters)
    original_decide = blocks.ClusterBlocks.decide

    def decide_and_drop_cache(self, *args):
        result = original_decide(self, *args)
        self.release()
        return result

    monkeypatch.setattr(blocks, "MAX_COPIED_BYTES", 0)
    monkeypatch.setattr(boosting, "_SHARED_ROWS", 130)
    monkeypatch.setattr(blocks.ClusterBlocks, "checkpoint_every", 2)
    monkeypatch.setattr(blocks.ClusterBlocks, "decide", decide_and_drop_cache)
    assert fit_trees(table, learners, row_filters) == expected
