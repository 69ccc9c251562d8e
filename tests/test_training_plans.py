"""Tests for local versus distributed model training, using synthetic data."""

import numpy as np

from riskframe.learning import blocks
from riskframe.learning.boosting import BoostedTrees, fit_trees
from riskframe.operators.packed import PackedTable
from tests.support import make_dataframe

STUMP = BoostedTrees(n_estimators=1, max_depth=1)


def make_examples(spark, num_features):
    features = np.random.default_rng(3).normal(size=(1000, num_features))
    labels = (features[:, 0] > 0).astype(int)
    df = make_dataframe(spark, id=range(1000), label=labels, numbers=features.tolist())
    return PackedTable(df, [f"x{i}" for i in range(num_features)])


def test_training_is_distributed_only_when_training_set_exceeds_copy_limit(
    spark, monkeypatch
):
    table = make_examples(spark, 2)
    row_filters = ["id < 300", "true", "id >= 700"]
    expected = fit_trees(table, [STUMP] * 3, row_filters)
    original_total = blocks.ClusterBlocks.total
    distributed_row_counts = []

    def spy_total(*args):
        totals = original_total(*args)
        distributed_row_counts.extend(sums[0].sum() for sums in totals.values())
        return totals

    monkeypatch.setattr(blocks, "MAX_COPIED_BYTES", 30_000)
    monkeypatch.setattr(blocks.ClusterBlocks, "total", spy_total)
    assert fit_trees(table, [STUMP] * 3, row_filters) == expected
    assert set(distributed_row_counts) == {1000}


def test_histograms_are_not_collected_to_driver(spark, monkeypatch):
    table = make_examples(spark, 40)
    collected_bytes = []
    dataframe_cls = type(table.frame)
    original_init = blocks.ClusterBlocks.__init__
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        arrow_table = original_to_arrow(df)
        collected_bytes.append(arrow_table.nbytes)
        return arrow_table

    def init_with_spy(*args):
        monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
        original_init(*args)

    monkeypatch.setattr(blocks, "MAX_COPIED_BYTES", 0)
    monkeypatch.setattr(blocks.ClusterBlocks, "__init__", init_with_spy)
    (model,) = fit_trees(table, [STUMP], ["true"])
    assert model.trees[0][0].feature == 0
    assert 0 < sum(collected_bytes) < 2000
