"""Tests for the computational cost of multi-model training and oversampling, using synthetic data."""

import numpy as np
import pyarrow as pa
from riskframe.learning import blocks, boosting
from riskframe.learning.boosting import BoostedTrees, fit_trees
from riskframe.learning.bundles import FeatureBundles
from riskframe.operators.packed import PackedTable
from tests.support import make_dataframe


def test_distributed_model_scans_only_its_training_rows(spark, monkeypatch):
    features = np.random.default_rng(1).normal(size=(1200, 2))
    labels = (features[:, 0] > 0).astype(int)
    df = make_dataframe(spark, id=range(1200), label=labels, numbers=features.tolist())
    rows_scanned = {}
    original_total = blocks.ClusterBlocks.total

    def count_scanned_rows(block):
        return (
            (idx, (len(mask),)) for idx, mask in enumerate(block.members) if mask.any()
        )

    def spy_total(self, *args):
        rows_scanned.update(original_total(self, count_scanned_rows, 8))
        return original_total(self, *args)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(blocks, "MAX_COPIED_BYTES", 0)
    monkeypatch.setattr(boosting, "_SHARED_ROWS", 130)
    monkeypatch.setattr(blocks.ClusterBlocks, "total", spy_total)
    stumps = [BoostedTrees(n_estimators=1, max_depth=1)] * 2
    fit_trees(PackedTable(df, ["a", "b"]), stumps, ["id % 3 = 0", "id < 900"])
    assert rows_scanned == {0: (400,), 1: (900,)}


def test_blocks_with_rare_membership_patterns_are_coalesced_without_row_loss():
    ids = np.arange(3000)
    membership = np.random.default_rng(2).random((9, 3000)) < 0.3
    block = blocks.Block(ids, ids[None], ids % 2, membership)
    distributed = blocks._distribute_round_robin(
        1, 1000, list(range(9)), 0, [(0, tuple(block))]
    )
    coalesced = [fields for _, fields in blocks._coalesce_blocks(1000, distributed)]
    assert len(coalesced) < 70 and max(len(fields[0]) for fields in coalesced) <= 1000
    combined = blocks.Block(*map(np.hstack, zip(*coalesced)))
    assert sorted(combined.ids) == ids[membership.any(axis=0)].tolist()
    np.testing.assert_array_equal(combined.members, membership[:, combined.ids])


def test_low_cardinality_features_with_different_bin_counts_share_a_bundle():
    bundles = FeatureBundles(
        np.zeros((4, 5), np.uint8), range(4), np.array([3, 2, 12, 6]), 50_000
    )
    assert [len(codes) for codes, *_ in bundles._groups] == [1]
