"""Tests comparing TreeSHAP feature contributions with brute-force Shapley values."""

import json

import numpy as np
import pandas as pd
import pytest

from riskframe.learning.shapley import TreeShapExplainer
from riskframe.learning.trees import Node, TreeEnsemble
from riskframe.sources.folders import read_current_version
from riskframe.streaming.requests import explain_request_stream
from tests import brute_force
from tests.support import INF, NAN


def expected_reasons(contributions):
    return contributions[contributions > 0].sort_values(ascending=False, kind="stable")


def random_tree(rng, max_depth):
    nodes = []

    def build_subtree(cover, depth):
        node_idx = len(nodes)
        nodes.append(Node(cover, rng.normal()))
        if depth and cover > 1 and rng.random() < 0.9:
            left_cover = int(rng.integers(1, cover))
            split = int(rng.integers(5)), float(rng.integers(4)), bool(rng.integers(2))
            children = build_subtree(left_cover, depth - 1), build_subtree(
                cover - left_cover, depth - 1
            )
            nodes[node_idx] = Node(cover, 0.0, *split, *children)
        return node_idx

    build_subtree(10_000, max_depth)
    return nodes


@pytest.mark.parametrize("row_count", [3, 300])
def test_tree_shap_matches_brute_force_with_repeated_features_and_missing_values(
    row_count,
):
    rng = np.random.default_rng(6)
    model = TreeEnsemble([random_tree(rng, depth) for depth in (0, 1, 3, 7, 8)])
    rows = rng.choice([0, 1, 2, 3, 1.5, NAN, INF, -INF], (row_count, 6))
    explainer = TreeShapExplainer(model)
    contributions = explainer.contributions(rows.T).T
    expected = brute_force.shapley_values(model.trees, rows)
    np.testing.assert_allclose(contributions, expected, atol=1e-12)
    totals = explainer.base_value + contributions.sum(axis=1)
    np.testing.assert_allclose(totals, model.margins(rows.T), atol=1e-12)
    assert (contributions[:, 5] == 0).all()
