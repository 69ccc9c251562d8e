"""Tests for per-fold predictions from multiple candidate models, using synthetic data."""

import math

import pytest

from riskframe.learning.linear import LinearModel
from riskframe.learning.trees import Node, TreeEnsemble
from riskframe.learning.validation import predict_by_fold
from riskframe.operators.packed import PackedTable
from tests.support import make_dataframe, get_physical_plan


def test_all_candidates_are_scored_in_one_pass(spark):
    df = make_dataframe(
        spark, id=[1, 2], label=[0, 1], fold=[0, 1], numbers=[[0.5], [0.25]]
    )
    linear_models = [LinearModel([weight], 0.0, 0.0) for weight in (1.0, -2.0)]
    tree_models = [TreeEnsemble([[Node(1, math.log(odds))]]) for odds in (1, 4)]
    scored_df = predict_by_fold(PackedTable(df, ["a"]), [linear_models, tree_models])
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert scored_df.columns == ["id", "label", "fold", "candidate", "score"]
    scores = {(row.id, row.candidate): row.score for row in scored_df.collect()}
    assert scores == pytest.approx(
        {(1, 0): 0.75, (2, 0): 0.25, (1, 1): 0.5, (2, 1): 0.8}
    )
