"""Tests for training jobs: exact split sizes, metrics consistent with scored rows, and holdout accuracy."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from riskframe.learning.boosting import BoostedTrees
from riskframe.plans.evaluation.back_tests import compare_with_cohort
from riskframe.plans.serving.records import lookup_in_named_tables
from riskframe.plans.training import supplied
from riskframe.sources.folders import get_current_version_path
from tests import brute_force


@pytest.fixture(scope="module")
def outcomes(tables):
    return tables.application_train.set_index("sk_id_curr").target


@pytest.fixture
def stored(spark, results):
    def read_output(job, table_name, subpath=""):
        path = f"{results.output_dir(job)}/{table_name}"
        return pd.read_parquet(
            path + subpath if subpath else get_current_version_path(spark, path)
        )

    return read_output


def assert_valid_holdout(scored, holdout_mask, labels):
    assert scored.sk_id_curr.is_unique
    assert scored.target.tolist() == labels[scored.sk_id_curr].tolist()
    assert holdout_mask.sum() == math.ceil(len(scored) / 5)
    assert scored.probability.between(0, 1).all()
    assert (
        brute_force.roc_auc(
            scored.target[holdout_mask], scored.probability[holdout_mask]
        )
        > 0.7
    )


def test_supplied_classifiers_are_evaluated_end_to_end(results, outcomes, stored):
    job = supplied.evaluate_supplied_classifiers
    assert set(results(job).classifier) == {"logistic", "forest"}
    for name, scored in results(job).groupby("classifier"):
        assert_valid_holdout(scored, scored.held_out, outcomes)
        holdout = scored[scored.held_out]
        np.testing.assert_allclose(
            scored.gain, brute_force.gain(holdout.target, holdout.prediction)
        )
        np.testing.assert_allclose(
            scored.brier, ((holdout.probability - holdout.target) ** 2).mean()
        )
        assert len(stored(job, f"{name}/fitted_rows")) == len(scored) - len(holdout)


def assert_valid_explanations(explanations):
    contributions = np.stack(explanations.contributions)
    log_odds = explanations.base_value + contributions.sum(axis=1)
    np.testing.assert_allclose(
        explanations.probability, 1 / (1 + np.exp(-log_odds)), atol=1e-9
    )
    for names, row_contributions, reasons in zip(
        explanations.features, contributions, explanations.reasons
    ):
        ranked_indices = np.argsort(-row_contributions, kind="stable")
        assert list(reasons) == [
            names[i] for i in ranked_indices if row_contributions[i] > 0
        ]
