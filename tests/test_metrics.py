"""Tests for metrics against hand-computed values and for sketches against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.plans.evaluation import outside_scores
from riskframe.plans.inspection import profiles
from riskframe.plans.loans import LOAN_TABLES
from tests import brute_force
from tests.support import make_dataframe


@pytest.fixture(scope="module", autouse=True)
def started(results):
    results.start(
        profiles.approx_cleaning_quantiles,
        profiles.approx_distinct_counts,
        profiles.approx_loan_medians,
        outside_scores.approx_roc_auc,
    )


def test_auc_handles_ties_and_missing_classes(spark):
    scored_df = make_dataframe(
        spark,
        case=["plain"] * 4 + ["tied"] * 4 + ["no positives"] * 2,
        label=[0, 0, 1, 1, 1, 0, 1, 0, 0, 0],
        score=[0.1, 0.4, 0.35, 0.8, 0.9, 0.9, 0.5, 0.1, 0.2, 0.6],
    )
    metrics_by_case = {
        row.case: row for row in metrics.evaluate(scored_df, ["case"]).collect()
    }
    auc_by_case = {
        case: (row.roc_auc, row.pr_auc) for case, row in metrics_by_case.items()
    }
    assert auc_by_case["plain"] == pytest.approx((0.75, 19 / 24))
    assert auc_by_case["tied"] == pytest.approx((0.625, 2 / 3))
    assert auc_by_case["no positives"] == (None, None)
    assert metrics_by_case["plain"].brier == pytest.approx(0.158125)
    assert (metrics_by_case["tied"].tp, metrics_by_case["tied"].fn) == (1, 1)


def test_computes_payoff_matrix_gain_and_custom_metrics(spark):
    scored_df = make_dataframe(
        spark, label=[1] * 4 + [0] * 16, score=[0.5] + [0.9] * 9 + [0.1] * 10
    )
    metric_exprs = {
        "gain": metrics.PayoffMatrix().gain,
        "even": metrics.PayoffMatrix(tp=1, fn=-1).gain,
        "recall": F.col("tp") / (F.col("tp") + F.col("fn")),
    }
    actual = dict(metrics.compute_metrics(scored_df, metric_exprs).collect())
    assert actual == pytest.approx({"gain": 40 / 56, "even": 13 / 20, "recall": 3 / 4})


def test_classification_report_returns_zeros_for_empty_class(spark):
    report = metrics.classification_report(
        make_dataframe(spark, label=[0, 0], score=[0.1, 0.2])
    ).collect()
    assert [tuple(row)[:5] for row in report] == [
        ("0", 1, 1, 1, 2),
        ("1", 0, 0, 0, 0),
        ("macro avg", 0.5, 0.5, 0.5, 2),
        ("weighted avg", 1, 1, 1, 2),
    ]


def test_roc_auc_sketch_is_accurate_for_narrow_score_range(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(30_000) < 0.02).astype(int)
    scores = 0.5 + 1e-9 * (rng.normal(size=30_000) + labels)
    estimate = metrics.sketch_roc_auc(
        make_dataframe(spark, label=labels, score=scores), []
    ).first()
    assert estimate.auc_estimate == pytest.approx(
        brute_force.roc_auc(labels, scores), abs=0.002
    )


def test_approx_roc_auc_is_within_tolerance(results, tables):
    estimates = results(outside_scores.approx_roc_auc)
    applications = tables.application_train
    assert len(estimates) == 3
    for score_col, positives, negatives, estimate in estimates.itertuples(index=False):
        scored = applications[applications[score_col].between(0, 1)]
        assert (positives, negatives) == (
            scored.target.sum(),
            len(scored) - scored.target.sum(),
        )
        assert estimate == pytest.approx(
            brute_force.roc_auc(scored.target, scored[score_col]), abs=0.002
        )


def test_approx_quantiles_are_within_rank_error_bound(results, tables):
    estimates = results(profiles.approx_cleaning_quantiles)
    assert set(estimates.table_name) == {table.name for table in LOAN_TABLES}
    for (table, column), quantiles in estimates.groupby(["table_name", "column_name"]):
        values = getattr(tables, table)[column]
        values = np.sort(values[np.isfinite(values)])
        assert sorted(quantiles.percent) == [1, 25, 50, 75, 99]
        for row in quantiles.itertuples():
            ranks = np.flatnonzero(values == row.estimate) + 1
            assert row.value_count == len(values)
            assert (
                np.abs(ranks - len(values) * row.percent / 100).min()
                <= len(values) / 1000 + 1
            )


def test_approx_distinct_counts_are_within_tolerance(results, tables):
    estimates = results(profiles.approx_distinct_counts).set_index(
        ["table_name", "column_name"]
    )
    for table in LOAN_TABLES:
        for column, values in getattr(tables, table.name).items():
            values = (
                values.dropna()
                if values.dtype == object
                else values[np.isfinite(values)]
            )
            value_count, estimate = estimates.loc[table.name, column]
            assert value_count == len(values)
            assert estimate == pytest.approx(values.nunique(), rel=0.03)


def test_approx_loan_medians_are_within_rank_error_bound(results, tables):
    estimates = (
        results(profiles.approx_loan_medians).set_index("sk_id_prev").sort_index()
    )
    payments = tables.installments_payments.join(estimates, "sk_id_prev")
    amounts = payments.amt_payment.where(np.isfinite(payments.amt_payment))
    assert (
        estimates.value_count.to_dict()
        == amounts.groupby(payments.sk_id_prev).count().to_dict()
    )
    assert (estimates.median_estimate.isna() == (estimates.value_count == 0)).all()
    for mask in (
        amounts < payments.median_estimate,
        amounts > payments.median_estimate,
    ):
        assert (
            mask.groupby(payments.sk_id_prev).sum().values
            <= 0.51 * estimates.value_count
        ).all()
