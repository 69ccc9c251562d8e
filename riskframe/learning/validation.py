"""Batched model training and out-of-fold prediction for cross-validation."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.arrays import matrix_to_arrays, apply_matrix_udf
from riskframe.functions.sql import aggregate
from riskframe.learning.boosting import BoostedTrees, fit_trees
from riskframe.learning.linear import ModifiedHuber, fit_linear
from riskframe.learning.scorer import Model
from riskframe.operators.metrics import (
    STANDARD_METRICS,
    DEFAULT_THRESHOLD,
    confusion_counts,
)
from riskframe.operators.packed import PackedTable
from riskframe.operators.sampling import NUM_FOLDS, stratified_folds
from riskframe.session import run_concurrently

Learner = BoostedTrees | ModifiedHuber

_FITTERS = {BoostedTrees: fit_trees, ModifiedHuber: fit_linear}


def fit_learners(
    table: PackedTable, fit_specs: Sequence[tuple[Learner, str]]
) -> list[Model]:
    """Fit each (learner, row filter) pair, batching learners that share the same preprocessing."""
    indices_by_group: dict[tuple, list[int]] = {}
    for i, (learner, _) in enumerate(fit_specs):
        indices_by_group.setdefault(
            (type(learner), getattr(learner, "bins", None)), []
        ).append(i)
    fit_tasks = (
        partial(_FITTERS[learner_type], table, *zip(*(fit_specs[i] for i in indices)))
        for (learner_type, _), indices in indices_by_group.items()
    )
    models_by_index = {}
    for indices, models in zip(
        indices_by_group.values(), run_concurrently(table.spark, *fit_tasks)
    ):
        models_by_index.update(zip(indices, models))
    return [models_by_index[i] for i in range(len(fit_specs))]


def assign_folds(table: PackedTable) -> PackedTable:
    """Add a ``fold`` column, stratified by label."""
    fold_expr = stratified_folds(table.frame, "id", "label")
    return table.with_frame(table.frame.selectExpr("*", f"{fold_expr} AS fold"))


def predict_by_fold(
    table: PackedTable, candidates: Sequence[Sequence[Model]]
) -> DataFrame:
    """Score every row once per candidate, using the candidate's model for the row's ``fold``.

    Returns ``id``, ``label``, ``fold``, ``candidate`` (index into ``candidates``) and ``score``.
    """

    def compute_margins(features: np.ndarray, folds: np.ndarray) -> pa.Array:
        margins = np.empty((len(features), len(candidates)))
        for fold, models in enumerate(zip(*candidates)):
            columns = features[folds == fold].T.copy()
            margins[folds == fold] = np.column_stack(
                [model.margins(columns) for model in models]
            )
        return matrix_to_arrays(margins)

    margins_df = table.frame.withColumn(
        "margins", apply_matrix_udf(compute_margins, "array<double>", "fold")
    )
    exploded_df = margins_df.selectExpr(
        "id", "label", "fold", "posexplode(margins) AS (candidate, margin)"
    )
    cases = (
        f"WHEN {i} THEN {models[0].probability('margin')}"
        for i, models in enumerate(candidates)
    )
    return exploded_df.selectExpr(
        "* EXCEPT (margin)", f"CASE candidate {' '.join(cases)} END AS score"
    )


def cross_val_predict(table: PackedTable, learners: Sequence[Learner]) -> DataFrame:
    """Return out-of-fold predictions for each learner, in the schema of :func:`predict_by_fold`."""
    fit_specs = [
        (learner, f"fold != {fold}")
        for learner in learners
        for fold in range(NUM_FOLDS)
    ]
    models = fit_learners(table, fit_specs)
    return predict_by_fold(
        table, [models[i : i + NUM_FOLDS] for i in range(0, len(fit_specs), NUM_FOLDS)]
    )


def compute_fold_metrics(
    predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``fold_auc``, ``fold_accuracy`` and ``fold_gain`` per candidate and fold at ``threshold``."""
    metric_exprs = (f"{expr} AS fold_{name}" for name, expr in STANDARD_METRICS.items())
    group_cols = ["candidate", "fold"]
    return confusion_counts(predictions, group_cols, threshold).selectExpr(
        *group_cols, *metric_exprs
    )


def average_fold_metrics(fold_metrics: DataFrame) -> DataFrame:
    """Average :func:`compute_fold_metrics` per candidate as ``cv_auc``, ``cv_accuracy`` and ``cv_gain``."""
    avg_exprs = (f"avg(fold_{name}) AS cv_{name}" for name in STANDARD_METRICS)
    return aggregate(fold_metrics, ["candidate"], *avg_exprs)
