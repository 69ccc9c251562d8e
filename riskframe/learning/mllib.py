"""Evaluate any probabilistic MLlib classifier with the same experiment as the built-in models."""

import math
from dataclasses import asdict, replace
from functools import partial, reduce
from threading import Semaphore

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskframe.learning.blocks import count_class_sizes
from riskframe.learning.experiment import (
    TEST_FOLD,
    Evaluation,
    Experiment,
    Sampling,
    describe,
    training_rows,
)
from riskframe.operators.metrics import DEFAULT_THRESHOLD
from riskframe.operators.packed import PackedTable
from riskframe.operators.scaling import RobustScaler
from riskframe.session import checkpoint, run_concurrently
from riskframe.sources.folders import replacing, write_json

# Per-core budget for cached feature vectors. New fits wait while the running ones use it up.
CACHED_BYTES_PER_CORE = 512 << 20


def vectorize_experiment(
    experiment: Experiment, sampling: Sampling
) -> tuple[Experiment, PackedTable]:
    """Return the experiment and its training pool with scaled ``features`` vectors materialized.

    MLlib scans its input several times per fit, and would otherwise repeat the scaling and vector
    conversion on every scan.
    """
    experiment = replace(experiment, rows=_materialize_vectors(experiment.rows))
    if sampling != "none":
        return experiment, _materialize_vectors(experiment.pool([sampling]))
    training_df = experiment.training.frame.selectExpr(
        "* EXCEPT (held_out)", "false AS synthetic"
    )
    return experiment, experiment.rows.with_frame(training_df)


def create_fit_semaphore(pool: PackedTable, sampling: Sampling) -> Semaphore:
    """Return a semaphore limiting concurrent fits to what the cluster can cache (at least one).

    Every MLlib fit caches its own copy of the training data and scans it many times. Small fits
    must run concurrently to keep the cores busy, but large ones would evict each other to disk.
    """
    cache_budget = CACHED_BYTES_PER_CORE * pool.spark.sparkContext.defaultParallelism
    bytes_per_fit = 8 * pool.width * pool.frame.where(training_rows(sampling)).count()
    return Semaphore(math.ceil(cache_budget / max(bytes_per_fit, 1)))


def evaluate_estimator(
    experiment: Experiment,
    estimator: Estimator,
    sampling: Sampling = "none",
    threshold: float = DEFAULT_THRESHOLD,
    pool: PackedTable | None = None,
    slots: Semaphore | None = None,
) -> tuple[Model, Evaluation]:
    """Cross-validate, fit and test an estimator or pipeline that uses MLlib's default columns.

    The returned model expects features scaled by ``experiment.scaler``. Several estimators can
    share the experiment and ``pool`` from :func:`vectorize_experiment`, and the ``slots`` semaphore
    from :func:`create_fit_semaphore`.
    """
    if pool is None:
        experiment, pool = vectorize_experiment(experiment, sampling)
    slots = slots or create_fit_semaphore(pool, sampling)

    def fit_and_predict(fold: int) -> tuple[Model, DataFrame]:
        with slots:
            model = estimator.copy().fit(
                _with_feature_vector(pool.frame.where(training_rows(sampling, fold)))
            )
        scored_df = predict_probabilities(
            model, experiment.rows.frame.where(f"fold = {fold}")
        )
        return model, scored_df.selectExpr(
            "id", "label", "fold", "0 AS candidate", "score"
        )

    fold_jobs = (partial(fit_and_predict, fold) for fold in range(TEST_FOLD + 1))
    models, predictions = zip(*run_concurrently(pool.spark, *fold_jobs))
    class_sizes = count_class_sizes(pool, [training_rows(sampling)])
    candidate_metadata = describe(
        pool.spark, [(type(estimator).__name__, sampling)], class_sizes
    )
    scores_df = checkpoint(reduce(DataFrame.union, predictions))
    return models[TEST_FOLD], Evaluation(candidate_metadata, scores_df, threshold)


def predict_probabilities(model: Model, rows: DataFrame) -> DataFrame:
    """Add the predicted probability of label 1 as ``score``. The rows must already be scaled."""
    predictions_df = model.transform(_with_feature_vector(rows))
    return predictions_df.select(
        *rows.columns, vector_to_array("probability")[1].alias("score")
    )


def save_mllib_model(
    spark: SparkSession, folder: str, model: Model, scaler: RobustScaler
) -> None:
    """Save a model in MLlib format along with its scaler, overwriting any previously saved one."""
    with replacing(spark, folder) as staging_dir:
        model.save(f"{staging_dir}/estimator")
        write_json(spark, f"{staging_dir}/scaler.json", asdict(scaler))


def _materialize_vectors(table: PackedTable) -> PackedTable:
    checkpointed_df = checkpoint(_with_feature_vector(table.frame).drop("numbers"))
    return table.with_frame(
        checkpointed_df.withColumn("numbers", vector_to_array("features"))
    )


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    if "features" in rows.columns:
        return rows
    return rows.withColumn("features", array_to_vector("numbers"))
