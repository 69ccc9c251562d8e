"""Run an end-to-end experiment on a stored feature table with user-supplied classifiers."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal
from riskframe.learning.experiment import Experiment, training_rows
from riskframe.learning.mllib import (
    evaluate_estimator,
    create_fit_semaphore,
    predict_probabilities,
    save_mllib_model,
    vectorize_experiment,
)
from riskframe.operators.metrics import DEFAULT_THRESHOLD, prediction_expr
from riskframe.plans.features.storage import FEATURE_TABLE, to_feature_table
from riskframe.plans.loans import to_training_examples
from riskframe.plans.training.models import APPLICANT_AND_TARGET
from riskframe.session import resolve_output_dir, run_concurrently
from riskframe.sources.folders import replace_tables
from riskframe.sources.tables import read_table


def build_default_classifiers() -> dict[str, Estimator]:
    """Return an elastic net logistic regression and a random forest, keyed by name."""
    return {
        "logistic": LogisticRegression(regParam=0.02, elasticNetParam=0.5),
        "forest": RandomForestClassifier(
            numTrees=60, maxDepth=6, minInstancesPerNode=10, seed=1
        ),
    }


def evaluate_supplied_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Estimator] | None = None,
    sampling: str = "none",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Split and scale the data, then cross-validate, fit and test probabilistic MLlib classifiers.

    ``sampling`` is 'none', 'under' or 'over'. Each classifier's model, scaler, reports and training
    rows are saved to its own directory. Returns one score per applicant and classifier.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features = to_feature_table(read_table(spark, data_dir, FEATURE_TABLE))
    experiment = Experiment.prepare(to_training_examples(features).checkpoint())
    experiment, pool = vectorize_experiment(experiment, sampling)
    evaluate = partial(
        evaluate_estimator, pool=pool, slots=create_fit_semaphore(pool, sampling)
    )
    train_df = pool.frame.where(training_rows(sampling))
    wide_train_df = pool.with_frame(train_df.drop("fold", "drawn", "features")).wide()

    def run_classifier(name: str, estimator: Estimator) -> DataFrame:
        model, evaluation = evaluate(experiment, estimator, sampling, threshold)
        save_mllib_model(spark, f"{output_path}/{name}/model", model, experiment.scaler)
        reports = {**evaluation.reports(), "fitted_rows": wide_train_df}
        metrics = replace_tables(spark, reports, f"{output_path}/{name}")[
            "summary"
        ].first()
        return predict_probabilities(model, experiment.rows.frame).selectExpr(
            f"{literal(name)} AS classifier",
            *APPLICANT_AND_TARGET,
            "held_out",
            "score AS probability",
            f"{prediction_expr('score', threshold)} AS prediction",
            *(
                f"double({literal(metrics[m])}) AS {m}"
                for m in ("gain", "pr_auc", "brier")
            ),
        )

    runs = (
        partial(run_classifier, *entry)
        for entry in (classifiers or build_default_classifiers()).items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *runs))
