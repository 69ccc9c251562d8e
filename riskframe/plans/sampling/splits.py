"""Train/test split, folds, undersampling and class weights for the labelled applications."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import sampling
from riskframe.operators.roles import LABEL
from riskframe.operators.sampling import SEED
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS
from riskframe.session import resolve_output_dir
from riskframe.sources.folders import replace_table


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign a random 20% of the applicants, rounded up, to the holdout set."""
    applications = APPLICATIONS.read(spark, data_dir)
    holdout_expr = sampling.holdout_condition(applications, APPLICANT_KEY, seed=seed)
    return applications.selectExpr(APPLICANT_KEY, LABEL, f"{holdout_expr} AS held_out")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = sampling.NUM_FOLDS
) -> DataFrame:
    """Assign the applicants to cross-validation folds, stratified by label."""
    applications = APPLICATIONS.read(spark, data_dir)
    fold_expr = sampling.stratified_folds(applications, APPLICANT_KEY, LABEL, folds)
    return applications.selectExpr(APPLICANT_KEY, LABEL, f"{fold_expr} AS fold")


def undersample_majority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly undersample the majority class and flag the applicants that are kept.

    Also writes the sampled applications with all their columns.
    """
    applications = APPLICATIONS.read(spark, data_dir)
    sample_expr = sampling.undersample(applications, APPLICANT_KEY, LABEL, seed=seed)
    output_path = f"{resolve_output_dir(spark, output_dir)}/undersampled_applications"
    replace_table(applications.where(sample_expr), output_path)
    return applications.selectExpr(APPLICANT_KEY, LABEL, f"{sample_expr} AS kept")


def undersampled_applications(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the applications that :func:`undersample_majority` keeps, with all their columns."""
    applications = APPLICATIONS.read(spark, data_dir)
    return applications.where(
        sampling.undersample(applications, APPLICANT_KEY, LABEL, seed=seed)
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced class weight and class proportion for each applicant."""
    applications = APPLICATIONS.read(spark, data_dir).select(APPLICANT_KEY, LABEL)
    return sampling.with_balanced_weights(applications, LABEL)
