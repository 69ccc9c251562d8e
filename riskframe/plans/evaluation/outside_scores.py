"""Jobs that evaluate how well each of the three external risk scores predicts defaults."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import metrics
from riskframe.operators.metrics import DEFAULT_THRESHOLD, PayoffMatrix
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import LABEL
from riskframe.plans.loans import APPLICATIONS, EXTERNAL_SCORE_COLUMNS

_BY_SCORER = ["scorer"]


def business_gain(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    payoffs: PayoffMatrix = PayoffMatrix(),
) -> DataFrame:
    """Compute each scorer's confusion counts, accuracy, total payoff and gain."""
    return metrics.confusion_counts(
        _read_external_scores(spark, data_dir), _BY_SCORER, threshold
    ).selectExpr(
        "*",
        f"{metrics.ACCURACY} AS accuracy",
        f"{payoffs.total} AS payoff",
        f"{payoffs.gain} AS gain",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC AUC from its scores and from its predicted labels."""
    return metrics.evaluate(
        _read_external_scores(spark, data_dir), _BY_SCORER
    ).selectExpr(
        "scorer",
        "tp + fn AS positives",
        "tn + fp AS negatives",
        "roc_auc score_auc",
        "label_auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's ROC AUC in a single scan, without ranking the scores."""
    return metrics.sketch_roc_auc(_read_external_scores(spark, data_dir), _BY_SCORER)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's precision and recall at every distinct score."""
    return metrics.precision_recall_curve(
        _read_external_scores(spark, data_dir), _BY_SCORER
    )


def precision_recall_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's PR AUC and its no-skill baseline."""
    metrics_df = metrics.evaluate(_read_external_scores(spark, data_dir), _BY_SCORER)
    return metrics_df.select("scorer", "pr_auc", "no_skill")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's Brier score, the mean squared error of its probabilities."""
    return metrics.brier_score(_read_external_scores(spark, data_dir), _BY_SCORER)


def class_report(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report each scorer's precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.classification_report(
        _read_external_scores(spark, data_dir), _BY_SCORER, threshold
    )


def _read_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external scores as one row per applicant and scorer, keeping only scores in [0, 1]."""
    applications_df = APPLICATIONS.read(spark, data_dir, EXTERNAL_SCORE_COLUMNS)
    scores = PackedTable.of_columns(applications_df, EXTERNAL_SCORE_COLUMNS, [LABEL])
    unpivoted_df = scores.long(LABEL, name="scorer", value="score").withColumnRenamed(
        LABEL, "label"
    )
    return unpivoted_df.where("score BETWEEN 0 AND 1")
