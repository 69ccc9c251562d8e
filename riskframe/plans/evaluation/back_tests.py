"""Model backtests on all labeled applications.

Each job uses the production model, or the saved model in ``model_dir`` if given.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.functions.sql import aggregate
from riskframe.operators import metrics
from riskframe.operators.encoding import category_expr
from riskframe.operators.metrics import PayoffMatrix
from riskframe.operators.ranking import median_from_totals_sql, add_running_totals
from riskframe.operators.roles import LABEL
from riskframe.operators.skew import apply_per_distinct_key, join_salted
from riskframe.plans.loans import APPLICANT_KEY
from riskframe.plans.serving.service import Service
from riskframe.session import checkpoint

COHORT_COLUMNS = ("code_gender", "name_family_status")

# Gain with each default weighted as 20 repaid loans instead of 10.
CONSERVATIVE_GAIN_METRIC = {"gain_20": PayoffMatrix(tp=20, fn=-20).gain}


def evaluate_stored_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one row with the model's confusion counts, gain, ROC AUC, PR AUC and Brier score."""
    service = Service.load(spark, data_dir, model_dir)
    metrics_df = metrics.evaluate(
        _get_labeled_scores(service), threshold=service.scorer.threshold
    )
    return metrics_df.select(
        "tn", "fp", "fn", "tp", "gain", "roc_auc", "pr_auc", "brier", "no_skill"
    )


def sweep_thresholds(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate 41 decision thresholds and flag the lowest one that maximizes gain."""
    scored_df = _get_labeled_scores(Service.load(spark, data_dir, model_dir))
    sweep_df = metrics.sweep_thresholds(scored_df).selectExpr(
        "collect_list(struct(*)) AS steps",
        "max_by(step_no, struct(gain, -step_no)) AS best",
    )
    return sweep_df.selectExpr("inline(steps)", "best").selectExpr(
        "* EXCEPT (best)", "step_no = best AS is_best"
    )


def segment_metric_set(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    segment: str = "name_income_type",
    extra_metrics: Mapping[str, str | Column] = CONSERVATIVE_GAIN_METRIC,
) -> DataFrame:
    """Evaluate the model per segment using the standard metrics plus ``extra_metrics``.

    A metric is an expression over the confusion counts ``tn``, ``fp``, ``fn`` and ``tp``.
    """
    scored_df = _get_labeled_scores(Service.load(spark, data_dir, model_dir, [segment]))
    segmented_df = scored_df.selectExpr(
        f"{category_expr(segment)} AS segment", "label", "score"
    )
    return metrics.compute_metrics(
        segmented_df, {**metrics.STANDARD_METRICS, **extra_metrics}, ["segment"]
    )


def compare_with_cohort(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare each applicant's score with their cohort (same gender and family status)."""
    scored_df = _get_labeled_scores(
        Service.load(spark, data_dir, model_dir, COHORT_COLUMNS)
    )
    cohort_expr = f"struct({', '.join(COHORT_COLUMNS)}) AS cohort"
    applicants_df = checkpoint(
        scored_df.selectExpr(APPLICANT_KEY, cohort_expr, "label", "score")
    )
    counts_df = aggregate(
        applicants_df, ["cohort", "score"], "count(*) AS n", "sum(label) AS defaults"
    )
    ranked_df = checkpoint(
        add_running_totals(
            checkpoint(counts_df), ["cohort"], "score", ["n", "defaults"]
        )
    )
    medians_df = aggregate(
        ranked_df, ["cohort"], f"{median_from_totals_sql('score', 'n')} AS median"
    )
    join_key_expr = "struct(cohort, score) AS place"
    cohort_stats_df = join_salted(ranked_df, medians_df, "cohort").selectExpr(
        join_key_expr, "*"
    )
    enriched_df = apply_per_distinct_key(
        applicants_df.selectExpr(APPLICANT_KEY, join_key_expr),
        "place",
        APPLICANT_KEY,
        lambda keys_df: keys_df.join(cohort_stats_df, "place"),
    )
    return enriched_df.selectExpr(
        APPLICANT_KEY,
        "score AS probability",
        "n_total AS cohort_size",
        "defaults_total / n_total AS cohort_default_rate",
        "median AS cohort_median_probability",
        "n_before AS safer_count",
    )


def _get_labeled_scores(service: Service) -> DataFrame:
    scored_df = service.scorer.score(service.applicants)
    return scored_df.withColumnsRenamed({LABEL: "label", "probability": "score"})
