"""DuckDB reference queries for the evaluation jobs, over views named after the input tables."""

from riskframe.plans.serving.duckdb_sql import SCORE_APPLICATIONS

_EXTERNAL_SCORES = """
    SELECT scorer, target, score
    FROM application_train UNPIVOT (score FOR scorer IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE score BETWEEN 0 AND 1"""

_MODEL_SCORES = f"""
    SELECT 'model' AS scorer, application_train.*, probability AS score
    FROM application_train JOIN ({SCORE_APPLICATIONS}) USING (sk_id_curr) WHERE source = 'train'"""

_ACCURACY = "(tp + tn) / (tp + tn + fp + fn)"
_LABEL_AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2"


def _gain_sql(weight: int = 10) -> str:
    return f"({weight} * tp + tn) / ({weight} * (tp + fn) + tn + fp)"


def _confusion_counts_sql(threshold: str) -> str:
    return f"""count(*) FILTER (target = 0 AND score <= {threshold}) AS tn,
               count(*) FILTER (target = 0 AND score > {threshold}) AS fp,
               count(*) FILTER (target = 1 AND score <= {threshold}) AS fn,
               count(*) FILTER (target = 1 AND score > {threshold}) AS tp"""


def _pr_curve_sql(scores_sql: str) -> str:
    return f"""
        SELECT scorer, row_number() OVER down AS point_no, score AS threshold,
               sum(sum(target)) OVER down / sum(count(*)) OVER down AS precision_score,
               sum(sum(target)) OVER down
                   / nullif(sum(sum(target)) OVER (PARTITION BY scorer), 0) AS recall_score
        FROM ({scores_sql}) GROUP BY scorer, score
        WINDOW down AS (PARTITION BY scorer ORDER BY score DESC)
        UNION ALL SELECT DISTINCT scorer, 0, NULL, 1, 0 FROM ({scores_sql})"""


def _metrics_sql(scores_sql: str, threshold: str) -> str:
    """Build the metrics query. ROC AUC uses the positives' mean rank, PR AUC the trapezoid rule."""
    return f"""
        WITH scores AS MATERIALIZED ({scores_sql})
        SELECT * FROM (
            SELECT scorer, {_confusion_counts_sql(threshold)}, avg((score - target) ** 2) AS brier,
                   avg(target) AS no_skill,
                   (avg(mid_rank) FILTER (target = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0)
                       AS roc_auc
            FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank FROM scores
                  WINDOW up AS (PARTITION BY scorer ORDER BY score))
            GROUP BY scorer)
        JOIN (SELECT scorer, sum(area) AS pr_auc
              FROM (SELECT scorer, (recall_score - lag(recall_score) OVER along)
                           * (precision_score + lag(precision_score) OVER along) / 2 AS area
                    FROM ({_pr_curve_sql("FROM scores")})
                    WINDOW along AS (PARTITION BY scorer ORDER BY point_no))
              GROUP BY scorer) USING (scorer)"""


BUSINESS_GAIN = f"""
    SELECT *, {_ACCURACY} AS accuracy, 10 * tp + tn - fp - 10 * fn AS payoff, {_gain_sql()} AS gain
    FROM (SELECT scorer, {_confusion_counts_sql("0.5")} FROM ({_EXTERNAL_SCORES}) GROUP BY scorer)"""

ROC_AUC = f"""
    SELECT scorer, tp + fn AS positives, tn + fp AS negatives, roc_auc AS score_auc,
           {_LABEL_AUC} AS label_auc
    FROM ({_metrics_sql(_EXTERNAL_SCORES, "0.5")})"""

PRECISION_RECALL_CURVE = _pr_curve_sql(_EXTERNAL_SCORES)

PRECISION_RECALL_AREA = (
    f"SELECT scorer, pr_auc, no_skill FROM ({_metrics_sql(_EXTERNAL_SCORES, '0.5')})"
)

BRIER_SCORE = f"""
    SELECT scorer, count(*) AS row_count, avg((score - target) ** 2) AS brier
    FROM ({_EXTERNAL_SCORES}) GROUP BY scorer"""

CLASS_REPORT = f"""
    WITH classes AS (
        SELECT scorer, class::VARCHAR AS line,
               coalesce(avg((target = class)::INT) FILTER (decision = class), 0) AS p,
               coalesce(avg((decision = class)::INT) FILTER (target = class), 0) AS r,
               if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
               count(*) FILTER (target = class) AS n, avg((decision = target)::INT) AS accuracy
        FROM (SELECT *, (score > 0.5)::INT AS decision, unnest([0, 1]) AS class
              FROM ({_EXTERNAL_SCORES}))
        GROUP BY scorer, class)
    SELECT scorer, line, p AS precision_score, r AS recall_score, f AS f1_score, n AS support,
           accuracy
    FROM classes
    UNION ALL
    SELECT scorer, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
    FROM classes GROUP BY scorer
    UNION ALL
    SELECT scorer, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
           sum(n)::BIGINT, max(accuracy)
    FROM classes GROUP BY scorer"""

EVALUATE_STORED_MODEL = f"""
    SELECT tn, fp, fn, tp, {_gain_sql()} AS gain, roc_auc, pr_auc, brier, no_skill
    FROM ({_metrics_sql(_MODEL_SCORES, "0.35")})"""

SWEEP_THRESHOLDS = f"""
    SELECT *, {_gain_sql()} AS gain, row_number() OVER (ORDER BY gain DESC, step_no) = 1 AS is_best
    FROM (SELECT step_no::INT AS step_no, step_no / 40 AS threshold, {_confusion_counts_sql("step_no / 40")}
          FROM (SELECT target, score, unnest(range(41)) AS step_no FROM ({_MODEL_SCORES}))
          GROUP BY step_no)"""

SEGMENT_METRIC_SET = f"""
    SELECT segment, metric, value
    FROM (SELECT segment, {_LABEL_AUC} AS auc, {_ACCURACY} AS accuracy, {_gain_sql()} AS gain,
                 {_gain_sql(20)} AS gain_20
          FROM (SELECT coalesce(name_income_type, 'missing') AS segment, {_confusion_counts_sql("0.5")}
                FROM ({_MODEL_SCORES}) GROUP BY segment))
        UNPIVOT INCLUDE NULLS (value FOR metric IN (auc, accuracy, gain, gain_20))"""

COMPARE_WITH_COHORT = f"""
    SELECT sk_id_curr, score AS probability, count(*) OVER cohort AS cohort_size,
           avg(target) OVER cohort AS cohort_default_rate,
           median(score) OVER cohort AS cohort_median_probability,
           rank() OVER (cohort ORDER BY score) - 1 AS safer_count
    FROM ({_MODEL_SCORES}) WINDOW cohort AS (PARTITION BY code_gender, name_family_status)"""
