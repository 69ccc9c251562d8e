"""Exact evaluation metrics for binary classification.

Every function takes a DataFrame with a 0/1 ``label`` and a ``score``, the probability of label 1,
and aggregates by ``groups``, such as scorer, fold or segment. Rows are first counted per distinct
score, and cumulative sums are computed in buckets, so no group has to fit in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import aggregate, bucket_index, constant, literal, name_at
from riskframe.operators.ranking import add_running_totals
from riskframe.session import checkpoint

# A score strictly above the threshold predicts 1. Candidate thresholds are multiples of 1/40.
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 40

# Metrics for predicted labels, as SQL over the confusion matrix. The ROC AUC of 0/1 predictions
# is the mean per-class recall (balanced accuracy).
ACCURACY = "try_divide(tp + tn, tp + tn + fp + fn)"
LABEL_AUC = "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"

# Aggregates over the points of a curve; ties get half weight in the ROC AUC.
_ROC_AUC = """try_divide(sum(negatives * (positives_before + positives / 2)),
                         double(sum(positives)) * sum(negatives))"""
_PRECISION_BEFORE = (
    "coalesce(try_divide(positives_before, positives_before + negatives_before), 1)"
)
_PRECISION = """(positives_before + positives)
                / (positives_before + positives + negatives_before + negatives)"""
_PR_AUC = f"try_divide(sum(positives * ({_PRECISION_BEFORE} + {_PRECISION}) / 2), sum(positives))"

_CLASS_COUNTS = ("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")


@dataclass(frozen=True)
class PayoffMatrix:
    """The payoff of each prediction outcome. A loan default is weighted ten times a repaid loan."""

    tp: float = 10
    tn: float = 1
    fp: float = -1
    fn: float = -10

    @property
    def total(self) -> str:
        """SQL for the total payoff of all predictions."""
        return self._worth("tp", "tn", "fp", "fn")

    @property
    def gain(self) -> str:
        """SQL for the payoff normalized from 0 (all predictions wrong) to 1 (all correct)."""
        best = self._worth("tp + fn", "tn + fp", "0", "0")
        worst = self._worth("0", "0", "tn + fp", "tp + fn")
        return f"try_divide({self.total} - {worst}, {best} - {worst})"

    def _worth(self, *counts: str) -> str:
        terms = zip(counts, (self.tp, self.tn, self.fp, self.fn))
        return f"({' + '.join(f'({count}) * {literal(payoff)}' for count, payoff in terms)})"


STANDARD_METRICS = {"auc": LABEL_AUC, "accuracy": ACCURACY, "gain": PayoffMatrix().gain}


def prediction_expr(score: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return SQL for the predicted 0/1 label."""
    return f"int({score} > {literal(threshold)})"


def _confusion_exprs(
    predicted_positive: str, positives: str, negatives: str
) -> list[str]:
    return [
        f"coalesce(sum(IF({predicted_positive}, 0, {negatives})), 0) AS tn",
        f"coalesce(sum(IF({predicted_positive}, {negatives}, 0)), 0) AS fp",
        f"coalesce(sum(IF({predicted_positive}, 0, {positives})), 0) AS fn",
        f"coalesce(sum(IF({predicted_positive}, {positives}, 0)), 0) AS tp",
    ]


def confusion_counts(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""
    predicted_positive = f"score > {literal(threshold)}"
    return aggregate(
        scored, groups, *_confusion_exprs(predicted_positive, "label", "1 - label")
    )


def compute_metrics(
    scored: DataFrame,
    metrics: Mapping[str, str | Column],
    groups: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate expressions over ``tn``, ``fp``, ``fn``, ``tp``; one row per group and metric."""
    exprs = (
        F.expr(expr) if isinstance(expr, str) else expr for expr in metrics.values()
    )
    exploded = F.posexplode(F.array(*exprs).cast("array<double>")).alias("at", "value")
    results = confusion_counts(scored, groups, threshold).select(*groups, exploded)
    return results.selectExpr(
        *groups, f"{name_at(list(metrics), 'at')} AS metric", "value"
    )


def classification_report(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages; 0/0 gives 0."""

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    def class_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide(tp, f"{tp} + {fp}"),
            safe_divide(tp, f"{tp} + {fn}"),
            safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    neg = class_metric_exprs("tn", "fn", "fp")
    pos = class_metric_exprs("tp", "fp", "fn")
    total = "tn + fp + fn + tp"
    macro = [f"({n} + {p}) / 2" for n, p in zip(neg, pos)]
    weighted = [
        safe_divide(f"{n} * (tn + fp) + {p} * (tp + fn)", total)
        for n, p in zip(neg, pos)
    ]
    stack_args = ["'0'", *neg, "tn + fp", "'1'", *pos, "tp + fn"]
    stack_args += ["'macro avg'", *macro, total, "'weighted avg'", *weighted, total]
    return confusion_counts(scored, groups, threshold).selectExpr(
        *groups,
        f"stack(4, {', '.join(stack_args)}) AS (line, precision_score, recall_score, f1_score, support)",
        f"{ACCURACY} AS accuracy",
    )


def brier_score(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``brier``, the mean squared error of the scores."""
    return aggregate(
        scored, groups, "count(*) AS row_count", "avg(pow(score - label, 2)) AS brier"
    )


def _cumulative_class_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    counts = checkpoint(
        aggregate(scored, [*groups, "score"], *_CLASS_COUNTS, "1L AS points")
    )
    return add_running_totals(
        counts, groups, "-score", ["positives", "negatives", "points"]
    )


def precision_recall_curve(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one point per distinct score, descending, after point 0 (recall 0, precision 1)."""
    recall = "try_divide(positives_before + positives, positives_total)"
    points = _cumulative_class_counts(scored, groups).selectExpr(
        *groups,
        f"""stack(2, points_before + 1, score, {_PRECISION}, {recall},
                     IF(points_before = 0, 0L, NULL), double(NULL), 1D, 0D)
            AS (point_no, threshold, precision_score, recall_score)""",
    )
    return points.where("point_no IS NOT NULL")


def evaluate(
    scored: DataFrame,
    groups: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    payoffs: PayoffMatrix = PayoffMatrix(),
) -> DataFrame:
    """Compute all summary metrics in one scan; a metric is NULL if its denominator is zero.

    The confusion counts, ``gain``, ``accuracy`` and ``label_auc`` evaluate the predicted labels.
    ``roc_auc``, ``pr_auc`` (trapezoidal rule) and ``brier`` evaluate the scores, and ``no_skill``
    is the fraction of positives.
    """
    squared_errors = "positives * pow(1 - score, 2) + negatives * pow(score, 2)"
    summary = aggregate(
        _cumulative_class_counts(scored, groups),
        groups,
        *_confusion_exprs(f"score > {literal(threshold)}", "positives", "negatives"),
        f"{_ROC_AUC} AS roc_auc",
        f"{_PR_AUC} AS pr_auc",
        f"sum({squared_errors}) / sum(positives + negatives) AS brier",
        "sum(positives) / sum(positives + negatives) AS no_skill",
    )
    return summary.selectExpr(
        "*",
        f"{payoffs.gain} AS gain",
        f"{ACCURACY} AS accuracy",
        f"{LABEL_AUC} AS label_auc",
    )


def sweep_thresholds(
    scored: DataFrame,
    groups: Sequence[str] = (),
    steps: int = THRESHOLD_STEPS,
    payoffs: PayoffMatrix = PayoffMatrix(),
) -> DataFrame:
    """Compute confusion counts and ``gain`` at each ``threshold`` = ``step_no / steps`` in [0, 1].

    Rows are counted once, bucketed by the number of thresholds that their score exceeds.
    """
    thresholds = [step / steps for step in range(steps + 1)]
    bucketed = scored.selectExpr(
        *groups, "label", f"{bucket_index('score', thresholds)} AS passed"
    )
    candidates = aggregate(bucketed, [*groups, "passed"], *_CLASS_COUNTS).selectExpr(
        "*",
        f"posexplode({constant(thresholds, 'array<double>')}) AS (step_no, threshold)",
    )
    count_exprs = _confusion_exprs("step_no < passed", "positives", "negatives")
    counts = aggregate(candidates, [*groups, "step_no", "threshold"], *count_exprs)
    return counts.selectExpr("*", f"{payoffs.gain} AS gain")


def sketch_roc_auc(
    scored: DataFrame, groups: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Estimate the ROC AUC, returning ``positives``, ``negatives`` and ``auc_estimate``.

    The error is at most ``2 / num_quantiles``. Each class is summarized by evenly spaced quantiles
    of its scores, so the bound holds even when the scores are tightly clustered.
    """
    quantiles = constant(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    sketches = aggregate(
        scored,
        [*groups, "label"],
        "count(*) AS class_rows",
        f"percentile_approx(score, {quantiles}, {4 * num_quantiles}) AS scores",
    )
    counts = aggregate(
        sketches.selectExpr(*groups, "label", "class_rows", "explode(scores) AS score"),
        [*groups, "score"],
        *_CLASS_COUNTS,
        "max(class_rows * label) AS positive_rows",
        "max(class_rows * (1 - label)) AS negative_rows",
    )
    window = f"PARTITION BY {', '.join(groups) or 'true'} ORDER BY score DESC"
    return aggregate(
        counts.selectExpr(
            "*", f"sum(positives) OVER ({window}) - positives AS positives_before"
        ),
        groups,
        "max(positive_rows) AS positives",
        "max(negative_rows) AS negatives",
        f"{_ROC_AUC} AS auc_estimate",
    )
