"""Request handling logic shared by the batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal, name_at
from riskframe.learning.scorer import Scorer
from riskframe.operators.lookup import broadcast_if_small, rows_matching
from riskframe.operators.packed import PackedTable
from riskframe.operators.requests import RequestSchema
from riskframe.operators.roles import LABEL
from riskframe.operators.skew import apply_per_distinct_key
from riskframe.plans.features.build import raw_features
from riskframe.plans.features.storage import FeatureStore
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS, LoanTable
from riskframe.sources.models import load_feature_dir, load_scorer, read_model_tables
from riskframe.sources.tables import read_table

REQUEST_LOG_TABLE = "service_requests"

# The deployed model's tuned decision threshold, and the applicant whose values are used as
# defaults for missing request fields.
SERVICE_THRESHOLD = 0.35
TEMPLATE_APPLICANT_ID = 100002

# Positive (risk-increasing) contributions in descending order, with ties broken by feature order.
RANKED_REASONS = """sort_array(filter(
    transform(numbers, (value, at) -> struct(-value AS rank_by, at, value AS contribution)),
    reason -> reason.contribution > 0))"""


def load_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Scorer:
    """Load the model from ``model_dir`` if given, or the deployed model from the input tables."""
    if model_dir:
        return load_scorer(spark, model_dir)
    return read_model_tables(spark, data_dir, SERVICE_THRESHOLD)


def load_model_inputs(
    spark: SparkSession,
    data_dir: str,
    table: LoanTable,
    scorer: Scorer,
    model_dir: str | None,
) -> PackedTable:
    """Load model features for every applicant in a table, raw or engineered as in training."""
    feature_dir = model_dir and load_feature_dir(spark, model_dir)
    if not feature_dir:
        raw_df = table.read(spark, data_dir, scorer.features)
        return PackedTable.of_columns(raw_df, scorer.features, [APPLICANT_KEY])
    store = FeatureStore(spark, feature_dir)
    features = store.cleaner.clean(
        raw_features(table.read(spark, data_dir), store.histories())
    )
    return features.with_frame(features.frame.select(APPLICANT_KEY, "numbers")).select(
        scorer.features
    )


def read_logged_requests(
    spark: SparkSession, data_dir: str, route: str, column: str
) -> DataFrame:
    """Read ``request_id`` and ``column`` for a route, including redelivered duplicates."""
    log_df = read_table(
        spark, data_dir, REQUEST_LOG_TABLE, ["request_id", "route", column]
    )
    return log_df.where(f"route = {literal(route)}").select("request_id", column)


def build_request_schema(
    applicants: PackedTable, template_id: int = TEMPLATE_APPLICANT_ID
) -> RequestSchema:
    """Build a schema of the table's features, with any template applicant values as defaults."""
    template = applicants.with_frame(
        rows_matching(applicants.frame, {APPLICANT_KEY: template_id})
    )
    return RequestSchema(
        {**dict.fromkeys(applicants.names), **dict(template.long().collect())}
    )


def reason_names_sql(features: list[str], reasons_expr: str) -> str:
    """Return SQL that maps a ``RANKED_REASONS`` array to feature names."""
    return f"transform({reasons_expr}, reason -> {name_at(features, 'reason.at')})"


@dataclass(frozen=True)
class Service:
    """A model and the labelled applicants' features, used for request defaults and explanations."""

    scorer: Scorer
    applicants: PackedTable

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        extra_cols: Sequence[str] = (),
    ) -> "Service":
        """Load a model with the raw applications, or the engineered features it was trained on.

        The applicant table includes the id, the label and any application columns in
        ``extra_cols``.
        """
        scorer = load_model(spark, data_dir, model_dir)
        feature_dir = model_dir and load_feature_dir(spark, model_dir)
        if not feature_dir:
            raw_df = APPLICATIONS.read(spark, data_dir, [*scorer.features, *extra_cols])
            passthrough_cols = [APPLICANT_KEY, LABEL, *extra_cols]
            return cls(
                scorer,
                PackedTable.of_columns(raw_df, scorer.features, passthrough_cols),
            )
        features = FeatureStore(spark, feature_dir).read(scorer.features)
        if extra_cols:
            raw_df = APPLICATIONS.read(spark, data_dir, extra_cols).select(
                APPLICANT_KEY, *extra_cols
            )
            features = features.with_frame(
                features.frame.hint("merge").join(raw_df, APPLICANT_KEY)
            )
        return cls(scorer, features)

    def predict(self, requests: DataFrame, include_raw: bool = False) -> DataFrame:
        """Return a ``status`` for each request ``body`` and, if it is 'scored', a ``prediction``.

        Requests that are 'malformed' or 'invalid' keep their body and get a ``reason`` instead.
        ``include_raw`` adds the feature values of scored requests as a ``raw`` column.
        """
        conformed = build_request_schema(self.applicants).conform(requests)
        input_df = conformed.frame.selectExpr(
            "*", "IF(problem IS NULL, numbers, NULL) AS raw"
        )
        return self.scorer.score(conformed.with_frame(input_df)).selectExpr(
            *(name for name in requests.columns if name != "body"),
            "coalesce(problem, 'scored') AS status",
            "IF(problem IS NULL, probability, NULL) AS prediction",
            "reason",
            "IF(problem IS NULL, NULL, body) AS body",
            *(["raw"] if include_raw else []),
        )

    def explain(self, requests: DataFrame) -> DataFrame:
        """Add ``raw`` values, ``probability`` and feature contributions (``numbers``) to requests.

        These columns are NULL for unknown applicants. Explanations are computed once per distinct
        applicant.
        """

        def explain_applicants(keys_df: DataFrame) -> DataFrame:
            matched_df = self.applicants.frame.join(
                broadcast_if_small(keys_df), APPLICANT_KEY
            )
            explained = self.scorer.score_and_explain(
                self.applicants.with_frame(matched_df)
            )
            return explained.frame.select(
                *keys_df.columns, "raw", "probability", "numbers"
            )

        return apply_per_distinct_key(
            requests, APPLICANT_KEY, "request_id", explain_applicants
        )
