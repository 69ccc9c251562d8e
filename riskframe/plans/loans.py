"""The lender's data model: source tables, their relationships and their derived columns."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal, quote
from riskframe.functions.values import (
    exceeds,
    flag,
    nan_to_null,
    ieee_divide,
    row_mean,
    row_sum,
)
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import LABEL, columns_containing
from riskframe.operators.scaling import RobustScaler
from riskframe.session import run_concurrently
from riskframe.sources.models import read_model_features
from riskframe.sources.tables import read_table, require_columns

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
BUREAU_LOAN_KEY = "sk_id_bureau"

# Third-party risk score columns, and the substring that identifies bureau enquiry count columns.
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
ENQUIRY_MARKER = "amt_req_"

# Ratio name -> (numerator column, denominator column).
APPLICATION_RATIOS = {
    "loan_rate": ("amt_annuity", "amt_credit"),
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "employed_birth_ratio": ("days_employed", "days_birth"),
}


@dataclass(frozen=True)
class LoanTable:
    """A raw table definition with its required columns and SQL expressions for derived columns.

    Its aggregates join to ``parent`` on the join key ``link``, with ``suffixes`` resolving column
    name collisions. If ``count_name`` is set, the parent gets a child row count under that name.
    """

    name: str
    needed: tuple[str, ...]
    derived: dict[str, str] = field(default_factory=dict)
    parent: "LoanTable | None" = None
    link: str = ""
    suffixes: tuple[str, str] = ("", "")
    count_name: str = ""

    @property
    def children(self) -> list["LoanTable"]:
        """The child tables that reference this table, in join order."""
        return [table for table in LOAN_TABLES if table.parent is self]

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        extra_required_cols: Iterable[str] = (),
    ) -> DataFrame:
        """Read the raw table, raising an error that names any missing table or required column."""
        return read_table(
            spark, data_dir, self.name, [*self.needed, *extra_required_cols]
        )

    def read_derived(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and append its derived columns."""
        derived_exprs = (f"{expr} AS {name}" for name, expr in self.derived.items())
        return self.read(spark, data_dir).selectExpr("*", *derived_exprs)


APPLICATIONS = LoanTable("application_train", needed=(APPLICANT_KEY, LABEL))
NEW_APPLICATIONS = LoanTable("application_test", needed=(APPLICANT_KEY,))
PREVIOUS_LOANS = LoanTable(
    "previous_application",
    needed=(LOAN_KEY, APPLICANT_KEY),
    parent=APPLICATIONS,
    link=APPLICANT_KEY,
    suffixes=("_curr", "_prev"),
    count_name="previous_app_counts",
)
POS_BALANCES = LoanTable(
    "pos_cash_balance",
    needed=(LOAN_KEY, "sk_dpd", "cnt_instalment", "cnt_instalment_future"),
    derived={
        "late_payment": exceeds("sk_dpd", "0"),
        "installments_paid": nan_to_null("cnt_instalment - cnt_instalment_future"),
    },
    parent=PREVIOUS_LOANS,
    link=LOAN_KEY,
    suffixes=("_prev", "_pos"),
)
PAYMENTS = LoanTable(
    "installments_payments",
    needed=(
        LOAN_KEY,
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    ),
    derived={
        "late": exceeds("days_entry_payment", "days_instalment"),
        "low_payment": exceeds("amt_instalment", "amt_payment"),
    },
    parent=PREVIOUS_LOANS,
    link=LOAN_KEY,
    suffixes=("_prev", "_instal"),
)
CARD_BALANCES = LoanTable(
    "credit_card_balance",
    needed=(
        LOAN_KEY,
        "amt_balance",
        "amt_credit_limit_actual",
        "amt_inst_min_regularity",
        "amt_payment_current",
        "sk_dpd",
    ),
    derived={
        "over_limit": exceeds("amt_balance", "amt_credit_limit_actual"),
        "balance_cleared": flag("amt_balance = 0"),
        "low_payment": exceeds("amt_inst_min_regularity", "amt_payment_current"),
        "late": exceeds("sk_dpd", "0"),
    },
    parent=PREVIOUS_LOANS,
    link=LOAN_KEY,
    suffixes=("_prev", "_cred"),
)
BUREAU_LOANS = LoanTable(
    "bureau",
    needed=(BUREAU_LOAN_KEY, APPLICANT_KEY, "amt_annuity", "amt_credit_sum"),
    derived={"loan_rate": ieee_divide("amt_annuity", "amt_credit_sum")},
    parent=APPLICATIONS,
    link=APPLICANT_KEY,
    suffixes=("_curr", "_bureau"),
    count_name="previous_loan_counts",
)
BUREAU_BALANCES = LoanTable(
    "bureau_balance",
    needed=(BUREAU_LOAN_KEY, "status"),
    derived={
        # Status 0 is on time; 1 to 5 are increasing days-past-due buckets.
        "past_due": flag("status IN ('1', '2', '3', '4', '5')"),
        "on_time": flag("status = '0'"),
    },
    parent=BUREAU_LOANS,
    link=BUREAU_LOAN_KEY,
    suffixes=("_bur", "_burbal"),
)

LOAN_TABLES = (
    APPLICATIONS,
    PREVIOUS_LOANS,
    POS_BALANCES,
    PAYMENTS,
    CARD_BALANCES,
    BUREAU_LOANS,
    BUREAU_BALANCES,
)


def application_ratios(applications_df: DataFrame) -> dict[str, str]:
    """Return SQL expressions for the derived columns of the train or test application table."""
    operand_cols = [name for pair in APPLICATION_RATIOS.values() for name in pair]
    require_columns(
        applications_df.columns,
        [*operand_cols, *EXTERNAL_SCORE_COLUMNS],
        "the application table",
    )
    enquiry_cols = [
        quote(name) for name in columns_containing(applications_df, ENQUIRY_MARKER)
    ]
    return {
        **{name: ieee_divide(*pair) for name, pair in APPLICATION_RATIOS.items()},
        "ext_source_sum": row_sum(EXTERNAL_SCORE_COLUMNS),
        "ext_source_mean": row_mean(EXTERNAL_SCORE_COLUMNS),
        "amt_req_sum": row_sum(enquiry_cols),
    }


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[LoanTable, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``report_fn`` on all seven loan tables, prepend ``table_name`` and union the results."""

    def build_table_report(table: LoanTable) -> DataFrame:
        report_df = report_fn(table, table.read(spark, data_dir))
        return report_df.selectExpr(f"{literal(table.name)} AS table_name", "*")

    report_dfs = run_concurrently(
        spark, *(partial(build_table_report, table) for table in LOAN_TABLES)
    )
    return reduce(DataFrame.union, report_dfs)


def read_all_applications(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Union the ID and given columns of the train and test applications, tagged by ``source``."""
    train_df, test_df = (
        table.read(spark, data_dir, columns).selectExpr(
            f"'{source}' AS source", APPLICANT_KEY, *map(quote, columns)
        )
        for source, table in (("train", APPLICATIONS), ("test", NEW_APPLICATIONS))
    )
    return train_df.union(test_df)


def to_training_examples(applicants: PackedTable) -> PackedTable:
    """Return labelled applicants with the column names that training and resampling expect."""
    return applicants.labelled(APPLICANT_KEY, LABEL)


def load_model_examples(spark: SparkSession, data_dir: str) -> PackedTable:
    """Load all labelled applicants with the raw features used by the production model."""
    feature_cols = read_model_features(spark, data_dir)
    applications_df = APPLICATIONS.read(spark, data_dir, feature_cols)
    return to_training_examples(
        PackedTable.of_columns(applications_df, feature_cols, [APPLICANT_KEY, LABEL])
    )


def load_scaled_examples(spark: SparkSession, data_dir: str) -> PackedTable:
    """Return the output of :func:`load_model_examples`, median-imputed, centred and scaled."""
    examples = load_model_examples(spark, data_dir)
    return RobustScaler.fit(examples).apply(examples)
