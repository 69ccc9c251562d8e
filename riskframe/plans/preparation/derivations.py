"""Jobs that compute the row-level derived columns defined in :mod:`riskframe.plans.loans`."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import loans
from riskframe.plans.loans import APPLICANT_KEY, BUREAU_LOAN_KEY, LOAN_KEY, LoanTable


def derive_pos_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag past-due months of point-of-sale and cash loans and count instalments paid to date."""
    return _select_derived_columns(
        spark, data_dir, loans.POS_BALANCES, LOAN_KEY, "months_balance"
    )


def derive_installment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late payments and underpayments. Neither flag is set for unpaid instalments."""
    return _select_derived_columns(
        spark, data_dir, loans.PAYMENTS, LOAN_KEY, "num_instalment_number"
    )


def derive_card_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag card statements that are over limit, cleared, underpaid or past due."""
    return _select_derived_columns(
        spark, data_dir, loans.CARD_BALANCES, LOAN_KEY, "months_balance"
    )


def derive_bureau_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly bureau statuses as past due or on time. Neither flag is set for other codes."""
    return _select_derived_columns(
        spark,
        data_dir,
        loans.BUREAU_BALANCES,
        BUREAU_LOAN_KEY,
        "months_balance",
        "status",
    )


def derive_application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's affordability ratios, external score summary and enquiry total."""
    applications_df = loans.APPLICATIONS.read(spark, data_dir)
    derived_exprs = loans.application_ratios(applications_df)
    return applications_df.selectExpr(
        APPLICANT_KEY, *(f"{expr} AS {name}" for name, expr in derived_exprs.items())
    )


def _select_derived_columns(
    spark: SparkSession, data_dir: str, table: LoanTable, *kept: str
) -> DataFrame:
    return table.read_derived(spark, data_dir).selectExpr(*kept, *table.derived)
