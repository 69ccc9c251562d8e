"""Credit repayment metrics per applicant. History tables are aggregated per loan before joining."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aggregate
from riskframe.functions.values import finite_or_null
from riskframe.operators.packed import PackedTable
from riskframe.operators.rollups import roll_up
from riskframe.plans import loans
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS, LoanTable


def late_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's previous loan count and late payment and underpayment metrics."""
    payment_stats_df = aggregate(
        _loans_with_flag_counts(spark, data_dir, loans.PAYMENTS, "left"),
        [APPLICANT_KEY],
        "count(*) AS previous_app_counts",
        "sum(history_rows) AS payment_rows",
        "sum(late) AS late_rows",
        "sum(low_payment) AS low_rows",
        "avg(late / history_rows) AS late_mean_mean",
        "max(late / history_rows) AS late_mean_max",
        "avg(low_payment / history_rows) AS low_payment_mean_mean",
    )
    count_cols = ["previous_app_counts", "payment_rows", "late_rows", "low_rows"]
    return (
        _read_applicant_ids(spark, data_dir)
        .join(payment_stats_df, APPLICANT_KEY, "left")
        .fillna(0, count_cols)
    )


def card_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card usage metrics per cardholder, which the feature build drops as too sparse."""
    card_stats_df = aggregate(
        _loans_with_flag_counts(spark, data_dir, loans.CARD_BALANCES, "inner"),
        [APPLICANT_KEY],
        "count(*) AS card_count",
        "sum(history_rows) AS statement_rows",
        *(
            f"avg({flag} / history_rows) AS {flag}_mean_mean"
            for flag in loans.CARD_BALANCES.derived
        ),
    )
    return card_stats_df.join(
        _read_applicant_ids(spark, data_dir), APPLICANT_KEY, "left_semi"
    )


def bureau_arrears_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each applicant's arrears and median loan rate with other lenders."""
    arrears_df = aggregate(
        _loans_with_flag_counts(spark, data_dir, loans.BUREAU_BALANCES, "left"),
        [APPLICANT_KEY],
        "count(*) AS previous_loan_counts",
        "sum(history_rows) AS status_rows",
        "sum(past_due) AS past_due_rows",
        "sum(on_time) AS on_time_rows",
        "max(past_due / history_rows) AS past_due_mean_max",
    )
    rate_expr = f"try_divide({finite_or_null('amt_annuity')}, {finite_or_null('amt_credit_sum')}) AS loan_rate"
    rates_df = loans.BUREAU_LOANS.read(spark, data_dir).selectExpr(
        APPLICANT_KEY, rate_expr
    )
    medians_df = (
        roll_up(PackedTable.of(rates_df), APPLICANT_KEY)
        .wide()
        .select(APPLICANT_KEY, "loan_rate_median")
    )
    return (
        _read_applicant_ids(spark, data_dir)
        .join(arrears_df, APPLICANT_KEY, "left")
        .join(medians_df, APPLICANT_KEY, "left")
        .fillna(
            0, ["previous_loan_counts", "status_rows", "past_due_rows", "on_time_rows"]
        )
    )


def _read_applicant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return APPLICATIONS.read(spark, data_dir).select(APPLICANT_KEY)


def _loans_with_flag_counts(
    spark: SparkSession, data_dir: str, history: LoanTable, how: str
) -> DataFrame:
    """Return each loan with its applicant key, ``history_rows`` count and row count per flag."""
    history_df = history.read_derived(spark, data_dir)
    flag_count_exprs = (f"count_if({flag}) AS {flag}" for flag in history.derived)
    per_loan_df = aggregate(
        history_df, [history.link], "count(*) AS history_rows", *flag_count_exprs
    )
    parent_keys_df = history.parent.read(spark, data_dir).select(
        history.link, APPLICANT_KEY
    )
    return parent_keys_df.join(per_loan_df, history.link, how)
