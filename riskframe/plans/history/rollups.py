"""Per-loan and per-applicant aggregations of cleaned or raw history tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aggregate, constant
from riskframe.functions.values import finite_or_null, nan_to_null
from riskframe.operators.cleaning import CleaningRules, clean_and_roll_up
from riskframe.operators.encoding import OneHotEncoder
from riskframe.operators.joins import attach_child_count, join_suffixed
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import Roles
from riskframe.operators.rollups import CATEGORY_STATISTICS, NUMERIC_STATISTICS, roll_up
from riskframe.operators.sparsity import SparsityFilter
from riskframe.plans import loans
from riskframe.plans.loans import APPLICANT_KEY, LOAN_KEY, LoanTable

# Columns of each history table whose per-loan maximum is joined to the previous loans.
_MAX_VALUE_COLUMNS = (
    (loans.POS_BALANCES, ("sk_dpd", "cnt_instalment")),
    (loans.PAYMENTS, ("amt_payment",)),
    (loans.CARD_BALANCES, ("sk_dpd", "amt_balance")),
)


def build_cleaned_rollup(
    spark: SparkSession,
    data_dir: str,
    history: LoanTable,
    rules: CleaningRules = CleaningRules(),
) -> PackedTable:
    """Read a history table with its derived columns, clean it and aggregate it per loan."""
    table = PackedTable.of(history.read_derived(spark, data_dir))
    return clean_and_roll_up(table, history.link, rules)


def rollup_pos_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the monthly point-of-sale and cash loan balances and aggregate them per loan."""
    return build_cleaned_rollup(spark, data_dir, loans.POS_BALANCES).long(LOAN_KEY)


def rollup_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all instalment payments and aggregate them per loan."""
    return build_cleaned_rollup(spark, data_dir, loans.PAYMENTS).long(LOAN_KEY)


def rollup_card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the monthly card statements and aggregate them per card."""
    return build_cleaned_rollup(spark, data_dir, loans.CARD_BALANCES).long(LOAN_KEY)


def rollup_bureau_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the monthly bureau statuses and aggregate them per bureau loan."""
    return build_cleaned_rollup(spark, data_dir, loans.BUREAU_BALANCES).long(
        loans.BUREAU_LOAN_KEY
    )


def rollup_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every numeric payment column per loan, without imputation or clipping."""
    payments = PackedTable.of(loans.PAYMENTS.read(spark, data_dir))
    explode_expr = (
        f"posexplode({constant(payments.names, 'array<string>')}) AS (at, column_name)"
    )
    stat_exprs = (
        f"{nan_to_null(f'numbers[{len(NUMERIC_STATISTICS)} * at + {offset}]')} AS {name}_value"
        for offset, name in enumerate(NUMERIC_STATISTICS)
    )
    exploded_df = roll_up(payments, LOAN_KEY).frame.selectExpr("*", explode_expr)
    return exploded_df.selectExpr(LOAN_KEY, "column_name", *stat_exprs)


def rollup_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category frequencies across each applicant's previous applications."""
    previous_df = loans.PREVIOUS_LOANS.read(spark, data_dir)
    categorical_table = PackedTable.of_columns(
        previous_df, [], Roles.of(previous_df).categorical
    )
    dense_cols = SparsityFilter.fit(categorical_table).plain_columns
    encoder = OneHotEncoder.fit(previous_df, dense_cols)
    rollup = roll_up(
        PackedTable.of_columns(previous_df, [], [APPLICANT_KEY, *dense_cols]),
        APPLICANT_KEY,
        encoder,
    )
    explode_expr = f"posexplode({constant(encoder.origins, 'array<array<string>>')}) AS (at, origin)"
    offset_expr = f"{len(CATEGORY_STATISTICS)} * at"
    return rollup.frame.selectExpr("*", explode_expr).selectExpr(
        APPLICANT_KEY,
        "origin[0] AS column_name",
        "origin[1] AS category",
        f"bigint(numbers[{offset_expr}]) AS row_count",
        f"bigint(numbers[{offset_expr} + 1]) AS occurrences",
        f"numbers[{offset_expr} + 2] AS share",
    )


def join_loan_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join maximums from three history tables to each previous loan, suffixing duplicate names."""
    joined_df = loans.PREVIOUS_LOANS.read(spark, data_dir).select(
        LOAN_KEY, APPLICANT_KEY
    )
    for history, columns in _MAX_VALUE_COLUMNS:
        history_df = history.read(spark, data_dir).where(f"{LOAN_KEY} IS NOT NULL")
        max_df = aggregate(
            history_df,
            [LOAN_KEY],
            *(f"max({finite_or_null(name)}) AS {name}_max" for name in columns),
        )
        joined_df = join_suffixed(joined_df, max_df, LOAN_KEY, history.suffixes)
    return joined_df


def attach_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's previous applications and bureau loans."""
    applicants_df = loans.APPLICATIONS.read(spark, data_dir).select(APPLICANT_KEY)
    for child in (loans.PREVIOUS_LOANS, loans.BUREAU_LOANS):
        child_df = child.read(spark, data_dir)
        applicants_df = attach_child_count(
            applicants_df, child_df, APPLICANT_KEY, child.count_name
        )
    return applicants_df
