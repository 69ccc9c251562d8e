"""Correlation and independence tests, and reports of the redundant columns cleaning would drop."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal, name_at, create_literal_df
from riskframe.operators import dependence, pruning
from riskframe.operators.correlation import compute_correlations
from riskframe.operators.joins import side_by_side
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import Roles
from riskframe.operators.rollups import roll_up
from riskframe.plans import loans
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS, LoanTable
from riskframe.session import run_concurrently

# Floor for reported p-values; smaller values are not numerically meaningful.
MIN_P_VALUE = 1e-9

_HISTORY_TABLES = (
    loans.PREVIOUS_LOANS,
    loans.POS_BALANCES,
    loans.PAYMENTS,
    loans.CARD_BALANCES,
    loans.BUREAU_LOANS,
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of numeric application columns over the rows where both are finite."""
    table = PackedTable.of(APPLICATIONS.read(spark, data_dir))
    return _with_column_names(compute_correlations(table), table.names)


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each pair of categorical application columns, including zero counts."""
    applications_df = APPLICATIONS.read(spark, data_dir)
    categorical_cols = Roles.of(applications_df).categorical
    return _with_column_names(
        dependence.contingency_tables(applications_df, categorical_cols),
        categorical_cols,
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test on each pair of categorical application columns."""
    applications_df = APPLICATIONS.read(spark, data_dir)
    categorical_cols = Roles.of(applications_df).categorical
    floor = literal(MIN_P_VALUE)
    results_df = dependence.chi_square_tests(
        applications_df, categorical_cols
    ).selectExpr(
        "* EXCEPT (p_value)", f"IF(p_value < {floor}, {floor}, p_value) AS p_value"
    )
    return _with_column_names(results_df, categorical_cols)


def prune_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loan table's redundant numeric columns and the columns preferred over them."""

    def build_report(_: LoanTable, df: DataFrame) -> DataFrame:
        table = PackedTable.of_columns(df, Roles.of(df).numeric)
        pairs, missing, _ = pruning.scan_numeric_columns(table)
        return _build_pruning_report(
            spark, table.names, pruning.resolve_redundant_columns(pairs, missing)
        )

    return loans.union_table_reports(spark, data_dir, build_report)


def prune_dependent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redundant categorical application columns and the columns preferred over them."""
    applications_df = APPLICATIONS.read(spark, data_dir)
    categorical_cols = Roles.of(applications_df).categorical
    pairs, missing, _ = pruning.scan_categorical_columns(
        applications_df, categorical_cols
    )
    return _build_pruning_report(
        spark, categorical_cols, pruning.resolve_redundant_columns(pairs, missing)
    )


def find_collinear_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs among the per-applicant aggregates of the raw history tables."""

    def build_rollup(source: LoanTable) -> PackedTable:
        table = PackedTable.of(source.read(spark, data_dir, [APPLICANT_KEY]))
        qualified_names = [f"{source.name}.{name}" for name in table.names]
        return roll_up(
            PackedTable(table.frame, qualified_names), APPLICANT_KEY, empty_sum=math.nan
        )

    rollups = run_concurrently(
        spark, *(partial(build_rollup, source) for source in _HISTORY_TABLES)
    )
    features = side_by_side(rollups, APPLICANT_KEY)
    collinear_df = compute_correlations(features).where(
        f"r > {literal(pruning.MAX_CORRELATION)}"
    )
    return _with_column_names(collinear_df, features.names).selectExpr(
        "least(column_a, column_b) AS feature_a",
        "greatest(column_a, column_b) AS feature_b",
        "pair_rows",
        "r",
    )


def _with_column_names(pairs_df: DataFrame, names: Sequence[str]) -> DataFrame:
    name_exprs = (f"{name_at(names, side)} AS column_{side}" for side in "ab")
    return pairs_df.selectExpr(*name_exprs, "* EXCEPT (a, b)")


def _build_pruning_report(
    spark: SparkSession, names: list[str], lost_to: list[list[int]]
) -> DataFrame:
    rows = [
        (name, not preferred_indices, [names[idx] for idx in preferred_indices])
        for name, preferred_indices in zip(names, lost_to)
    ]
    return create_literal_df(
        spark, rows, "column_name string, kept boolean, lost_to array<string>"
    )
