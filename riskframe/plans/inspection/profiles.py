"""Loan table profiling: size, referential integrity, missing values and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profiling
from riskframe.operators.roles import Roles
from riskframe.plans.loans import LOAN_KEY, PAYMENTS, LoanTable, union_table_reports

# Percentiles for the clip bounds, quartiles and median.
CLEANING_PERCENTILES = (1, 25, 50, 75, 99)


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's size, duplicate rows and referential integrity before a feature build."""

    def build_report(table: LoanTable, df: DataFrame) -> DataFrame:
        parent_df = table.parent.read(spark, data_dir) if table.parent else None
        return profiling.table_profile(df, parent_df, table.link)

    return union_table_reports(spark, data_dir, build_report)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's role and missing rate, and whether cleaning would keep it."""
    return union_table_reports(
        spark, data_dir, lambda _, df: profiling.missing_profile(df)
    )


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's cardinality, which determines its clipping or one-hot vector size."""

    def build_report(_: LoanTable, df: DataFrame) -> DataFrame:
        return profiling.distinct_profile(
            df, Roles.of(df).having("numeric", "categorical")
        )

    return union_table_reports(spark, data_dir, build_report)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column, including IDs, without shuffling raw values."""
    return union_table_reports(
        spark, data_dir, lambda _, df: profiling.sketch_distinct(df)
    )


def approx_cleaning_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clip bounds, quartiles and median of every numeric column in one scan."""

    def build_report(_: LoanTable, df: DataFrame) -> DataFrame:
        return profiling.sketch_quantiles(
            df, Roles.of(df).numeric, CLEANING_PERCENTILES
        )

    return union_table_reports(spark, data_dir, build_report)


def approx_loan_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median payment per loan with a sketch that scales to any group size."""
    return profiling.sketch_group_medians(
        PAYMENTS.read(spark, data_dir), LOAN_KEY, "amt_payment"
    )
