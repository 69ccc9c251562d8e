"""The end-to-end cleaning pipeline, plus a standalone job for each step."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.names import plain_name, sanitize_column_names
from riskframe.functions.sql import constant, name_at, create_literal_df
from riskframe.functions.values import clip, nan_to_null
from riskframe.operators.cleaning import Cleaner, CleaningRules
from riskframe.operators.clipping import (
    fit_adaptive_bounds,
    fit_fixed_bounds,
    winsorize,
)
from riskframe.operators.encoding import OneHotEncoder
from riskframe.operators.imputing import impute
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import Roles
from riskframe.operators.scaling import RobustScaler
from riskframe.operators.sparsity import SparsityFilter
from riskframe.plans import loans
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS, LOAN_KEY, LoanTable
from riskframe.session import resolve_output_dir
from riskframe.sources.folders import replace_table
from riskframe.sources.models import load_cleaner, read_model_features, save_state


def build_cleaned_applications(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> PackedTable:
    """Return the non-sparse training applications as finite numeric features with ID and label."""
    table = PackedTable.of(APPLICATIONS.read(spark, data_dir))
    return Cleaner.fit(table, rules).clean(table, drop_sparse_rows=True)


def clean_applications(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Clean the raw applications into finite values, one row per retained applicant and feature."""
    return build_cleaned_applications(spark, data_dir, rules).long(APPLICANT_KEY)


def clean_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a cleaner on the training set, save and reload it, and apply it to new applications."""
    state_dir = f"{resolve_output_dir(spark, output_dir)}/application_cleaner"
    fitted_cleaner = Cleaner.fit(PackedTable.of(APPLICATIONS.read(spark, data_dir)))
    save_state(spark, state_dir, cleaner=fitted_cleaner)
    new_applications = PackedTable.of(loans.NEW_APPLICATIONS.read(spark, data_dir))
    return load_cleaner(spark, state_dir).clean(new_applications).long(APPLICANT_KEY)


def dense_applications(applications_df: DataFrame) -> DataFrame:
    """Drop sparse columns and rows and add ``missing_count``, leaving values unchanged."""
    return SparsityFilter.fit(PackedTable.of(applications_df)).reduce(applications_df)


def drop_sparse_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse columns and rows, write the filtered table, and report what was retained."""
    applications_df = APPLICATIONS.read(spark, data_dir)
    dense_df = dense_applications(applications_df)
    output_path = f"{resolve_output_dir(spark, output_dir)}/dense_applications"
    replace_table(dense_df.drop("missing_count"), output_path)
    dropped_cols = [
        name for name in applications_df.columns if name not in dense_df.columns
    ]
    return dense_df.selectExpr(
        APPLICANT_KEY,
        "missing_count",
        f"{len(applications_df.columns) - len(dropped_cols)} AS kept_column_count",
        f"{constant(dropped_cols, 'array<string>')} AS dropped_columns",
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive bureau loan rates, then impute medians (numeric) and 'missing' (categorical)."""
    return impute(loans.BUREAU_LOANS.read_derived(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the train and test applications using the training set's categories."""
    train_df = APPLICATIONS.read(spark, data_dir)
    categorical_cols = Roles.of(train_df).categorical
    indicators_expr = OneHotEncoder.fit(train_df, categorical_cols).indicators()
    combined_df = loans.read_all_applications(spark, data_dir, categorical_cols)
    return combined_df.selectExpr(
        "source", APPLICANT_KEY, f"{indicators_expr} AS indicators"
    )


def name_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features after encoding, with their source column, category and sanitized name."""
    applications_df = APPLICATIONS.read(spark, data_dir)
    roles = Roles.of(applications_df)
    encoder = OneHotEncoder.fit(applications_df, roles.categorical)
    names = encoder.names + roles.numeric
    positional_names = encoder.positional_names + roles.numeric
    origins = [*encoder.origins, *((name, None) for name in roles.numeric)]
    rows = [
        (
            idx,
            *origins[idx],
            plain_name(names[idx]),
            plain_name(positional_names[idx]),
            sanitized_name,
        )
        for idx, sanitized_name in enumerate(sanitize_column_names(names))
    ]
    schema = (
        "feature_no int, source_column string, category string, "
        "plain_name string, positional_name string, stored_name string"
    )
    return create_literal_df(spark, rows, schema)


def winsorize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the amounts due and paid to their 1st and 99th percentiles."""
    amount_cols = ["amt_instalment", "amt_payment"]
    payments_df = loans.PAYMENTS.read(spark, data_dir).select(
        LOAN_KEY, "num_instalment_number", *amount_cols
    )
    return winsorize(
        payments_df, fit_fixed_bounds(PackedTable.of_columns(payments_df, amount_cols))
    )


def adaptive_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clip bounds per numeric column, widening them if too few distinct values would remain."""

    def build_report(_: LoanTable, df: DataFrame) -> DataFrame:
        bounds = fit_adaptive_bounds(PackedTable.of(df))
        return create_literal_df(
            spark,
            [(name, *col_bounds) for name, col_bounds in bounds.items()],
            "column_name string, value_count bigint, halvings int, "
            "lower_bound double, upper_bound double",
        )

    return loans.union_table_reports(spark, data_dir, build_report)


def winsorize_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip all numeric application columns to their adaptive bounds and flag clipped values."""
    table = PackedTable.of(APPLICATIONS.read(spark, data_dir))
    bounds = fit_adaptive_bounds(table).values()
    lower = constant([col_bounds.lower_bound for col_bounds in bounds], "array<double>")
    upper = constant([col_bounds.upper_bound for col_bounds in bounds], "array<double>")
    return table.frame.selectExpr(
        APPLICANT_KEY, "posexplode(numbers) AS (at, raw)"
    ).selectExpr(
        APPLICANT_KEY,
        f"{name_at(table.names, 'at')} AS column_name",
        f"{nan_to_null(clip('raw', f'{lower}[at]', f'{upper}[at]'))} AS value",
        "coalesce(value != raw, false) AS clipped",
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale train and test model features by the training set's median and interquartile range."""
    feature_cols = read_model_features(spark, data_dir)
    combined_df = loans.read_all_applications(spark, data_dir, feature_cols)
    table = PackedTable.of_columns(combined_df, feature_cols, ["source", APPLICANT_KEY])
    scaler = RobustScaler.fit(table.where("source = 'train'"), fill_gaps=False)
    return scaler.apply(table).long("source", APPLICANT_KEY, value="scaled")
