"""Fetch applicant records from the applications table or a remote service's JSON responses."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal, quote
from riskframe.operators.lookup import distinct_keys, rows_matching, unpivot_typed_cells
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS
from riskframe.plans.serving.service import REQUEST_LOG_TABLE
from riskframe.session import resolve_output_dir
from riskframe.sources.folders import replace_table
from riskframe.sources.json_records import (
    RecordField,
    explode_records,
    unreadable_batches,
)
from riskframe.sources.tables import read_table, require_columns

# Sentinel id that selects all applicants.
ALL_APPLICANTS = -1

RECORD_BATCHES = "record_batches"
RECORD_FIELDS = (
    RecordField("row_index", "bigint", "index"),
    RecordField("sk_id_curr", "bigint", "sk_id_curr"),
    RecordField("code_gender", "string", "code_gender"),
    RecordField("name_family_status", "string", "name_family_status"),
    RecordField("amt_income_total", "double", "amt_income_total"),
    RecordField("amt_credit", "double", "amt_credit"),
    RecordField("amt_annuity", "double", "amt_annuity"),
)


def lookup_applicants(
    spark: SparkSession, data_dir: str, applicant: int | None = None
) -> DataFrame:
    """Fetch applications for the ids in the request log, or for ``applicant`` (-1 for all)."""
    return _build_applicant_filter(spark, data_dir, applicant)(
        APPLICATIONS.read(spark, data_dir)
    )


def lookup_in_named_tables(
    spark: SparkSession,
    data_dir: str,
    tables: str = "applicant_features,previous_application,bureau",
    applicant: int | None = None,
) -> DataFrame:
    """Look up the request log's applicants in the given tables and unpivot the matching rows.

    ``tables`` is a comma-separated list of table names or paths, such as the path to a training
    run's ``selected_features/whole``. Set ``applicant`` to select one applicant, or -1 for all.
    """
    filter_applicants = _build_applicant_filter(spark, data_dir, applicant)

    def lookup_and_unpivot(name: str) -> DataFrame:
        df = (
            spark.read.parquet(name)
            if "/" in name
            else read_table(spark, data_dir, name)
        )
        require_columns(df.columns, [APPLICANT_KEY], name)
        id_expr = f"try_cast({quote(df.columns[0])} AS bigint) AS record_id"
        return unpivot_typed_cells(
            filter_applicants(df),
            f"{literal(name)} AS table_name",
            id_expr,
            APPLICANT_KEY,
        )

    return reduce(DataFrame.union, map(lookup_and_unpivot, tables.split(",")))


def filter_cohort(
    spark: SparkSession,
    data_dir: str,
    gender: str = "F",
    family_status: str = "Married",
    applicant: int = ALL_APPLICANTS,
) -> DataFrame:
    """Filter applicants by exact match on gender, family status and, optionally, applicant id."""
    filters = {"code_gender": gender, "name_family_status": family_status}
    applications = APPLICATIONS.read(spark, data_dir, filters)
    return rows_matching(
        applications, {**filters, APPLICANT_KEY: _normalize_applicant_id(applicant)}
    )


def read_record_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON arrays of applicant records into typed rows and quarantine malformed batches."""
    columns = ["batch_id", "payload"]
    batches = read_table(spark, data_dir, RECORD_BATCHES, columns).select(*columns)
    malformed_df = unreadable_batches(batches, "payload").distinct()
    replace_table(
        malformed_df, f"{resolve_output_dir(spark, output_dir)}/unreadable_batches"
    )
    return explode_records(batches.distinct(), "payload", RECORD_FIELDS)


def _build_applicant_filter(
    spark: SparkSession, data_dir: str, applicant: int | None
) -> Callable[[DataFrame], DataFrame]:
    if applicant is not None:
        return partial(
            rows_matching, wanted={APPLICANT_KEY: _normalize_applicant_id(applicant)}
        )
    requested_ids = distinct_keys(
        read_table(spark, data_dir, REQUEST_LOG_TABLE, [APPLICANT_KEY]), APPLICANT_KEY
    )
    return lambda df: df.join(requested_ids, APPLICANT_KEY, "semi").select(
        *map(quote, df.columns)
    )


def _normalize_applicant_id(applicant: int | None) -> int | None:
    return None if applicant == ALL_APPLICANTS else applicant
