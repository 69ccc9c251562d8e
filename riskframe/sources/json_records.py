"""Parse JSON arrays of records from a string column."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.json_text import parse_json_strict, get_typed_field
from riskframe.functions.sql import quote

_ELEMENTS_COLUMN = "_elements"


class RecordField(NamedTuple):
    """An output column and its source JSON field, whose name and type must match exactly."""

    column: str
    data_type: str
    field: str


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, keeping the last value.

    By default, one object with duplicate keys would make its whole payload fail to parse.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payloads(batches: DataFrame, payload_col: str) -> DataFrame:
    """Add a column with the parsed JSON array, unless it is already present.

    Cache the result to avoid reparsing in each of the functions below.
    """
    if _ELEMENTS_COLUMN in batches.columns:
        return batches
    allow_duplicate_json_keys(batches.sparkSession)
    elements_expr = parse_json_strict(quote(payload_col), "array<variant>")
    return batches.selectExpr("*", f"{elements_expr} AS {_ELEMENTS_COLUMN}")


def explode_records(
    batches: DataFrame, payload_col: str, fields: Sequence[RecordField]
) -> DataFrame:
    """Explode each valid JSON array payload into one row per element.

    The batch's other columns come first, then a zero-based ``record_no``, then the fields. A field
    that is missing or has the wrong type becomes NULL without affecting the rest of its record.
    """
    passthrough_cols = [
        quote(name)
        for name in batches.columns
        if name not in (payload_col, _ELEMENTS_COLUMN)
    ]
    # Without the coalesce, Spark would parse each payload again to check whether it is empty.
    records = parse_payloads(batches, payload_col).selectExpr(
        *passthrough_cols,
        f"posexplode(coalesce({_ELEMENTS_COLUMN}, array())) AS (record_no, _record)",
    )
    field_exprs = (
        f"{get_typed_field('_record', field, data_type)} AS {quote(column)}"
        for column, data_type, field in fields
    )
    return records.selectExpr(*passthrough_cols, "record_no", *field_exprs)


def unreadable_batches(batches: DataFrame, payload_col: str) -> DataFrame:
    """Return the batches whose payload is NULL, truncated or otherwise not a single JSON array."""
    return (
        parse_payloads(batches, payload_col)
        .where(f"{_ELEMENTS_COLUMN} IS NULL")
        .drop(_ELEMENTS_COLUMN)
    )
