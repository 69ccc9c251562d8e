"""Row lookups by ID or attribute."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
)

from riskframe.functions.sql import typed_array, constant, literal, quote
from riskframe.session import checkpoint

MAX_BROADCAST_KEYS = 500_000


def rows_matching(
    frame: DataFrame, wanted: Mapping[str, str | int | None]
) -> DataFrame:
    """Filter to rows that match all given values exactly. None skips the filter for a column."""
    predicates = [
        f"{quote(name)} = {literal(v)}" for name, v in wanted.items() if v is not None
    ]
    return frame.where(" AND ".join(predicates)) if predicates else frame


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count the keys and hint a broadcast join if there are few, or a sort-merge join otherwise.

    Looking up a few rows in a large table then takes a single scan and no shuffle.
    """
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return keys.hint("broadcast" if can_broadcast else "merge")


def distinct_keys(frame: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in ``frame``, checkpointed and with a join hint."""
    return broadcast_if_small(checkpoint(frame.select(key).distinct()))


def unpivot_typed_cells(frame: DataFrame, *passthrough: str) -> DataFrame:
    """Unpivot to one row per cell: column name, column index and value in a per-type column."""

    def build_value_array(type_class: type[DataType] | None, sql_type: str) -> str:
        def matches_type(field: StructField) -> bool:
            if type_class is None:
                return not isinstance(field.dataType, NumericType)
            return isinstance(field.dataType, type_class)

        casts = (
            f"CAST({quote(f.name) if matches_type(f) else 'NULL'} AS {sql_type})"
            for f in frame.schema
        )
        return typed_array(casts, sql_type)

    arrays = {
        "integer_value": build_value_array(IntegralType, "bigint"),
        "double_value": build_value_array(FractionalType, "double"),
        "text_value": build_value_array(None, "string"),
    }
    packed = frame.selectExpr(
        *passthrough, *(f"{expr} AS {name}" for name, expr in arrays.items())
    )
    names_expr = f"posexplode({constant(frame.columns, 'array<string>')}) AS (column_no, column_name)"
    return packed.selectExpr("*", names_expr).selectExpr(
        *packed.columns[: len(passthrough)],
        "column_name",
        "column_no",
        *(f"{name}[column_no] AS {name}" for name in arrays),
    )
