"""Helpers for building Spark SQL expressions.

Expressions are composed as SQL strings, so each takes one JVM call instead of one per operator.
This matters when generating expressions for many columns.
"""

import json
import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NAN = "double('NaN')"
INFINITY = "double('Infinity')"

# Escape the dollar sign because Spark substitutes ${...} variables anywhere in SQL text.
_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a scalar as a SQL literal; integers become bigint and floats become double."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        return "'" + value.translate(_TEXT_ESCAPES) + "'"
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def constant(value: Any, data_type: str) -> str:
    """Encode nested lists and dicts as one literal, so SQL parse time is independent of size."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def name_at(names: Sequence[str], index: str) -> str:
    """Build an expression that looks up ``names`` at a zero-based index."""
    return f"{constant(names, 'array<string>')}[{index}]"


def typed_array(items: Iterable[str], element_type: str) -> str:
    """Build an array expression that has the given element type even when empty."""
    return f"CAST(array({', '.join(items)}) AS array<{element_type}>)"


def let_binding(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bucket_index(value: str, bounds: Sequence[float]) -> str:
    """Count the ascending ``bounds`` strictly less than ``value``, using binary search."""
    strides = [str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))]
    probe = f"get({constant(bounds, 'array<double>')}, _passed + _stride - 1)"
    return (
        f"aggregate({typed_array(strides, 'int')}, 0, "
        f"(_passed, _stride) -> IF({probe} < {value}, _passed + _stride, _passed))"
    )


def aggregate(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with aggregates given as SQL expressions."""
    return df.groupBy(*map(quote, group_cols)).agg(*map(F.expr, agg_exprs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker; ``schema`` is 'name type, ...'."""
    columns = StructType.fromDDL(schema).names
    records = constant(
        [dict(zip(columns, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).selectExpr(f"inline({records})")
