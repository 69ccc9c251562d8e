"""Exact and approximate column and table profiles. Each is lazy and scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, IntegralType

from riskframe.functions.sql import (
    aggregate,
    typed_array,
    constant,
    literal,
    name_at,
    quote,
)
from riskframe.functions.values import finite_or_null
from riskframe.operators.roles import Roles
from riskframe.operators.sparsity import MAX_COLUMN_MISSING, missing_conditions

# Quantile sketches have a relative rank error of at most 1 / accuracy. Distinct counts use 2^bits
# registers, for a standard error of about 0.6%.
QUANTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 15


def missing_profile(
    frame: DataFrame, max_missing: float = MAX_COLUMN_MISSING
) -> DataFrame:
    """Report each column's role, NULL/NaN count and rate, and whether it is below the threshold."""
    counts = typed_array(
        (f"count_if({cond})" for cond in missing_conditions(frame).values()), "bigint"
    )
    totals = frame.selectExpr("count(*) AS rows", f"{counts} AS counts")
    return totals.selectExpr(
        "rows", "posexplode_outer(counts) AS (at, missing_count)"
    ).selectExpr(
        f"{name_at(frame.columns, 'at')} AS column_name",
        f"{name_at(list(Roles.of(frame).by_column.values()), 'at')} AS role",
        "missing_count",
        "try_divide(missing_count, rows) AS missing_share",
        f"coalesce(missing_share < {literal(max_missing)}, false) AS kept",
    )


def _normalize_for_comparison(frame: DataFrame, name: str) -> tuple[str, str]:
    """Return a SQL type and expression normalized for equality, with non-finite values as NULL."""
    data_type = frame.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return "bigint", f"bigint({quote(name)})"
    if isinstance(data_type, FractionalType):
        # Adding zero normalizes -0.0 to 0.0.
        return "double", f"{finite_or_null(quote(name))} + 0D"
    return "string", f"string({quote(name)})"


def distinct_profile(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``distinct_count`` per column, excluding NULL, NaN and infinities."""
    sql_types = ("bigint", "double", "string")
    stack_rows = []
    for i, name in enumerate(columns):
        col_type, value = _normalize_for_comparison(frame, name)
        exprs = (
            value if sql_type == col_type else f"{sql_type}(NULL)"
            for sql_type in sql_types
        )
        stack_rows.append(f"{i}, {', '.join(exprs)}")
    values = frame.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (at, whole, real, text)"
    )
    placeholders = frame.sparkSession.range(len(columns), numPartitions=1)
    distinct = values.union(
        placeholders.selectExpr("int(id)", "NULL", "NULL", "NULL")
    ).distinct()
    counts = aggregate(
        distinct, ["at"], "count(whole) + count(real) + count(text) AS distinct_count"
    )
    return counts.selectExpr(
        f"{name_at(columns, 'at')} AS column_name", "distinct_count"
    )


def sketch_distinct(frame: DataFrame) -> DataFrame:
    """Compute each column's exact ``value_count`` and HyperLogLog distinct count ``estimate``."""
    structs = []
    for name in frame.columns:
        _, value = _normalize_for_comparison(frame, name)
        hashed = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        estimate = (
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS}))"
        )
        structs.append(
            f"struct({literal(name)} AS column_name, count({value}) AS value_count, "
            f"{estimate} AS estimate)"
        )
    sketches = frame.selectExpr(f"array({', '.join(structs)}) AS sketches")
    return sketches.selectExpr("inline_outer(sketches)")


def sketch_quantiles(
    frame: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column's finite values, along with the exact ``value_count``."""
    quantiles = constant(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )
    structs = (
        f"struct({literal(name)}, count({finite_or_null(quote(name))}), "
        f"percentile_approx({finite_or_null(quote(name))}, {quantiles}, {QUANTILE_ACCURACY}))"
        for name in columns
    )
    struct_type = (
        "struct<column_name string, value_count bigint, estimates array<double>>"
    )
    return (
        frame.selectExpr(f"{typed_array(structs, struct_type)} AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "*", f"posexplode({constant(percentiles, 'array<int>')}) AS (at, percent)"
        )
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[at] AS estimate"
        )
    )


def sketch_group_medians(frame: DataFrame, key: str, column: str) -> DataFrame:
    """Compute ``value_count`` and ``median_estimate`` of the finite values for each non-null key.

    Sketches are combined map-side before the shuffle and stay small regardless of group size.
    """
    value = finite_or_null(quote(column))
    return aggregate(
        frame.where(f"{quote(key)} IS NOT NULL"),
        [key],
        f"count({value}) AS value_count",
        f"percentile_approx({value}, 0.5D, {QUANTILE_ACCURACY}) AS median_estimate",
    )


def table_profile(
    frame: DataFrame, parent: DataFrame | None = None, join_key: str | None = None
) -> DataFrame:
    """Summarize table size, duplicate rows and referential integrity with the parent in one row."""
    row_counts = aggregate(frame, frame.columns, "count(*) AS _rows")
    size_exprs = [
        "coalesce(sum(_rows), 0) AS row_count",
        f"{len(frame.columns)} AS column_count",
    ]
    if parent is None:
        integrity_cols = ("null_links", "unmatched_links", "childless_parents")
        duplicates = "coalesce(sum(_rows - 1), 0) AS repeated_rows"
        return row_counts.selectExpr(
            *size_exprs,
            duplicates,
            *(f"bigint(NULL) AS {name}" for name in integrity_cols),
        )

    child_counts = aggregate(
        row_counts, [join_key], "sum(_rows) AS _rows", "sum(_rows - 1) AS _repeats"
    )
    parent_counts = aggregate(parent, [join_key], "count(*) AS _parents")
    is_null = f"{quote(join_key)} IS NULL"
    return child_counts.join(parent_counts, join_key, "full").selectExpr(
        *size_exprs,
        "coalesce(sum(_repeats), 0) AS repeated_rows",
        f"coalesce(sum(IF({is_null}, _rows, 0)), 0) AS null_links",
        f"coalesce(sum(IF(NOT {is_null} AND _parents IS NULL, _rows, 0)), 0) AS unmatched_links",
        "coalesce(sum(IF(_rows IS NULL, _parents, 0)), 0) AS childless_parents",
    )
