"""Drop sparse columns, then rows with too many missing values in the remaining columns."""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.sql import (
    NAN,
    typed_array,
    constant,
    let_binding,
    literal,
    quote,
)
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import columns_of_type

# Columns and rows are kept if their fraction of missing values is strictly below these thresholds.
MAX_COLUMN_MISSING = 0.5
MAX_ROW_MISSING = 0.3

# Checks on up to this many features are unrolled for Spark codegen; above that, they use a loop.
_UNROLL_LIMIT = 32

# Codegen still applies to any number of features that form at most this many contiguous runs.
_MAX_RUNS = 8


def missing_conditions(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate for NULL or NaN. Infinity is not treated as missing."""
    conditions = {name: f"{quote(name)} IS NULL" for name in df.columns}
    for name in columns_of_type(df, DoubleType, FloatType):
        conditions[name] = f"nanvl({quote(name)}, NULL) IS NULL"
    return conditions


def count_missing(table: PackedTable) -> tuple[int, dict[str, int], dict[str, int]]:
    """Return the row count and the missing counts per packed feature and per plain column."""
    plain_cols = table.plain_columns
    conditions = missing_conditions(table.frame)
    # The last condition is always true, so it gives the row count.
    extra_conditions = [*(conditions[name] for name in plain_cols), "true"]
    if table.width <= _UNROLL_LIMIT:
        feature_conditions = (f"isnan(numbers[{pos}])" for pos in range(table.width))
        counts_expr = typed_array(
            (f"count_if({cond})" for cond in (*feature_conditions, *extra_conditions)),
            "bigint",
        )
        *counts, num_rows = table.frame.selectExpr(counts_expr).first()[0]
    else:
        indicators_expr = typed_array(
            (f"IF({cond}, {NAN}, 0D)" for cond in extra_conditions), "double"
        )
        exploded_df = table.frame.selectExpr(
            f"posexplode(concat(numbers, {indicators_expr}))"
        )
        counts_by_pos = dict(
            exploded_df.where("isnan(col)").groupBy("pos").count().collect()
        )
        *counts, num_rows = (
            counts_by_pos.get(pos, 0)
            for pos in range(table.width + len(extra_conditions))
        )
    return (
        num_rows,
        dict(zip(table.names, counts)),
        dict(zip(plain_cols, counts[table.width :])),
    )


def _row_missing_count_sql(table: PackedTable, names: list[str]) -> str:
    """Build SQL that counts each row's missing values among the given features."""
    positions = table.positions(names)
    if len(positions) <= _UNROLL_LIMIT:
        return " + ".join(["0", *(f"int(isnan(numbers[{pos}]))" for pos in positions)])
    runs = groupby(enumerate(sorted(set(positions))), lambda entry: entry[1] - entry[0])
    runs = [[pos for _, pos in run] for _, run in runs]
    if len(runs) <= _MAX_RUNS:
        non_missing_exprs = (
            f"size(array_remove(slice(numbers, {run[0] + 1}, {len(run)}), {NAN}))"
            for run in runs
        )
        return f"({sum(map(len, runs))} - {' - '.join(non_missing_exprs)})"
    excluded_positions = constant(
        sorted(set(range(table.width)) - set(positions)), "array<int>"
    )
    excluded_missing_expr = (
        f"size(filter({excluded_positions}, _at -> isnan(_all[_at])))"
    )
    return let_binding(
        "_all",
        "numbers",
        f"size(filter(_all, _value -> isnan(_value))) - {excluded_missing_expr}",
    )


@dataclass(frozen=True)
class SparsityFilter:
    """Filters out sparse columns and rows. The thresholds also apply to ID and label columns."""

    numbers: list[str]
    plain_columns: list[str]
    max_row_missing: float = MAX_ROW_MISSING

    @classmethod
    def fit(
        cls,
        table: PackedTable,
        max_column_missing: float = MAX_COLUMN_MISSING,
        max_row_missing: float = MAX_ROW_MISSING,
    ) -> "SparsityFilter":
        """Find the columns below the missing-value threshold in a single scan."""
        num_rows, *missing_counts = count_missing(table)
        dense_features, dense_plain_cols = (
            [
                name
                for name, num_missing in counts.items()
                if num_missing / max(num_rows, 1) < max_column_missing
            ]
            for counts in missing_counts
        )
        return cls(dense_features, dense_plain_cols, max_row_missing)

    def dense_rows(self, table: PackedTable) -> PackedTable:
        """Drop rows with too many missing values in the dense columns. All columns are kept."""
        conditions = missing_conditions(table.frame)
        count_exprs = [_row_missing_count_sql(table, self.numbers)]
        count_exprs += [f"int({conditions[name]})" for name in self.plain_columns]
        return table.where(self._is_dense(" + ".join(count_exprs)))

    def reduce(self, df: DataFrame) -> DataFrame:
        """Drop sparse columns and rows from an unpacked DataFrame and add ``missing_count``."""
        dense_cols = {*self.numbers, *self.plain_columns}
        conditions = {
            name: cond
            for name, cond in missing_conditions(df).items()
            if name in dense_cols
        }
        missing_count_expr = (
            f"size(filter({typed_array(conditions.values(), 'boolean')}, gap -> gap))"
        )
        counted_df = df.selectExpr(
            *map(quote, conditions), f"{missing_count_expr} AS missing_count"
        )
        return counted_df.where(self._is_dense("missing_count"))

    def _is_dense(self, missing_count_expr: str) -> str:
        num_columns = len(self.numbers) + len(self.plain_columns)
        return f"try_divide({missing_count_expr}, {num_columns}) < {literal(self.max_row_missing)}"
