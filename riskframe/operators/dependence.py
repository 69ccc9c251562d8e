"""Contingency tables and chi-square tests for all pairs of text columns, computed in one scan."""

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.distributions import chi_square_tail
from riskframe.functions.sql import (
    aggregate,
    typed_array,
    constant,
    quote,
    create_literal_df,
)
from riskframe.session import get_parallelism

# A pair is only tested if every cell count in its contingency table exceeds this threshold.
MIN_CELL_COUNT = 5

_PAIR_COLUMNS = ["a", "b"]
_VALID_PAIR_FILTER = "a < b AND value_a IS NOT NULL AND value_b IS NOT NULL"


def count_value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per column pair ``a <= b`` and observed ``value_a`` and ``value_b``.

    NULLs are included, and a column paired with itself gives its own value counts.
    """
    index_pairs = [{"a": a, "b": b} for b in range(len(columns)) for a in range(b + 1)]
    texts_df = df.selectExpr(f"{typed_array(map(quote, columns), 'string')} AS texts")
    pairs_df = texts_df.selectExpr(
        "*", f"inline({constant(index_pairs, 'array<struct<a int, b int>>')})"
    )
    cells_df = pairs_df.selectExpr(
        "a", "b", "texts[a] AS value_a", "texts[b] AS value_b"
    )
    return aggregate(
        cells_df, [*_PAIR_COLUMNS, "value_a", "value_b"], "count(*) AS row_count"
    )


def contingency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cross-tabulate pairs of distinct columns, excluding NULLs and zero-filling absent cells."""
    counts_df = count_value_pairs(df, columns).where(_VALID_PAIR_FILTER)
    # Salt the join with a hash bucket of the row value so no task builds a whole large grid.
    num_buckets = get_parallelism(df.sparkSession)
    rows_df = _marginal_totals(counts_df, "a").selectExpr(
        "*", f"pmod(hash(value_a), {num_buckets}) AS band"
    )
    cols_df = _marginal_totals(counts_df, "b").selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS band"
    )
    grid_df = rows_df.join(cols_df, [*_PAIR_COLUMNS, "band"])
    grid_df = grid_df.selectExpr(
        *_PAIR_COLUMNS, "value_a", "value_b", "0L AS row_count"
    )
    cells_df = grid_df.unionByName(counts_df)
    return aggregate(
        cells_df, [*_PAIR_COLUMNS, "value_a", "value_b"], "sum(row_count) AS row_count"
    )


def chi_square_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute ``dof`` and ``statistic`` from the output of :func:`count_value_pairs`.

    Pairs with any cell count at or below ``MIN_CELL_COUNT`` are omitted. Yates' correction is
    applied when there is one degree of freedom.
    """
    counts_df = counts_df.where(_VALID_PAIR_FILTER)
    cells_df = counts_df.join(
        _marginal_totals(counts_df, "a"), [*_PAIR_COLUMNS, "value_a"]
    ).join(_marginal_totals(counts_df, "b"), [*_PAIR_COLUMNS, "value_b"])
    # Fractions of a marginal total sum to 1 per value, so their overall sum is the distinct count.
    pair_stats_df = aggregate(
        cells_df,
        _PAIR_COLUMNS,
        "round(sum(row_count / total_a)) AS values_a",
        "round(sum(row_count / total_b)) AS values_b",
        f"count_if(row_count > {MIN_CELL_COUNT}) AS filled_cells",
        "sum(row_count) * (sum(row_count / total_a * row_count / total_b) - 1) AS uncorrected",
        "sum(row_count) * sum(1 / total_a / total_b) AS inverse_expected",
    )
    # In a 2 x 2 table, all four cells have the same absolute deviation from their expected count.
    deviation_expr = "sqrt(greatest(uncorrected, 0) / inverse_expected)"
    return pair_stats_df.where("filled_cells = values_a * values_b").selectExpr(
        *_PAIR_COLUMNS,
        "int((values_a - 1) * (values_b - 1)) AS dof",
        f"""CASE dof WHEN 0 THEN 0D
            WHEN 1 THEN pow(greatest({deviation_expr} - 0.5, 0), 2) * inverse_expected
            ELSE greatest(uncorrected, 0) END AS statistic""",
    )


def chi_square_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each pair with a ``tested`` flag and, if tested, ``dof``, ``statistic``, ``p_value``."""

    @F.arrow_udf("double")
    def p_value_udf(statistics: pa.Array, dofs: pa.Array) -> pa.Array:
        p_values = map(chi_square_tail, statistics.to_pylist(), dofs.to_pylist())
        return pa.array(p_values, pa.float64())

    statistics_df = chi_square_statistics(count_value_pairs(df, columns))
    results_df = statistics_df.withColumn("p_value", p_value_udf("statistic", "dof"))
    pairs_df = create_literal_df(
        df.sparkSession, combinations(range(len(columns)), 2), "a int, b int"
    )
    return pairs_df.join(results_df, _PAIR_COLUMNS, "left").selectExpr(
        *_PAIR_COLUMNS, "dof IS NOT NULL AS tested", "dof", "statistic", "p_value"
    )


def _marginal_totals(counts_df: DataFrame, side: str) -> DataFrame:
    return aggregate(
        counts_df, [*_PAIR_COLUMNS, f"value_{side}"], f"sum(row_count) AS total_{side}"
    )
