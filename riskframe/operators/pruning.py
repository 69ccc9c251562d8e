"""Detection of redundant features among correlated or dependent column pairs.

Pairwise statistics are computed in Spark. Data collected to the driver is bounded by column count.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskframe.functions.arrays import read_columns
from riskframe.functions.distributions import chi_square_tail
from riskframe.operators import partials
from riskframe.operators.correlation import correlation_aggregation
from riskframe.operators.dependence import chi_square_statistics, count_value_pairs
from riskframe.operators.encoding import distinct_values
from riskframe.operators.histograms import Histogram, initial_histogram_aggregation
from riskframe.operators.packed import PackedTable
from riskframe.session import checkpoint, run_concurrently

# Numeric columns are collinear above this correlation; categoricals dependent below this p-value.
MAX_CORRELATION = 0.85
SIGNIFICANCE = 0.01

Pair = tuple[int, int]


def scan_numeric_columns(
    table: PackedTable, max_correlation: float = MAX_CORRELATION, absolute: bool = False
) -> tuple[list[Pair], list[int], dict[int, tuple]]:
    """Compute collinear pairs, missing counts and initial feature histograms in one scan.

    Negative correlations are only considered when ``absolute`` is set.
    """
    aggs = correlation_aggregation(table.width), initial_histogram_aggregation(
        table.width
    )
    correlations, histograms = partials.collect(
        table.frame.select("numbers"), read_columns, *aggs
    )
    pairs = [
        (i, i + 1 + offset)
        for i, (_, r) in sorted(correlations.items())
        for offset in np.flatnonzero(
            (np.abs(r) if absolute else r) > max_correlation
        ).tolist()
    ]
    missing_counts = [
        Histogram(*histograms[i]).missing if histograms else 0
        for i in range(table.width)
    ]
    return pairs, missing_counts, histograms


def scan_categorical_columns(
    frame: DataFrame, columns: Sequence[str], significance: float = SIGNIFICANCE
) -> tuple[list[Pair], list[int], DataFrame]:
    """Compute dependent pairs, missing counts and each column's distinct values in one scan.

    Distinct values are returned as a DataFrame of ``position`` and ``value``. A single column has
    nothing to be compared with, so its missing values are not counted.
    """
    if len(columns) < 2:
        return [], [0] * len(columns), distinct_values(frame, columns)
    counts = checkpoint(count_value_pairs(frame, columns))
    marginals = counts.where("a = b")
    tests, null_counts = run_concurrently(
        frame.sparkSession,
        lambda: chi_square_statistics(counts).collect(),
        lambda: dict(
            marginals.where("value_a IS NULL").select("a", "row_count").collect()
        ),
    )
    pairs = [
        (t.a, t.b) for t in tests if chi_square_tail(t.statistic, t.dof) < significance
    ]
    missing_counts = [null_counts.get(i, 0) for i in range(len(columns))]
    return (
        pairs,
        missing_counts,
        marginals.selectExpr("a AS position", "value_a AS value"),
    )


def resolve_redundant_columns(
    pairs: Iterable[Pair], missing_counts: Sequence[int]
) -> list[list[int]]:
    """Return, for each column, the sorted indices of the columns that make it redundant.

    In each pair, the column with more missing values is redundant, or the later one on a tie. Pairs
    are evaluated independently, so a redundant column can still make others redundant.
    """
    superseded_by: list[list[int]] = [[] for _ in missing_counts]
    for pair in pairs:
        preferred, redundant = sorted(pair, key=lambda i: (missing_counts[i], i))
        superseded_by[redundant].append(preferred)
    return [sorted(indices) for indices in superseded_by]
