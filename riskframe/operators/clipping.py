"""Winsorization: clip the extreme values of a column to exact order statistics."""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal, quote
from riskframe.functions.values import clip
from riskframe.operators.histograms import Histogram, measure
from riskframe.operators.packed import PackedTable

# Fraction clipped from each tail, and the minimum distinct count that adaptive clipping preserves.
CLIP_FRACTION = 0.01
MIN_DISTINCT = 3


class ClipBounds(NamedTuple):
    """Clip bounds for a column. ``halvings`` and both bounds are None if it is not clipped."""

    value_count: int
    halvings: int | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None


def _tail_sizes(size: int, share: float) -> Iterator[int]:
    """Yield candidate counts to clip per tail, halving from the full fraction down to zero."""
    tail_size = int(size * Fraction(str(share)))
    while tail_size:
        yield tail_size
        tail_size //= 2
    yield 0


def _has_min_distinct(histogram: Histogram, lower_rank: int, upper_rank: int) -> bool:
    return (
        histogram.cell_at(upper_rank) - histogram.cell_at(lower_rank) + 1
        >= MIN_DISTINCT
    )


def adaptive_ranks(
    histogram: Histogram, share: float, filled: bool = False
) -> Iterator[int]:
    """Yield the ranks :func:`compute_adaptive_bounds` needs, before or after imputation."""
    if len(histogram.counts) <= MIN_DISTINCT:
        yield from histogram.last_ranks
    size = histogram.rows if filled else histogram.size
    for tail_size in _tail_sizes(size, share):
        ranks = [tail_size + 1, size - tail_size]
        if filled:
            ranks = histogram.ranks_before_filling(ranks)
        yield from ranks
        if _has_min_distinct(histogram, ranks[0], ranks[1]):
            return


def compute_adaptive_bounds(histogram: Histogram, share: float) -> ClipBounds:
    """Halve the clip fraction until at least ``MIN_DISTINCT`` distinct values are within bounds.

    Columns with at most ``MIN_DISTINCT`` distinct values are not clipped.
    """
    size = histogram.size
    if len(histogram.counts) > MIN_DISTINCT:
        for halvings, tail_size in enumerate(_tail_sizes(size, share)):
            if _has_min_distinct(histogram, tail_size + 1, size - tail_size):
                return ClipBounds(
                    size,
                    halvings,
                    *map(histogram.value_at, (tail_size + 1, size - tail_size)),
                )
    return ClipBounds(size)


def fit_adaptive_bounds(
    table: PackedTable, share: float = CLIP_FRACTION
) -> dict[str, ClipBounds]:
    """Apply :func:`compute_adaptive_bounds` to every numeric feature."""
    histograms = measure(
        table.frame, table.width, lambda histogram: adaptive_ranks(histogram, share)
    )
    return {
        name: compute_adaptive_bounds(histogram, share)
        for name, histogram in zip(table.names, histograms)
    }


def fit_fixed_bounds(
    table: PackedTable, share: float = CLIP_FRACTION
) -> dict[str, ClipBounds]:
    """Compute bounds that clip the full fraction of each feature, regardless of cardinality."""

    def get_ranks(histogram: Histogram) -> tuple[int, int]:
        tail_size = next(_tail_sizes(histogram.size, share))
        return tail_size + 1, histogram.size - tail_size

    def get_bounds(histogram: Histogram) -> ClipBounds:
        if not histogram.size:
            return ClipBounds(0)
        return ClipBounds(
            histogram.size, 0, *map(histogram.value_at, get_ranks(histogram))
        )

    return dict(
        zip(table.names, map(get_bounds, measure(table.frame, table.width, get_ranks)))
    )


def winsorize(df: DataFrame, bounds: Mapping[str, ClipBounds]) -> DataFrame:
    """Cast the columns in ``bounds`` to double and clip them, preserving NULL, NaN and infinity."""

    def column_expr(name: str) -> str:
        if name not in bounds:
            return quote(name)
        lower = literal(bounds[name].lower_bound)
        upper = literal(bounds[name].upper_bound)
        return f"{clip(f'double({quote(name)})', lower, upper)} AS {quote(name)}"

    return df.selectExpr(*map(column_expr, df.columns))
