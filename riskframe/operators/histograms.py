"""Exact order statistics for multiple columns, without sorting or shuffling the rows.

An initial scan counts each column's values in a bounded number of bins, grouping values by the
longest bit prefix that the bin limit allows. The counts identify the bin containing a target rank.
Each subsequent scan splits only those bins, until they contain a single distinct value. One or two
scans are typical, and since each resolves at least 7 of a value's 64 bits, ten is the maximum.
Tasks emit only bin counts, regardless of row count or data skew.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from riskframe.functions.arrays import read_columns
from riskframe.operators import partials

# Maximum bins per column in the initial scan. Later scans divide a budget among the bins being
# split, with the sub-bin limit for each clamped to the given range.
_FIRST_CELLS = 1024
_SPLIT_BUDGET = 1 << 20
_MIN_PARTS, _MAX_PARTS = 1 << 8, 1 << 15

_CELL_BYTES = 24
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class Histogram:
    """A column's finite values as ascending, disjoint bins with exact counts.

    ``rows`` includes NaN and infinities, and ``missing`` counts only NaN. Ranks are 1-based.
    """

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray
    rows: int
    missing: int

    @cached_property
    def last_ranks(self) -> np.ndarray:
        """The rank of each bin's largest value."""
        return np.cumsum(self.counts)

    @property
    def size(self) -> int:
        """The number of finite values."""
        return int(self.last_ranks[-1]) if len(self.counts) else 0

    def cell_at(self, rank: int) -> int:
        """Return the index of the bin containing the given rank."""
        return int(np.searchsorted(self.last_ranks, rank))

    def value_at(self, rank: int) -> float:
        """Return the value at a rank that was requested when the histogram was computed."""
        bin_idx = self.cell_at(rank)
        if self.low[bin_idx] != self.high[bin_idx]:
            raise LookupError(f"rank {rank} was not measured")
        return self.low[bin_idx].item()

    def quantile(self, share: float) -> float | None:
        """Return the linearly interpolated quantile, or None if there are no finite values."""
        if not self.size:
            return None
        lower, upper = map(self.value_at, quantile_ranks(self.size, share))
        weight = share * (self.size - 1) % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    def filled(self) -> "Histogram":
        """Return the histogram with all non-finite values imputed with the median."""
        non_finite = self.rows - self.size
        median = self.quantile(0.5)
        if not non_finite or median is None:
            return self
        bin_idx = int(np.searchsorted(self.low, median))
        low = self.low
        high = self.high
        counts = self.counts.copy()
        if low[bin_idx] != median:
            low = np.insert(low, bin_idx, median)
            high = np.insert(high, bin_idx, median)
            counts = np.insert(counts, bin_idx, 0)
        counts[bin_idx] += non_finite
        return Histogram(low, high, counts, self.rows, missing=0)

    def ranks_before_filling(self, ranks: Iterable[int]) -> list[int]:
        """Return the ranks to resolve so :meth:`filled` is exact at ``ranks`` without a rescan."""
        non_finite = self.rows - self.size
        half = self.size // 2
        shifted = [
            rank if rank <= half else max(rank - non_finite, half + 1) for rank in ranks
        ]
        return [*shifted, *quantile_ranks(self.size, 0.5)]


RankSelector = Callable[[Histogram], Iterable[int]]


def quantile_ranks(size: int, *quantiles: float) -> list[int]:
    """Return the two ranks used to interpolate each quantile of ``size`` values."""
    positions = (q * (size - 1) for q in quantiles)
    return [
        1 + round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)
    ]


def measure(frame: DataFrame, width: int, wanted: RankSelector) -> list[Histogram]:
    """Compute a histogram for each element of the ``numbers`` column, exact at the target ranks.

    ``numbers`` is an array of ``width`` doubles or bigints, in which NULL is ignored.
    ``wanted`` is called again after each scan, so it can select ranks from the current histogram.
    """
    (first,) = partials.collect(
        frame.select("numbers"), read_columns, initial_histogram_aggregation(width)
    )
    return refine_histograms(frame, first, dict.fromkeys(range(width), wanted))


def initial_histogram_aggregation(width: int) -> partials.Aggregation:
    """Build the initial aggregation of :func:`measure`, which can share a scan with others.

    It produces the :class:`Histogram` fields for each array index, or nothing for empty input.
    """

    def bin_columns(columns: Sequence[np.ndarray]) -> partials.KeyedStates:
        for col_idx, values in enumerate(columns):
            bins = _build_bins(values[np.isfinite(values)], _FIRST_CELLS)
            yield col_idx, (bins, len(values), int(np.isnan(values).sum()))

    def merge(left: tuple, right: tuple) -> tuple:
        return (
            _merge(left[0], right[0], _FIRST_CELLS),
            left[1] + right[1],
            left[2] + right[2],
        )

    def finalize(_: int, state: tuple) -> tuple:
        (low, high, counts, _), rows, missing = state
        return low, high, counts, rows, missing

    return partials.Aggregation(
        bin_columns, merge, finalize, width * _FIRST_CELLS * _CELL_BYTES
    )


def refine_histograms(
    frame: DataFrame, first: Mapping[int, tuple], wanted: Mapping[int, RankSelector]
) -> list[Histogram]:
    """Run the refinement scans of :func:`measure` for the array indices in ``wanted``."""
    empty_fields = (np.empty(0), np.empty(0), np.empty(0, int), 0, 0)
    histograms = {i: Histogram(*first.get(i, empty_fields)) for i in wanted}
    while unresolved := [
        (i, b)
        for i, hist in histograms.items()
        for b in _unresolved_bins(hist, wanted[i])
    ]:
        ranges = [
            (i, histograms[i].low[b], histograms[i].high[b]) for i, b in unresolved
        ]
        rows = sum(histograms[i].counts[b] for i, b in unresolved)
        (sub_bins,) = partials.collect(
            frame.select("numbers"), read_columns, _split_bins_aggregation(ranges, rows)
        )
        for range_idx, (i, b) in reversed(list(enumerate(unresolved))):
            histograms[i] = _replace_bin(histograms[i], b, sub_bins[range_idx])
    return list(histograms.values())


# Each bin's minimum, maximum and count, plus the number of trailing bits ignored when binning.
_Bins = tuple[np.ndarray, np.ndarray, np.ndarray, int]


def _unresolved_bins(histogram: Histogram, wanted: RankSelector) -> list[int]:
    bin_indices = (
        {histogram.cell_at(rank) for rank in wanted(histogram)}
        if histogram.size
        else ()
    )
    return sorted(b for b in bin_indices if histogram.low[b] != histogram.high[b])


def _split_bins_aggregation(
    ranges: list[tuple[int, float, float]], rows: int
) -> partials.Aggregation:
    max_bins = min(max(_SPLIT_BUDGET // len(ranges), _MIN_PARTS), _MAX_PARTS)

    def bin_ranges(columns: Sequence[np.ndarray]) -> partials.KeyedStates:
        for range_idx, (i, low, high) in enumerate(ranges):
            yield range_idx, _build_bins(
                columns[i][(columns[i] >= low) & (columns[i] <= high)], max_bins
            )

    state_bytes = min(rows, max_bins * len(ranges)) * _CELL_BYTES
    return partials.Aggregation(
        bin_ranges,
        lambda a, b: _merge(a, b, max_bins),
        lambda _, bins: bins,
        state_bytes,
    )


def _replace_bin(histogram: Histogram, bin_idx: int, sub_bins: _Bins) -> Histogram:
    if sub_bins[2].sum() != histogram.counts[bin_idx]:
        raise RuntimeError("the table changed between two scans; checkpoint it first")
    low, high, counts = (
        np.concatenate([old[:bin_idx], new, old[bin_idx + 1 :]])
        for old, new in zip((histogram.low, histogram.high, histogram.counts), sub_bins)
    )
    return replace(histogram, low=low, high=high, counts=counts)


def _build_bins(values: np.ndarray, max_bins: int) -> _Bins:
    # Adding zero normalizes -0.0 to 0.0, so equal values have the same bit pattern.
    distinct, counts = np.unique(values + 0, return_counts=True)
    return _coarsen_bins((distinct, distinct, counts, 0), max_bins)


def _merge(left: _Bins, right: _Bins, max_bins: int) -> _Bins:
    low, high, counts = (np.concatenate(pair) for pair in zip(left[:3], right[:3]))
    order = np.argsort(low, kind="stable")
    return _coarsen_bins(
        (low[order], high[order], counts[order], max(left[3], right[3])), max_bins
    )


def _coarsen_bins(bins: _Bins, max_bins: int) -> _Bins:
    """Merge adjacent bins, ignoring the fewest extra trailing bits needed to fit ``max_bins``."""
    low, high, counts, ignored_bits = bins
    if not len(low):
        return bins
    # Flipping these bits gives unsigned integers with the same sort order as the values.
    bits = low.view(np.uint64)
    keys = (
        bits ^ _SIGN_BIT
        if low.dtype.kind == "i"
        else np.where(low < 0, ~bits, bits | _SIGN_BIT)
    )
    diffs = keys[1:] ^ keys[:-1]
    if len(low) > max_bins:
        ignored_bits = max(
            ignored_bits, int(np.partition(diffs, -max_bins)[-max_bins]).bit_length()
        )
    starts = np.flatnonzero(np.append(True, diffs >> np.uint64(ignored_bits) > 0))
    return (
        low[starts],
        np.maximum.reduceat(high, starts),
        np.add.reduceat(counts, starts),
        ignored_bits,
    )
