"""Robust scaling by the median and the interquartile range."""

from collections.abc import Sequence
from dataclasses import dataclass

from riskframe.functions.sql import NAN
from riskframe.functions.values import is_finite
from riskframe.operators.histograms import Histogram, measure, quantile_ranks
from riskframe.operators.packed import PackedTable

_QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class RobustScaler:
    """Scales each feature to ``(value - median) / IQR``, using exact quartiles.

    A zero IQR is replaced by 1 to preserve rare binary flags. With ``fill_gaps``, non-finite values
    are imputed with the median, including when computing quartiles; otherwise they stay missing.
    """

    names: list[str]
    medians: list[float | None]
    ranges: list[float]
    fill_gaps: bool

    @classmethod
    def fit(cls, table: PackedTable, fill_gaps: bool = True) -> "RobustScaler":
        """Compute the medians and IQRs of all training features together."""

        def get_required_ranks(histogram: Histogram) -> list[int]:
            if fill_gaps:
                return histogram.ranks_before_filling(
                    quantile_ranks(histogram.rows, *_QUARTILES)
                )
            return quantile_ranks(histogram.size, *_QUARTILES)

        medians, iqrs = [], []
        for histogram in measure(table.frame, table.width, get_required_ranks):
            q1, median, q3 = map(
                (histogram.filled() if fill_gaps else histogram).quantile, _QUARTILES
            )
            medians.append(median)
            iqrs.append(q3 - q1 if q3 != q1 else 1.0)
        return cls(table.names, medians, iqrs, fill_gaps)

    def select(self, names: Sequence[str]) -> "RobustScaler":
        """Return a scaler restricted to the given features."""
        indices = [self.names.index(name) for name in names]
        medians = [self.medians[i] for i in indices]
        iqrs = [self.ranges[i] for i in indices]
        return RobustScaler(list(names), medians, iqrs, self.fill_gaps)

    def apply(self, table: PackedTable) -> PackedTable:
        """Select and scale the fitted features of ``table``, in the order they were fitted."""
        fill_value = "0D" if self.fill_gaps else NAN

        def scale_sql(value: str, median: str, iqr: str) -> str:
            return f"coalesce(IF({is_finite(value)}, ({value} - {median}) / {iqr}, NULL), {fill_value})"

        return table.map_features(self.names, scale_sql, self.medians, self.ranges)
