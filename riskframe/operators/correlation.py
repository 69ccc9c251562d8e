"""Pairwise Pearson correlation, computed for each pair over the rows where both values are finite.

Hundreds of columns produce too many pairs for aggregate expressions, so each batch is reduced to
pairwise moments with four matrix products. Moments are centred on values from the batch and merged
with the update of Chan, Golub and LeVeque (1979), which is numerically stable for large offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.arrays import read_columns
from riskframe.functions.sql import NAN
from riskframe.operators import partials
from riskframe.operators.packed import PackedTable

# Squared deviations below this fraction of the underlying sum of squares are rounding error.
_VARIANCE_TOLERANCE = 1e-12


def correlation_aggregation(num_columns: int) -> partials.Aggregation:
    """Build an aggregation of each column's row counts and correlations with all later columns.

    A correlation is NaN if the pair has fewer than two complete rows, or if either column is
    constant on those rows.
    """

    def compute_partials(columns: np.ndarray) -> partials.KeyedStates:
        moments = _compute_moments(columns)
        return ((a, moments[:, a, a + 1 :]) for a in range(num_columns - 1))

    def finalize(_: int, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return moments[0].astype(np.int64), _pearson(moments)

    return partials.Aggregation(
        compute_partials, _merge, finalize, state_bytes=32 * num_columns**2
    )


def compute_correlations(table: PackedTable) -> DataFrame:
    """Return one row per pair of array positions ``a < b``, with ``pair_rows`` and nullable ``r``."""

    def explode_pairs(batches: partials.Batches) -> Iterator[pa.RecordBatch]:
        for a, (row_counts, r) in partials.decode(batches):
            b = a + 1 + np.arange(len(r))
            arrays = [np.full(len(r), a), b, row_counts, pa.array(r, mask=np.isnan(r))]
            yield pa.record_batch(arrays, names=["a", "b", "pair_rows", "r"])

    # An all-NaN row affects no statistics, but ensures an empty table still reports every pair.
    placeholder_df = table.spark.sql(
        f"SELECT array_repeat({NAN}, {table.width}) AS numbers"
    )
    features_df = table.frame.select("numbers").union(placeholder_df)
    aggregation = correlation_aggregation(table.width)
    results_df = partials.aggregate_distributed(
        features_df, read_columns, [aggregation], features_df.rdd.getNumPartitions()
    )
    return results_df.mapInArrow(
        explode_pairs, "a bigint, b bigint, pair_rows bigint, r double"
    )


def _compute_moments(columns: np.ndarray) -> np.ndarray:
    """Return eight stacked matrices of pairwise moments.

    In order: the count, both means, both sums of squared deviations (M2), the co-moment, and both
    shifted sums of squares, which set the scale of the rounding error.
    """
    finite_mask = np.isfinite(columns)
    sorted_values = np.sort(np.where(finite_mask, columns, np.inf), axis=1)
    medians = sorted_values[np.arange(len(columns)), finite_mask.sum(axis=1) // 2]
    centre = np.where(np.isfinite(medians), medians, 0.0)[:, None]
    shifted, (masks, mask_ids) = np.where(
        finite_mask, columns - centre, 0.0
    ), _distinct_masks(finite_mask)

    counts = (masks @ masks.T)[np.ix_(mask_ids, mask_ids)]
    sums = (shifted @ masks.T)[:, mask_ids]
    sum_squares = (np.square(shifted) @ masks.T)[:, mask_ids]
    shifted_mean = sums / np.maximum(counts, 1)
    mean = np.where(counts > 0, centre + shifted_mean, 0.0)
    m2 = sum_squares - sums * shifted_mean
    comoment = shifted @ shifted.T - sums * shifted_mean.T
    return np.stack(
        [counts, mean, mean.T, m2, m2.T, comoment, sum_squares, sum_squares.T]
    )


def _distinct_masks(finite_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the validity masks, returning the distinct masks and each column's mask index.

    Columns derived from the same summary share a mask.
    """
    first_index_by_mask: dict[bytes, int] = {}
    first_indices = [
        first_index_by_mask.setdefault(np.packbits(mask).tobytes(), i)
        for i, mask in enumerate(finite_mask)
    ]
    unique_indices, mask_ids = np.unique(
        np.array(first_indices, int), return_inverse=True
    )
    return finite_mask[unique_indices].astype(float), mask_ids


def _merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = left + right
    right_weight = right[0] / np.maximum(merged[0], 1)
    delta = right[1:3] - left[1:3]
    merged[1:3] = left[1:3] + delta * right_weight
    merged[3:5] += np.square(delta) * left[0] * right_weight
    merged[5] += delta[0] * delta[1] * left[0] * right_weight
    return merged


def _pearson(moments: np.ndarray) -> np.ndarray:
    m2 = moments[3:5]
    comoment = moments[5]
    sum_squares = moments[6:8]
    has_variance = (m2 > _VARIANCE_TOLERANCE * sum_squares).all(axis=0) & (
        moments[0] > 1
    )
    return np.clip(
        comoment / np.sqrt(np.where(has_variance, m2, np.nan)).prod(axis=0), -1, 1
    )
