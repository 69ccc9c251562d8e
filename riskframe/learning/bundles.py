"""Per-feature histograms, built for several features at a time.

The bin indices of a few features are packed into one mixed-radix code. Rows are aggregated once per
code, and each feature's histogram is a marginal of the resulting joint histogram.
"""

import math
from collections.abc import Sequence

import numpy as np

# Approximate cells per chunk when building and searching histograms, sized to fit the CPU cache.
CHUNK_ROWS = 1 << 15

_CODE_BITS = 12


class FeatureBundles:
    """A block's selected columns, bundled to minimize cost for leaves of ``rows_per_leaf`` rows.

    ``bin_counts`` holds the number of bins of each column in ``column_indices``.
    """

    def __init__(
        self,
        columns: np.ndarray,
        column_indices: Sequence[int],
        bin_counts: np.ndarray,
        rows_per_leaf: float,
    ):
        bit_widths = np.maximum(np.frexp(bin_counts - 1)[1], 1)
        self._groups = []
        offsets = np.zeros(len(bin_counts), int)
        next_offset = 0
        for radices, bundles in _plan_bundles(bit_widths, rows_per_leaf).items():
            code_dtype = np.min_scalar_type(math.prod(radices) - 1)
            codes = np.empty((len(bundles), columns.shape[1]), code_dtype)
            for code, features in zip(codes, bundles):
                code[:] = columns[column_indices[features[0]]]
                for feature, radix in zip(features[1:], radices[1:]):
                    code *= radix
                    code += columns[column_indices[feature]]
                for feature, radix in zip(features, radices):
                    offsets[feature], next_offset = next_offset, next_offset + radix
            self._groups.append((codes, radices))
        self._rows = columns.shape[1]
        self._cells = np.repeat(
            offsets - bin_counts.cumsum() + bin_counts, bin_counts
        ) + np.arange(bin_counts.sum())

    def sums(self, leaf_rows: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
        """Sum the block's ``values`` by leaf and bin, concatenating the features' histograms.

        ``leaf_rows`` holds the row indices of each leaf, in ascending order.
        """
        leaf_sizes = [len(rows) for rows in leaf_rows]
        row_indices = np.concatenate(leaf_rows)
        return self.run_sums(
            row_indices,
            leaf_sizes,
            values if leaf_sizes == [self._rows] else values.take(row_indices),
        )

    def run_sums(
        self, row_indices: np.ndarray, leaf_sizes: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`sums`, but take row indices concatenated by leaf and only their values."""
        num_leaves, histograms = len(leaf_sizes), []
        leaf_indices = np.repeat(np.arange(num_leaves, dtype=np.uint32), leaf_sizes)
        is_full_block = num_leaves == 1 and len(row_indices) == self._rows
        for codes, radices in self._groups:
            joint_size = math.prod(radices)
            batch_size = min(
                max(CHUNK_ROWS // max(len(row_indices), num_leaves * joint_size), 1),
                len(codes),
            )
            tiled_values = np.tile(values, batch_size) if batch_size > 1 else values
            cell_offsets = (
                leaf_indices
                + np.arange(batch_size, dtype=np.uint32)[:, None] * num_leaves
            ) * joint_size
            cell_offsets = cell_offsets.astype(
                np.min_scalar_type(batch_size * num_leaves * joint_size - 1)
            )
            marginals = np.empty((len(codes), num_leaves, sum(radices)), values.dtype)
            for start in range(0, len(codes), batch_size):
                batch = codes[start : start + batch_size]
                out = marginals[start : start + batch_size]
                cells = cell_offsets[: len(batch)] + (
                    batch if is_full_block else batch.take(row_indices, axis=1)
                )
                joint = np.zeros(len(batch) * num_leaves * joint_size, values.dtype)
                np.add.at(
                    joint, cells.ravel().astype(np.intp), tiled_values[: cells.size]
                )
                for radix in radices[:-1]:
                    joint = joint.reshape(len(batch), num_leaves, radix, -1)
                    out[..., :radix] = joint.sum(axis=3)
                    out, joint = out[..., radix:], joint.sum(axis=2)
                out[:] = joint.reshape(out.shape)
            histograms.append(marginals.swapaxes(0, 1).reshape(num_leaves, -1))
        return np.hstack(histograms).take(self._cells, axis=1)


def _plan_bundles(
    bit_widths: np.ndarray, rows_per_leaf: float
) -> dict[tuple[int, ...], list[list[int]]]:
    """Assign features to bundles and return the bundles grouped by their radices.

    A bundle costs one addition per row and one per cell. Features are added greedily while they
    lower its cost per bit.
    """
    bundles, bits, bundles_by_radices = [], 0, {}
    for width, feature in sorted(zip(bit_widths.tolist(), range(len(bit_widths)))):
        new_bits = bits + width
        if (
            new_bits > _CODE_BITS
            or (rows_per_leaf + 2**new_bits) * bits
            >= (rows_per_leaf + 2**bits) * new_bits
        ):
            bits = 0
        if not bits:
            bundles.append({})
        bundles[-1][feature] = 1 << width
        bits += width
    for bundle in bundles:
        bundles_by_radices.setdefault(tuple(bundle.values()), []).append(list(bundle))
    return bundles_by_radices
