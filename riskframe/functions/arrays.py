"""Helpers for processing a fixed-length array column as one NumPy matrix per Arrow batch."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def arrays_to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def arrays_to_feature_major(
    arrays: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert to a matrix with one contiguous row per feature, for per-feature processing."""
    return np.ascontiguousarray(arrays_to_matrix(arrays, width).T)


def read_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence[np.ndarray]]:
    """Apply :func:`arrays_to_feature_major` to each single-column batch, dropping NULL elements."""
    for batch in batches:
        arrays = batch.column(0)
        width = len(arrays[0])
        if arrays.flatten().null_count:
            yield [
                pc.list_element(arrays, i).drop_null().to_numpy() for i in range(width)
            ]
        else:
            yield arrays_to_feature_major(arrays, width)


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def apply_matrix_udf(
    func: Callable[..., pa.Array], data_type: str, *extra_columns: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to each batch's ``numbers`` matrix and any extra columns."""

    @F.arrow_udf(data_type)
    def matrix_udf(
        features: pa.Array, widths: pa.Array, *extra_arrays: pa.Array
    ) -> pa.Array:
        matrix = arrays_to_matrix(features, widths[0].as_py())
        return func(matrix, *(column.to_numpy() for column in extra_arrays))

    # Referencing the array twice stops Spark from inlining its expression into the UDF call, where
    # Spark 4.1 cannot handle nested lambdas. Marking the UDF non-deterministic prevents it from
    # being re-evaluated in downstream filters.
    return matrix_udf.asNondeterministic()("numbers", F.size("numbers"), *extra_columns)
