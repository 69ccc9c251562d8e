"""Holdout splits, folds and undersampling with exact sizes, without shuffling the rows.

Rows are ordered by a seeded hash of their key, which is collision-free on integers. Sampling ``k``
rows means finding the ``k``-th smallest hash, so each sample is returned as a SQL predicate on the
key. The predicate is deterministic across scans, regardless of partitioning or task retries.
Keys must be unique, non-null integers, and labels must be 0 or 1.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal, quote
from riskframe.operators.histograms import Histogram, measure

# Defaults for the holdout fraction, the number of folds, and the minority-to-majority class ratio
# after resampling.
TEST_FRACTION = 0.2
NUM_FOLDS = 4
MINORITY_RATIO = 0.66

SEED = 1


class ClassSizes(NamedTuple):
    """Row counts for the negative (0) and positive (1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> "ClassSizes":
        """Count the rows in each class."""
        count_exprs = (f"count_if({quote(label_col)} = {value})" for value in (0, 1))
        return cls(*df.selectExpr(*count_exprs).first())

    @property
    def minority_label(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.positives <= self.negatives)


def random_bigint_sql(key: str, seed: int, salt: str) -> str:
    """Build SQL for a seeded random bigint per key. Different salts give independent values."""
    return f"xxhash64({literal(salt)}, {literal(seed)}, bigint({quote(key)}))"


def holdout_condition(
    df: DataFrame, key: str, share: float = TEST_FRACTION, seed: int = SEED
) -> str:
    """Return a SQL predicate that selects exactly ``ceil(share * num_rows)`` random rows."""
    hash_expr = random_bigint_sql(key, seed, "hold out")
    return _smallest_draws_condition(
        df, hash_expr, lambda num_rows: math.ceil(num_rows * Fraction(str(share)))
    )


def undersample(
    df: DataFrame,
    key: str,
    label_col: str,
    ratio: float = MINORITY_RATIO,
    seed: int = SEED,
) -> str:
    """Return a SQL predicate that undersamples the majority class.

    It keeps all minority rows and up to ``floor(minority / ratio)`` random majority rows.
    """
    sizes = ClassSizes.of(df, label_col)
    is_minority = f"{quote(label_col)} = {sizes.minority_label}"
    sample_size = min(math.floor(min(sizes) / Fraction(str(ratio))), max(sizes))
    majority_df = df.where(f"NOT {is_minority}")
    hash_expr = random_bigint_sql(key, seed, "undersample")
    return f"({is_minority} OR {_smallest_draws_condition(majority_df, hash_expr, lambda _: sample_size)})"


def stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int = NUM_FOLDS
) -> str:
    """Build SQL for each row's fold index, splitting each class into ascending key ranges.

    Within a class, fold sizes differ by at most one row, with the larger folds first.
    """

    def get_boundary_ranks(histogram: Histogram) -> list[int]:
        fold_size, remainder = divmod(histogram.size, num_folds)
        return [
            fold * fold_size + min(fold, remainder)
            for fold in range(1, num_folds)
            if histogram.size
        ]

    def fold_index_sql(histogram: Histogram) -> str:
        boundaries = (
            literal(histogram.value_at(rank)) for rank in get_boundary_ranks(histogram)
        )
        return " + ".join(
            ["0", *(f"int({quote(key)} > {boundary})" for boundary in boundaries)]
        )

    key_exprs = (
        f"IF({quote(label_col)} = {label}, bigint({quote(key)}), NULL)"
        for label in (0, 1)
    )
    class_keys_df = df.selectExpr(f"array({', '.join(key_exprs)}) AS numbers")
    negative_hist, positive_hist = measure(class_keys_df, 2, get_boundary_ranks)
    return f"IF({quote(label_col)} = 1, {fold_index_sql(positive_hist)}, {fold_index_sql(negative_hist)})"


def with_balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_share`` and a ``weight`` that gives each observed class equal total weight."""
    sizes = ClassSizes.of(df, label_col)
    class_size_sql = f"IF({quote(label_col)} = 1, {literal(sizes.positives)}, {literal(sizes.negatives)})"
    num_rows_sql = literal(sum(sizes))
    num_classes = sum(size > 0 for size in sizes)
    return df.selectExpr(
        "*",
        f"try_divide({class_size_sql}, {num_rows_sql}) AS class_share",
        f"try_divide({num_rows_sql}, {class_size_sql} * {num_classes}) AS weight",
    )


def _smallest_draws_condition(
    df: DataFrame, hash_expr: str, get_sample_size: Callable[[int], int]
) -> str:
    """Return a predicate for the ``get_sample_size(num_rows)`` rows with the smallest hashes."""
    hashes_df = df.selectExpr(f"array({hash_expr}) AS numbers")
    (histogram,) = measure(hashes_df, 1, lambda hist: [get_sample_size(hist.size)])
    sample_size = get_sample_size(histogram.size)
    return (
        f"({hash_expr} <= {literal(histogram.value_at(sample_size))})"
        if sample_size
        else "false"
    )
