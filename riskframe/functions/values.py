"""Arithmetic and comparisons that treat both NULL and NaN as missing values.

Spark's built-in operators differ: NaN is greater than every number, and division by zero raises.
Every function takes and returns SQL expressions.
"""

from collections.abc import Sequence

from riskframe.functions.sql import INFINITY


def nan_to_null(expr: str) -> str:
    """Cast to double and replace NaN with NULL, preserving infinities."""
    return f"nanvl(double({expr}), NULL)"


def is_finite(expr: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and NULL for NULL."""
    return f"(abs(double({expr})) < {INFINITY})"


def finite_or_null(expr: str) -> str:
    """Cast to double and replace NaN and infinities with NULL."""
    return f"IF({is_finite(expr)}, double({expr}), NULL)"


def flag(condition: str) -> str:
    """Evaluate the condition, treating NULL as false."""
    return f"coalesce({condition}, false)"


def exceeds(expr: str, threshold: str) -> str:
    """Return true if ``expr`` is greater than ``threshold``; false if either is missing."""
    return flag(f"{nan_to_null(expr)} > {nan_to_null(threshold)}")


def ieee_divide(numerator: str, divisor: str) -> str:
    """Divide, returning a signed infinity for non-zero / 0 and NULL for 0 / 0."""
    return nan_to_null(
        f"IF({divisor} = 0, {numerator} * {INFINITY}, try_divide({numerator}, {divisor}))"
    )


def row_sum(exprs: Sequence[str]) -> str:
    """Return the row-wise sum of non-missing values, or 0 if all are missing."""
    return nan_to_null(
        " + ".join(["0D", *(f"coalesce({nan_to_null(expr)}, 0D)" for expr in exprs)])
    )


def row_mean(exprs: Sequence[str]) -> str:
    """Return the row-wise mean of non-missing values, or NULL if all are missing."""
    non_null_count = " + ".join(
        ["0", *(f"int({nan_to_null(expr)} IS NOT NULL)" for expr in exprs)]
    )
    return f"try_divide({row_sum(exprs)}, {non_null_count})"


def clip(expr: str, lower: str, upper: str) -> str:
    """Clip finite values to the bounds, leaving others unchanged. NULL bounds are ignored."""
    return f"IF({is_finite(expr)}, least(greatest({expr}, {lower}), {upper}), {expr})"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"
