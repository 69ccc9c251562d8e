"""Tests for scalar SQL expressions, column naming rules and tail probabilities."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.functions import distributions, values
from riskframe.functions.names import (
    plain_name,
    sanitize_column_names,
    suffix_overlapping_names,
)
from riskframe.functions.sql import bucket_index, constant, literal, quote
from tests import brute_force
from tests.support import INF, NAN, make_dataframe


def evaluate_expressions(spark, expressions, **columns):
    num_rows = len(next(iter(columns.values())))
    rows = (
        make_dataframe(spark, no=range(num_rows), **columns)
        .selectExpr("no", *expressions)
        .collect()
    )
    return [list(column) for column in zip(*sorted(rows))][1:]


def test_ieee_divide_returns_signed_infinity_for_zero_divisors(spark):
    a = [1.0, 1.0, -1.0, 1.0, 0.0, None, NAN, INF]
    b = [2.0, 0.0, 0.0, -0.0, 0.0, 2.0, 2.0, INF]
    (ratios,) = evaluate_expressions(spark, [values.ieee_divide("a", "b")], a=a, b=b)
    assert ratios == [0.5, INF, -INF, INF, None, None, None, None]


def test_comparisons_with_a_missing_operand_are_false(spark):
    paid = [-5.0, -10.0, None, NAN, 1.0, INF]
    due = [-10.0, -10.0, -10.0, -10.0, NAN, 0.0]
    (is_late,) = evaluate_expressions(
        spark, [values.exceeds("paid", "due")], paid=paid, due=due
    )
    assert is_late == [True, False, False, False, False, True]


def test_row_sum_and_mean_skip_missing_values(spark):
    columns = {"a": [0.25, None, INF], "b": [NAN, NAN, -INF], "c": [0.75, None, 1.0]}
    sums, means = evaluate_expressions(
        spark, [values.row_sum("abc"), values.row_mean("abc")], **columns
    )
    assert (sums, means) == ([1.0, 0.0, None], [0.5, None, None])


def test_clip_preserves_nulls_and_infinities(spark):
    expressions = [values.clip("v", "0D", "1D"), values.clip("v", "NULL", "NULL")]
    clipped, unbounded = evaluate_expressions(
        spark, expressions, v=[-3.0, 0.5, 9.0, None, INF]
    )
    assert clipped == [0.0, 0.5, 1.0, None, INF]
    assert unbounded == [-3.0, 0.5, 9.0, None, INF]


def test_bucket_index_counts_bounds_strictly_below_value(spark):
    points = [step / 2 for step in range(-1, 20)]
    sizes = (0, 1, 2, 7, 8)
    actual = evaluate_expressions(
        spark, [bucket_index("v", list(range(size))) for size in sizes], v=points
    )
    assert actual == [
        [sum(bound < v for bound in range(size)) for v in points] for size in sizes
    ]


def test_values_round_trip_through_sql_literals(spark):
    texts = [
        "it's",
        'a "b" `c`',
        "back\\slash\\u0041",
        "${spark.master}",
        "寮\n\t",
        "",
        "%_",
    ]
    scalars = [*texts, -(2**63), 2**63 - 1, 5e-324, -0.1, 1e300, -INF, True, None]
    array_expr = constant(texts, "array<string>")
    row = (
        spark.range(1)
        .selectExpr(*map(literal, scalars), f"{array_expr} AS {quote('a.`b')}")
        .first()
    )
    assert list(row) == [*scalars, texts]
    assert row["a.`b"] == texts


def test_colliding_names_get_a_unique_suffix():
    assert sanitize_column_names(["a-b", "a b", "AB", "ab_2", "寮"]) == [
        "ab",
        "ab_3",
        "AB_4",
        "ab_2",
        "_",
    ]
    assert sanitize_column_names(["target"], reserved=["TARGET"]) == ["target_2"]


@given(st.lists(st.text("aA_2 é", max_size=4)))
def test_sanitized_names_are_valid_and_unique(names):
    sanitized_names = sanitize_column_names(names)
    assert len({name.lower() for name in sanitized_names}) == len(names)
    for name, result in zip(names, sanitized_names):
        assert (
            result
            and result == plain_name(result)
            and result.startswith(plain_name(name))
        )


def test_only_overlapping_names_get_suffixes():
    assert suffix_overlapping_names(["v", "a"], ["b", "v"], ("_l", "_r")) == (
        ["v_l", "a"],
        ["b", "v_r"],
    )


@pytest.mark.parametrize(
    "statistic, dof", [(5.4, 1), (0.3, 2), (29.4, 3), (40, 9), (210, 168)]
)
def test_chi_square_tail_matches_numerical_integration(statistic, dof):
    expected = brute_force.chi_square_survival(statistic, dof)
    assert distributions.chi_square_tail(statistic, dof) == pytest.approx(
        expected, rel=1e-6
    )


def test_binomial_tail_and_benjamini_hochberg_cutoff():
    assert distributions.binomial_tail_probability(8, 8) == 1 / 256
    assert distributions.binomial_tail_probability(0, 5) == 1
    assert (
        distributions.benjamini_hochberg_cutoff([0.9, 0.03, 0.02, 0.001], 0.05) == 0.03
    )
    assert distributions.benjamini_hochberg_cutoff([0.9, 0.04], 0.05) == 0
