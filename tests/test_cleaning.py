"""Boundary and edge-case tests for the data cleaning rules."""

import datetime
import decimal
import json

import numpy as np
import pandas as pd
import pytest

from riskframe.errors import MissingInputError, TooLargeError
from riskframe.operators import pruning
from riskframe.operators.cleaning import Cleaner, clean_and_roll_up
from riskframe.operators.correlation import compute_correlations
from riskframe.operators.dependence import chi_square_tests
from riskframe.operators.encoding import MAX_CATEGORIES, OneHotEncoder
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import Roles
from riskframe.operators.sparsity import SparsityFilter
from tests import brute_force
from tests.support import INF, NAN, make_dataframe, unpack_to_pandas


def test_column_roles_are_inferred_from_types_and_names(spark):
    columns = {
        "SK_ID_CURR": ([1], "identifier"),
        "TARGET": ([0], "label"),
        "sk_dpd": ([1.0], "numeric"),
        "flag": ([True], "numeric"),
        "price": ([decimal.Decimal("1.5")], "numeric"),
        "sk_id_note": (["x"], "categorical"),
        "day": ([datetime.date(2020, 1, 1)], "other"),
    }
    roles = Roles.of(
        make_dataframe(spark, **{name: data for name, (data, _) in columns.items()})
    )
    assert roles.by_column == {name: role for name, (_, role) in columns.items()}


def test_sparsity_thresholds_are_exclusive(spark):
    def make_sparse_column(num_missing):
        return [NAN] * num_missing + [INF] * (10 - num_missing)

    dense_cols = {f"full_{i}": make_sparse_column(0) for i in range(6)}
    sparse_cols = {
        "four": make_sparse_column(4),
        "five": make_sparse_column(5),
        "two": make_sparse_column(2),
    }
    df = make_dataframe(
        spark,
        sk_id=range(10),
        text=[None] + ["missing"] * 9,
        **sparse_cols,
        **dense_cols,
    )
    table = PackedTable.of(df)
    sparsity_filter = SparsityFilter.fit(table)
    assert "four" in sparsity_filter.numbers and "five" not in sparsity_filter.numbers
    assert unpack_to_pandas(
        sparsity_filter.dense_rows(table), "sk_id"
    ).index.tolist() == list(range(1, 10))
    assert sorted(row.sk_id for row in sparsity_filter.reduce(df).collect()) == list(
        range(1, 10)
    )


def test_correlation_is_pairwise_complete_and_numerically_stable(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=500)
    is_present = rng.random(500) < 0.3
    outliers = rng.choice([0, 1e15], 500, p=[0.99, 0.01])
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=500),
            "partial": np.where(is_present, -base, NAN),
            "flat_where_partial": np.where(is_present, 0.1, rng.normal(5, 1, 500)),
            "outlying_elsewhere": np.where(is_present, base**2, outliers),
            "constant": np.where(is_present, INF, 0.7),
        }
    )
    finite_pdf = pdf.replace(INF, NAN)
    for a, b, pair_count, r in compute_correlations(
        PackedTable.of(make_dataframe(spark, 5, **pdf))
    ).collect():
        complete_pairs = finite_pdf.iloc[:, [a, b]].dropna()
        assert pair_count == len(complete_pairs)
        if complete_pairs.nunique().min() < 2:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-7)


def test_pruning_ignores_negative_correlation_unless_absolute_is_set(spark):
    increasing = np.arange(10.0)
    table = PackedTable.of(
        make_dataframe(
            spark, a=increasing, b=2 * increasing, c=-increasing, d=np.ones(10)
        )
    )
    assert pruning.scan_numeric_columns(table)[0] == [(0, 1)]
    assert pruning.scan_numeric_columns(table, absolute=True)[0] == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]


def test_sparser_or_later_column_is_dropped_and_can_still_prune_others():
    assert pruning.resolve_redundant_columns(
        [(0, 1), (1, 2), (2, 3)], [0, 0, 0, 0]
    ) == [[], [0], [1], [2]]
    assert pruning.resolve_redundant_columns([(0, 2), (0, 1)], [5, 4, 5]) == [
        [1],
        [],
        [0],
    ]


@pytest.mark.parametrize(
    "observed, statistic, p_value",
    [
        ([[20, 10], [10, 20]], 5.4, 0.020137),
        ([[10, 10], [10, 11]], 0, 1),
        ([[30, 5], [6, 30]], None, None),
        ([[30, 0], [0, 30]], None, None),
        ([[30, 6, 9]], 0, 1),
    ],
)
def test_chi_square_applies_yates_correction_and_skips_low_counts(
    spark, observed, statistic, p_value
):
    pairs = [
        (str(a), str(b))
        for (a, b), count in np.ndenumerate(observed)
        for _ in range(count)
    ]
    left, right = zip(*pairs, ("only with a gap", None))
    result = chi_square_tests(
        make_dataframe(spark, x=left, y=right), ["x", "y"]
    ).first()
    assert result.tested == (statistic is not None)
    assert (result.statistic, result.p_value) == pytest.approx(
        (statistic, p_value), abs=1e-6
    )


@pytest.mark.parametrize("width", [3, 40])
def test_cleaner_matches_pandas_after_a_json_round_trip(spark, width):
    rng, num_rows = np.random.default_rng(3), 400
    values = [NAN, INF, *rng.normal(size=30)]
    numeric_cols = {f"n.{i}": rng.choice(values, num_rows) for i in range(width)}
    text = rng.choice(["Wed", "wed", "wed ", "", "missing", "`${x}'", None], num_rows)
    train_pdf = pd.DataFrame(
        {"sk_id": range(num_rows), **numeric_cols, "endless": INF, "text": text}
    )
    train_pdf = train_pdf.assign(
        twin=train_pdf["n.0"] * 2,
        flag=train_pdf["n.1"] > 0,
        mostly_empty=train_pdf.text.head(9),
    )
    test_pdf = train_pdf.head(50).assign(text="never seen", **{"n.1": NAN, "n.2": 1e9})

    fitted = Cleaner.fit(PackedTable.of(make_dataframe(spark, **train_pdf)))
    cleaner = Cleaner.from_dict(json.loads(json.dumps(fitted.to_dict())))
    reference = brute_force.ReferenceCleaner(train_pdf)
    assert cleaner == fitted
    for input_pdf, retained_pdf, is_training in (
        (train_pdf, reference.rows, True),
        (test_pdf, test_pdf, False),
    ):
        cleaned = cleaner.clean(
            PackedTable.of(make_dataframe(spark, **input_pdf)), is_training
        )
        pd.testing.assert_frame_equal(
            unpack_to_pandas(cleaned, "sk_id"), reference.apply(retained_pdf, "sk_id")
        )
    with pytest.raises(MissingInputError, match="n.1"):
        cleaner.clean(
            PackedTable.of(make_dataframe(spark, **test_pdf.drop(columns="n.1")))
        )


def test_cleaning_empty_table_produces_no_features_or_rows(spark):
    table = PackedTable.of(
        make_dataframe(spark, sk_id=[1], a=[1.0], b=[2.0], text=["x"]).limit(0)
    )
    assert Cleaner.fit(table).names == []
    assert clean_and_roll_up(table, "sk_id").long("sk_id").count() == 0
    assert list(map(tuple, compute_correlations(table).collect())) == [(0, 1, 0, None)]


def test_encoder_rejects_high_cardinality_column_instead_of_truncating(spark):
    notes_df = spark.range(MAX_CATEGORIES + 1).selectExpr("string(id) AS note")
    with pytest.raises(TooLargeError, match="note"):
        OneHotEncoder.fit(notes_df, ["note"])
