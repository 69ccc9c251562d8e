"""Tests for exact order statistics and the clipping, scaling and row indexing built on them."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import histograms, partials
from riskframe.operators.clipping import (
    ClipBounds,
    fit_adaptive_bounds,
    fit_fixed_bounds,
)
from riskframe.operators.histograms import measure, quantile_ranks
from riskframe.operators.imputing import impute
from riskframe.operators.packed import PackedTable
from riskframe.operators.ranking import add_row_index, add_running_totals
from riskframe.operators.scaling import RobustScaler
from tests import brute_force
from tests.support import INF, NAN, make_dataframe, unpack_to_pandas

ROWS = 6000


@pytest.fixture(scope="module")
def awkward():
    """Return columns with distributions that fixed-width binning cannot handle."""
    rng = np.random.default_rng(0)
    normal = rng.normal(size=ROWS)
    return pd.DataFrame(
        {
            "narrow": 1.7e9 + normal * 1e-3,
            "vast": np.sign(normal) * 10.0 ** rng.uniform(-300, 300, ROWS),
            "dominant": np.where(rng.random(ROWS) < 0.995, 0.0, normal),
            "gappy": np.where(
                rng.random(ROWS) < 0.45, rng.choice([NAN, INF], ROWS), normal
            ),
            "three": rng.choice([-0.0, 0.0, 1.0, 1.0 + 1e-12], ROWS),
            "four": rng.choice([1.0, 1.0 + 1e-12, 1.0 + 2e-12, 1.0 + 3e-12], ROWS),
        }
    )


@pytest.fixture(params=["usual", "tight"])
def cell_limits(request, monkeypatch):
    """Lower the limits in "tight" mode so small inputs trigger a large table's scans and merge stages."""
    if request.param == "tight":
        monkeypatch.setattr(histograms, "_FIRST_CELLS", 8)
        monkeypatch.setattr(histograms, "_MAX_PARTS", 32)
        monkeypatch.setattr(partials, "MAX_COLLECTED_BYTES", 0)


def test_quantiles_are_exact(spark, awkward, cell_limits):
    quantiles = (0, 0.01, 0.25, 0.5, 0.9, 1)
    table = PackedTable.of(make_dataframe(spark, **awkward))
    column_stats = measure(
        table.frame, table.width, lambda stats: quantile_ranks(stats.size, *quantiles)
    )
    for name, stats in zip(table.names, column_stats):
        finite = awkward[name][np.isfinite(awkward[name])]
        assert (stats.rows, stats.size) == (ROWS, len(finite))
        assert stats.missing == awkward[name].isna().sum()
        np.testing.assert_allclose(
            list(map(stats.quantile, quantiles)), finite.quantile(quantiles), 1e-9
        )


def test_dense_bins_are_split_until_rank_is_resolved(spark):
    df = spark.range(400_000).selectExpr(
        f"array(IF(id < 399999, {2**62} + id, -5)) AS numbers"
    )
    (stats,) = measure(df, 1, lambda _: [1, 123_457])
    assert (stats.value_at(1), stats.value_at(123_457)) == (-5, 2**62 + 123_455)
    assert len(stats.counts) < 70_000


def test_adaptive_bounds_match_brute_force(spark, awkward, cell_limits):
    for name, bounds in fit_adaptive_bounds(
        PackedTable.of(make_dataframe(spark, **awkward))
    ).items():
        expected = brute_force.clip_bounds(awkward[name][np.isfinite(awkward[name])])
        assert (bounds.lower_bound, bounds.upper_bound) == expected


def test_clip_fraction_is_halved_only_to_preserve_distinct_values(spark):
    mostly_zeros = [0.0] * 196 + [-2.0, -1.0, 1.0, 2.0]
    table = PackedTable.of(
        make_dataframe(spark, rare=mostly_zeros, even=range(1, 201), blank=[NAN] * 200)
    )
    assert fit_adaptive_bounds(table) == {
        "rare": ClipBounds(200, 1, -1, 1),
        "even": ClipBounds(200, 0, 3, 198),
        "blank": ClipBounds(0),
    }
    assert fit_fixed_bounds(table)["rare"] == ClipBounds(200, 0, 0, 0)


def test_scaling_with_imputation_matches_brute_force(spark, awkward, cell_limits):
    pdf = awkward.drop(columns="vast").assign(sk_id_curr=range(ROWS))
    table = PackedTable.of(make_dataframe(spark, **pdf))
    scaled = unpack_to_pandas(RobustScaler.fit(table).apply(table), "sk_id_curr")
    np.testing.assert_allclose(
        scaled, brute_force.scaled_points(pdf, table.names), atol=1e-3
    )


def test_scaling_preserves_rare_flags_and_missing_values(spark):
    columns = {
        "sk_id": range(10),
        "v": range(10),
        "flag": [0] * 9 + [1],
        "blank": [INF] * 10,
    }
    table = PackedTable.of(make_dataframe(spark, **columns))
    scaled = unpack_to_pandas(
        RobustScaler.fit(table, fill_gaps=False).apply(table), "sk_id"
    )
    assert scaled.v.tolist() == [(v - 4.5) / 4.5 for v in range(10)]
    assert scaled.flag.tolist() == columns["flag"]
    assert scaled.blank.isna().all()


def test_impute_uses_interpolated_median_and_skips_id_columns(spark):
    df = make_dataframe(
        spark,
        sk_id=[1, 2, 3, 4, 5, None],
        v=[1.0, 2.0, 3.0, 4.0, INF, None],
        blank=[NAN] * 6,
        text=["a", "", "b", "c", "d", None],
    )
    imputed = {row.sk_id: tuple(row)[1:] for row in impute(df).collect()}
    assert (imputed[2], imputed[5]) == ((2.0, None, ""), (2.5, None, "d"))
    assert imputed[None] == (2.5, None, "missing")


def test_row_index_orders_keys_beyond_double_precision(spark):
    keys = [*range(-50, 50), *range(2**60, 2**60 + 400)]
    indexed_df = add_row_index(make_dataframe(spark, key=keys[::-1]), "key", "no")
    assert sorted(map(tuple, indexed_df.collect())) == list(enumerate(keys))
    assert add_row_index(indexed_df.drop("no").limit(0), "key", "no").count() == 0


def test_running_totals_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id > 2990 THEN id ELSE 1 END AS g",
        "sin(id) AS v",
        "id % 7 AS n",
    )
    expected_df = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY g ORDER BY v) - n",
        "sum(n) OVER (PARTITION BY g)",
    )
    assert set(add_running_totals(df, ["g"], "v", ["n"]).collect()) == set(
        expected_df.collect()
    )
