"""Tests for correlations between synthetic columns that share missing-value patterns."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import correlation
from riskframe.operators.packed import PackedTable
from tests.support import NAN, make_dataframe


def test_correlation_deduplicates_missing_value_masks(spark):
    rng = np.random.default_rng(10)
    missing_mask = (rng.random((300, 3)) < 0.3)[:, [2, 0, 0, 1, 2, 1, 0]]
    values = np.where(missing_mask, NAN, rng.normal(size=missing_mask.shape))
    assert len(correlation._distinct_masks(~missing_mask.T)[0]) == 3

    table = PackedTable(make_dataframe(spark, numbers=values.tolist()), list("abcdefg"))
    pairs = correlation.compute_correlations(table).collect()
    expected = pd.DataFrame(values).corr()
    assert len(pairs) == 21
    for i, j, row_count, corr in pairs:
        assert row_count == (~missing_mask[:, i] & ~missing_mask[:, j]).sum()
        assert corr == pytest.approx(expected[i][j], abs=1e-12)
