"""Property-based tests for rank and histogram bin selection on small columns. Scans run in memory."""

from functools import partial, reduce
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators import histograms, partials
from riskframe.operators.clipping import (
    CLIP_FRACTION,
    compute_adaptive_bounds,
    adaptive_ranks,
)
from tests import brute_force
from tests.support import INF, NAN

values = st.sampled_from([NAN, INF, -0.0, 0.0, 1.0, 1 + 1e-15, 2.0]) | st.floats(
    -1e30, 1e30
)
value_runs = st.lists(
    st.tuples(values, st.sampled_from([1, 1, 1, 2, 5, 40, 300])), min_size=1
)
columns = value_runs.map(lambda pairs: np.repeat(*map(np.array, zip(*pairs))))
thorough_settings = settings(
    max_examples=1000, deadline=None, database=None, derandomize=True
)


def compute_column_stats(column, wanted):
    """Compute column statistics over three partitions, using few bins so most ranks need rescans."""

    def collect_in_memory(_df, _read, aggregation):
        parts = [dict(aggregation.measure([column[start::3]])) for start in range(3)]
        merged = {
            key: reduce(aggregation.merge, [part[key] for part in parts])
            for key in parts[0]
        }
        return [{key: aggregation.finish(key, state) for key, state in merged.items()}]

    with (
        mock.patch.multiple(histograms, _FIRST_CELLS=3, _MAX_PARTS=4),
        mock.patch.object(partials, "collect", collect_in_memory),
    ):
        return histograms.measure(mock.Mock(), 1, wanted)[0]


def filled(column):
    is_finite = np.isfinite(column)
    return (
        np.where(is_finite, column, np.median(column[is_finite]))
        if is_finite.any()
        else column[is_finite]
    )


@thorough_settings
@given(columns, st.booleans())
def test_adaptive_bounds_match_brute_force(column, impute):
    stats = compute_column_stats(
        column, partial(adaptive_ranks, share=CLIP_FRACTION, filled=impute)
    )
    bounds = compute_adaptive_bounds(stats.filled() if impute else stats, CLIP_FRACTION)
    expected = brute_force.clip_bounds(
        filled(column) if impute else column[np.isfinite(column)]
    )
    np.testing.assert_allclose(
        np.array(bounds[2:], float), np.array(expected, float), 0, 1e-300
    )


@thorough_settings
@given(columns, st.sampled_from([0.25, 0.5, 0.75]))
def test_quartiles_match_numpy_after_median_imputation(column, quantile):
    def get_required_ranks(stats):
        return stats.ranks_before_filling(
            histograms.quantile_ranks(stats.rows, quantile)
        )

    actual = (
        compute_column_stats(column, get_required_ranks).filled().quantile(quantile)
    )
    imputed = filled(column)
    if len(imputed):
        lower, upper = (
            np.quantile(imputed, quantile, method=method)
            for method in ("lower", "higher")
        )
        tolerance = 1e-12 * (upper - lower) + 1e-300
        assert actual == pytest.approx(
            np.quantile(imputed, quantile), rel=1e-15, abs=tolerance
        )
    else:
        assert actual is None
