"""Tests for dropping sparse rows from a synthetic wide table."""

import numpy as np
import pytest

from riskframe.operators.packed import PackedTable
from riskframe.operators.sparsity import SparsityFilter
from tests.support import INF, NAN, make_dataframe, get_physical_plan


@pytest.mark.parametrize(
    ("dense", "looped"),
    [([*range(3, 40), *range(60, 100)], False), (range(0, 100, 2), True)],
)
def test_missing_value_count_avoids_higher_order_function_for_few_column_ranges(
    spark, dense, looped
):
    values = np.random.default_rng(9).choice([NAN, INF, 0, 1], (200, 100))
    names = [f"x{i}" for i in range(100)]
    table = PackedTable(
        make_dataframe(spark, id=range(200), numbers=values.tolist()), names
    )
    filtered_df = (
        SparsityFilter([names[i] for i in dense], [])
        .dense_rows(table.checkpoint())
        .frame
    )
    expected_ids = np.flatnonzero(np.isnan(values[:, dense]).mean(axis=1) < 0.3)
    assert sorted(row.id for row in filtered_df.collect()) == expected_ids.tolist()
    assert ("lambdafunction" in get_physical_plan(filtered_df)) == looped
