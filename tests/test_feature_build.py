"""Tests comparing each level of the feature build with a pandas reference implementation."""

import re

import numpy as np
import pandas as pd
import pytest
from riskframe.plans.preparation import cleaning
from riskframe.sources.folders import read_current_version
from tests.brute_force import ReferenceCleaner


def test_encoded_features_are_named_in_order(results, tables):
    names_pdf = results(cleaning.name_encoded_features).sort_values("feature_no")
    raw_pdf = tables.application_train.drop(columns=["sk_id_curr", "target"])
    categorical_pdf = raw_pdf.select_dtypes(object).fillna("missing")
    expected = [
        (column, value, f"{column}_{value}", f"x{idx}_{value}")
        for idx, column in enumerate(categorical_pdf)
        for value in sorted(set(categorical_pdf[column]))
    ]
    expected += [
        (column, None, column, column)
        for column in raw_pdf
        if column not in categorical_pdf
    ]
    assert names_pdf.feature_no.tolist() == list(range(len(expected)))
    for row, (column, value, *raw_names) in zip(names_pdf.itertuples(), expected):
        assert (row.source_column, row.category) == (column, value)
        sanitized_names = [
            re.sub(r"\W", "", name, flags=re.ASCII) for name in raw_names
        ]
        assert [row.plain_name, row.positional_name] == sanitized_names
        has_collision = (
            names_pdf.plain_name.str.lower() == row.plain_name.lower()
        ).sum() > 1
        assert row.stored_name.startswith(row.plain_name)
        assert has_collision or row.stored_name == row.plain_name
    assert names_pdf.stored_name.str.lower().is_unique
