"""Tests that splits and undersampling are exactly sized, unbiased and independent of partitioning."""

import math

import pytest

from riskframe.operators import sampling
from riskframe.plans.sampling import splits
from tests.support import make_dataframe


def test_holdout_is_unbiased_20_percent_sample(results, tables):
    split = results(splits.split_train_test).sort_values("sk_id_curr")
    row_count = len(tables.application_train)
    assert (len(split), split.held_out.sum()) == (row_count, math.ceil(row_count / 5))
    assert 0.15 < split.held_out.head(row_count // 2).mean() < 0.25


def test_undersampling_keeps_minority_and_samples_majority_uniformly(
    spark, data_dir, results, tables
):
    flagged = results(splits.undersample_majority).sort_values("sk_id_curr")
    minority = flagged[flagged.target == 1]
    majority = flagged[flagged.target == 0]
    assert minority.kept.all()
    assert majority.kept.sum() == len(minority) * 100 // 66
    assert (
        0.35 < majority.kept.head(len(majority) // 2).sum() / majority.kept.sum() < 0.65
    )

    undersampled_df = splits.undersampled_applications(spark, data_dir)
    assert undersampled_df.columns == list(tables.application_train)
    assert {row.sk_id_curr for row in undersampled_df.collect()} == set(
        flagged.sk_id_curr[flagged.kept]
    )


def test_holdout_depends_on_seed_but_not_on_partitioning(spark):
    def get_holdout_keys(num_partitions, seed):
        df = make_dataframe(spark, num_partitions, key=range(-50, 51))
        return {
            row.key
            for row in df.where(
                sampling.holdout_condition(df, "key", seed=seed)
            ).collect()
        }

    baseline_keys = get_holdout_keys(1, seed=1)
    assert len(baseline_keys) == 21
    assert baseline_keys == get_holdout_keys(7, seed=1) != get_holdout_keys(7, seed=2)


@pytest.mark.parametrize(
    "zeros, ones, kept",
    [(900, 100, (151, 100)), (33, 500, (33, 50)), (11, 10, (11, 10)), (5, 0, (0, 0))],
)
def test_undersampled_class_sizes(spark, zeros, ones, kept):
    df = make_dataframe(spark, key=range(zeros + ones), y=[0] * zeros + [1] * ones)
    assert (
        sampling.ClassSizes.of(df.where(sampling.undersample(df, "key", "y")), "y")
        == kept
    )


def test_stratified_folds_handle_small_classes_and_large_keys(spark):
    df = make_dataframe(spark, key=range(2**62, 2**62 + 8), y=[0, 0, 1, 0, 0, 1, 0, 0])
    folds = df.selectExpr("key", sampling.stratified_folds(df, "key", "y")).collect()
    assert [fold for _, fold in sorted(folds)] == [0, 0, 0, 1, 1, 1, 2, 3]
