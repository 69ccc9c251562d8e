"""Tests for the limit on concurrent MLlib fits, using synthetic data."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression

from riskframe.learning import mllib
from riskframe.plans.training.supplied import evaluate_supplied_classifiers
from tests.support import add_parquet_file


def test_fits_exceeding_cache_budget_run_serially_across_classifiers(
    spark, tmp_path, monkeypatch
):
    data = {"sk_id_curr": range(60), "target": [0, 1] * 30, "a": [0.0, 1.0, 2.0] * 20}
    add_parquet_file(tmp_path, "applicant_features", pa.table(data))
    active_fits = []
    concurrent_counts = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        active_fits.append(estimator)
        concurrent_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(mllib, "CACHED_BYTES_PER_CORE", 1e-3)
    classifiers = dict.fromkeys(["first", "second"], LogisticRegression(maxIter=1))
    scored_df = evaluate_supplied_classifiers(
        spark, str(tmp_path), classifiers=classifiers
    )
    assert concurrent_counts == [1] * 10
    assert scored_df.count() == 120
