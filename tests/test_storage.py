"""Tests that table writes, overwrites and upserts are atomic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from riskframe.plans.features.storage import (
    overwrite_selected_features,
    store_training_tables,
)
from riskframe.plans.preparation.cleaning import drop_sparse_data
from riskframe.plans.sampling.splits import undersample_majority
from riskframe.plans.serving import records
from riskframe.session import CHECKPOINT_DIR_KEY, checkpoint, resolve_output_dir
from riskframe.sources import folders
from tests.support import assert_same_rows, make_dataframe, get_physical_plan


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_failed_write_keeps_previous_version_and_leaves_no_partial_files(
    spark, tmp_path
):
    folders.replace_table(spark.range(3), str(tmp_path))
    failing_df = spark.range(9, numPartitions=1).selectExpr(
        "IF(id < 5, id, raise_error('stop'))"
    )
    with pytest.raises(PySparkException):
        folders.replace_table(failing_df, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["000001"]
    assert folders.read_current_version(spark, str(tmp_path)).count() == 3


def test_training_tables_are_written_once_even_after_interrupted_run(
    spark, data_dir, tmp_path
):
    (tmp_path / "_draft-of-a-killed-run" / "whole").mkdir(parents=True)
    store_training_tables(spark, data_dir, str(tmp_path))
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        store_training_tables(spark, data_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_overwriting_selected_features_removes_previous_data(spark, tmp_path):
    df = make_dataframe(
        spark, sk_id_curr=[7, 5, 6], target=[1, 0, 0], a=[1, 2, 3], b=[4, 5, 6]
    )
    overwrite_selected_features(df, ["a"], str(tmp_path))
    stored = overwrite_selected_features(
        df.where("sk_id_curr > 5"), ["b"], str(tmp_path)
    )
    assert stored.whole().columns == ["row_index", "b", "sk_id_curr", "target"]
    assert dict(stored.features().collect()) == {0: 6, 1: 4}
    assert dict(stored.labels().collect()) == {0: 0, 1: 1}
    parquet_parts = [pq.read_table(file) for file in tmp_path.rglob("*.parquet")]
    assert sum(map(len, parquet_parts)) == 3 * 2
    assert not any("a" in part.column_names for part in parquet_parts)


def test_checkpoints_and_default_outputs_use_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert resolve_output_dir(spark, None).startswith(shared_dir)


def test_filtered_tables_preserve_source_values(spark, results, tables):
    applications = tables.arrow("application_train")
    dense = results(drop_sparse_data)
    sampled = results(undersample_majority).query("kept")
    for job, table_name, retained_rows, dropped_columns in (
        (drop_sparse_data, "dense_applications", dense, list(dense.dropped_columns[0])),
        (undersample_majority, "undersampled_applications", sampled, []),
    ):
        expected = applications.filter(
            np.isin(applications["sk_id_curr"], retained_rows.sk_id_curr)
        )
        stored_df = folders.read_current_version(
            spark, f"{results.output_dir(job)}/{table_name}"
        )
        assert_same_rows(stored_df.toArrow(), expected.drop_columns(dropped_columns))


def test_filtered_tables_are_written_to_default_output_dir(spark, data_dir):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    for job, prefix in (
        (drop_sparse_data, "dense"),
        (undersample_majority, "undersampled"),
    ):
        job(spark, data_dir)
        assert list(shared_dir.glob(f"output-*/{prefix}_applications/*/*.parquet"))


def test_lookup_returns_one_or_all_applicants(spark, data_dir, tables):
    applications = tables.application_train
    cohort = applications.query(
        "code_gender == 'F' and name_family_status == 'Married'"
    )
    applicant_id = int(cohort.sk_id_curr.iloc[0])
    applicant_df = records.lookup_applicants(spark, data_dir, applicant_id)
    assert [row.sk_id_curr for row in applicant_df.collect()] == [applicant_id]
    assert f"EqualTo(sk_id_curr,{applicant_id})" in get_physical_plan(applicant_df)
    assert records.lookup_applicants(spark, data_dir, -1).count() == len(applications)
    assert records.lookup_applicants(spark, data_dir, 0).count() == 0
    assert records.filter_cohort(spark, data_dir, applicant=applicant_id).count() == 1
    assert (
        records.filter_cohort(spark, data_dir, "M", applicant=applicant_id).count() == 0
    )


def test_named_table_lookup_returns_long_format(results, tables):
    requested_ids = set(tables.service_requests.sk_id_curr.dropna())
    expected = [
        (table_name, next(iter(row.values())), row["sk_id_curr"], column, position)
        + tuple(
            value if type(value) is value_type else None
            for value_type in (int, float, str)
        )
        for table_name in ("applicant_features", "previous_application", "bureau")
        for row in tables.arrow(table_name).to_pylist()
        if row["sk_id_curr"] in requested_ids
        for position, (column, value) in enumerate(row.items())
    ]
    actual = zip(*results.arrow(records.lookup_in_named_tables).to_pydict().values())
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
