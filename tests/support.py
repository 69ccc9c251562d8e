"""Helpers for building small inputs and comparing results."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf


class SampleTables:
    """Load sample tables as pandas DataFrames through attribute access."""

    def __init__(self, data_dir):
        self.folder = Path(data_dir)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return self.arrow(name).to_pandas()

    def arrow(self, name):
        return pq.read_table(self.folder / f"{name}.parquet")

    @property
    def features(self):
        return self.model_features.sort_values("feature_order").feature.tolist()

    def link_into(self, target_dir, *names):
        for name in names:
            (target_dir / f"{name}.parquet").symlink_to(self.folder / f"{name}.parquet")


class JobResults(ThreadPoolExecutor):
    """Run each job once on the sample tables. Jobs submitted together run concurrently."""

    def __init__(self, spark, data_dir, output_root):
        super().__init__(max_workers=4)
        self._spark = spark
        self._data_dir = data_dir
        self._outputs = output_root
        self._runs = {}

    def output_dir(self, job):
        return str(self._outputs / job.__name__)

    def start(self, *jobs):
        for job in jobs:
            if job not in self._runs:
                self._runs[job] = self.submit(self._run, job)

    def arrow(self, job):
        self.start(job)
        return self._runs[job].result()[0]

    def plan(self, job):
        self.start(job)
        return self._runs[job].result()[1]

    def __call__(self, job):
        return self.arrow(job).to_pandas()

    def _run(self, job):
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        options = {"output_dir": self.output_dir(job)} if accepts_output_dir else {}
        result_df = job(self._spark, self._data_dir, **options)
        return result_df.toArrow(), get_physical_plan(result_df)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_dataframe(spark, partitions=3, **columns):
    """Create a DataFrame from lists or arrays, keeping None and NaN distinct."""
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def add_parquet_file(base_dir, name, table):
    """Write a new Parquet part file to a table's directory."""
    table_dir = Path(base_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def unpack_to_pandas(table, key):
    """Convert a packed table to a pandas DataFrame with one column per feature, sorted by key."""
    pdf = table.frame.toArrow().to_pandas().sort_values(key)
    return pd.DataFrame(list(pdf.numbers), index=pdf[key], columns=table.names)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [f.type.id for f in actual.schema] == [f.type.id for f in expected.schema]
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(map(_close, left, right)), f"{left} != {right}"


def assert_long_equals_wide(long_pdf, key, wide_pdf):
    """Assert that (key, feature, value) rows match the non-null cells of a wide table indexed by key."""
    expected = (
        wide_pdf.rename_axis(key).reset_index().melt(key, var_name="feature").dropna()
    )
    actual, expected = (
        pdf[[key, "feature", "value"]].sort_values([key, "feature"], ignore_index=True)
        for pdf in (long_pdf, expected)
    )
    assert set(actual.feature) == set(expected.feature)
    assert actual[key].tolist() == expected[key].tolist()
    assert actual.feature.tolist() == expected.feature.tolist()
    assert (
        (actual.value - expected.value).abs() <= 1e-9 * (1 + expected.value.abs())
    ).all()


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f.name, "ascending")
        for f in fields_floats_last
        if not pa.types.is_list(f.type)
    ]
    return zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
