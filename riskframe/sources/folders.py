"""Atomic directory writes on any file system that Spark can write to.

Output is staged next to its destination and renamed on success, so an interrupted run never
exposes a partially written table. Replaceable output is stored as numbered versions, with the
highest being current, so in-progress reads of an earlier version are unaffected.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError
from riskframe.functions.sql import create_literal_df
from riskframe.session import run_concurrently


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fail_if_output_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if output already exists at ``path``."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already holds finished output")


def list_numbered_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that start with a digit."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name[0].isdigit())


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder`` on success and deleted on failure."""
    fail_if_output_exists(spark, folder)
    fs, destination = resolve_hadoop_path(spark, folder)
    staging_dir = (
        f"{destination.getParent().toString() or '.'}/_draft-{uuid.uuid4().hex}"
    )
    _, staging_path = resolve_hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
        fail_if_output_exists(spark, folder)
        if not fs.rename(staging_path, destination):
            raise OSError(f"could not move {staging_dir} to {folder}")
    except BaseException:
        fs.delete(staging_path, True)
        raise


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is committed as the next version of ``folder`` on success."""
    versions = list_numbered_entries(spark, folder)
    next_version = int(versions[-1]) + 1 if versions else 1
    with publishing(spark, f"{folder}/{next_version:06d}") as staging_dir:
        yield staging_dir


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version committed to ``folder`` by :func:`replacing`."""
    versions = list_numbered_entries(spark, folder)
    if not versions:
        raise MissingInputError(f"nothing has been stored in {folder}")
    return f"{folder}/{versions[-1]}"


def read_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table version written to ``folder`` by :func:`replace_table`."""
    return spark.read.parquet(get_current_version_path(spark, folder))


def replace_table(
    table: DataFrame,
    folder: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``table`` as the new current version of ``folder`` and read it back."""
    spark = table.sparkSession
    with replacing(spark, folder) as staging_dir:
        table.write.save(staging_dir, format=file_format, partitionBy=partition_by)
    return spark.read.load(
        get_current_version_path(spark, folder), file_format, table.schema
    )


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Replace several tables concurrently, each in a subdirectory named after the table."""
    writes = (
        partial(replace_table, table, f"{folder}/{name}")
        for name, table in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if its id already exists (e.g. after a restart)."""
    destination = f"{folder}/{batch_id:012d}"
    if not exists(df.sparkSession, destination):
        with publishing(df.sparkSession, destination) as staging_dir:
            df.write.parquet(staging_dir)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows written to ``folder`` by :func:`append_batch`."""
    if not exists(spark, folder):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as fitted statistics, to a new file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
