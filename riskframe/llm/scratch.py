"""Store intermediate tables in the cluster's shared directory, so they survive executor loss."""

import gc
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import get_shared_dir
from riskframe.sources.folders import resolve_hadoop_path

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    scratch_dir = (
        f"{_workspace.get() or get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize to Parquet. Unlike a checkpoint, it is compressed and allows column pruning."""
    return write_and_reload(df, f"{create_scratch_dir(df.sparkSession)}/rows")


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it created."""
    result_dir = create_scratch_dir(spark)
    workspace_dir = create_scratch_dir(spark)
    token = _workspace.set(workspace_dir)
    try:
        return write_and_reload(build_fn(), f"{result_dir}/rows")
    finally:
        _workspace.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, workspace_dir)
        fs.delete(hadoop_path, True)
        release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can free old shuffle files before the next large step.

    Spark frees them only after their plans are collected, and its periodic GC runs every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
