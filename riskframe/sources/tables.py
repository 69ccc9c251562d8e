"""Read input tables by name.

``data_dir`` is a directory with one Parquet file or directory ``<name>.parquet`` per table, or
``catalog:<namespace>`` for a namespace in a Spark catalog, which can be a JDBC database.
"""

import hashlib
from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError, MissingTableError
from riskframe.session import run_concurrently

CATALOG_PREFIX = "catalog:"

_TABLE_NOT_FOUND_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


def require_columns(
    columns: Iterable[str], needed: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingInputError`` listing any required columns missing from the table."""
    available = {name.lower() for name in columns}
    missing = [name for name in needed if name.lower() not in available]
    if missing:
        raise MissingInputError(
            f"{table_name} lacks the column(s) {', '.join(missing)}"
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, needed: Iterable[str] = ()
) -> DataFrame:
    """Read a table by name, failing fast if the table or a required column is missing."""
    try:
        if data_dir.startswith(CATALOG_PREFIX):
            df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
        else:
            df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() in _TABLE_NOT_FOUND_ERRORS:
            raise MissingTableError(
                f"there is no table {name} in {data_dir}"
            ) from error
        raise
    require_columns(df.columns, needed, name)
    return df


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Hash the tables' location, schemas and file metadata without reading any rows."""
    tables = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
    metadata = [data_dir.rstrip("/"), *(table.schema.json() for table in tables)]
    if files := [file for table in tables for file in table.inputFiles()]:
        files_df = spark.read.format("binaryFile").load(
            [unquote(file) for file in files]
        )
        metadata += files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:24]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Read a Parquet table as a file stream that picks up newly added files."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
