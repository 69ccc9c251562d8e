"""Shared pytest fixtures."""

import os
from pathlib import Path

import duckdb
import pytest

from riskframe.session import build_session
from tests.support import JobResults, SampleTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(data_dir):
    return SampleTables(data_dir)


@pytest.fixture(scope="session")
def results(spark, data_dir, tmp_path_factory):
    with JobResults(spark, data_dir, tmp_path_factory.mktemp("outputs")) as job_results:
        yield job_results


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        yield connection
