"""Tests that a stream restarted after a crash produces the same result as an uninterrupted run."""

import datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from riskframe.session import run_concurrently
from riskframe.sources.folders import read_batches
from riskframe.streaming import fetched, payments, requests
from tests.support import add_parquet_file, assert_same_rows

STREAM_SOURCE_TABLES = {
    requests.score_request_stream: "service_requests",
    requests.explain_request_stream: "service_requests",
    requests.stream_decision_counts: "service_requests",
    payments.stream_payment_rollup: "installments_payments",
    fetched.upsert_fetched_records: "record_batches",
}
STATIC_TABLES = ("application_train", "model_features", "model_trees")


@pytest.fixture(scope="module")
def resumed(spark, tables, results, tmp_path_factory):
    """Return each stream's result and output directory after a crash, with half the rows arriving late."""
    results.start(*STREAM_SOURCE_TABLES)

    def run_with_restart(job, base_dir):
        input_dir = base_dir / "in"
        output_dir = base_dir / "out"
        source = tables.arrow(STREAM_SOURCE_TABLES[job])
        first_batch_mask = np.random.default_rng(8).random(len(source)) < 0.5
        add_parquet_file(
            input_dir, STREAM_SOURCE_TABLES[job], source.filter(first_batch_mask)
        )
        tables.link_into(input_dir, *STATIC_TABLES)
        job(spark, str(input_dir), str(output_dir))
        # Simulate a crash after the batch is written but before it is committed to the checkpoint.
        for commit_file in output_dir.glob("*_progress/commits/*"):
            commit_file.unlink()
        add_parquet_file(
            input_dir, STREAM_SOURCE_TABLES[job], source.filter(~first_batch_mask)
        )
        return job(spark, str(input_dir), str(output_dir)).toArrow(), output_dir

    tasks = [
        partial(run_with_restart, job, tmp_path_factory.mktemp("stream"))
        for job in STREAM_SOURCE_TABLES
    ]
    return dict(zip(STREAM_SOURCE_TABLES, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES, ids=lambda job: job.__name__)
def test_restart_does_not_lose_or_duplicate_rows(job, resumed, results):
    assert_same_rows(resumed[job][0], results.arrow(job))


def test_malformed_payloads_are_quarantined_once_per_delivery(spark, resumed, duck):
    quarantine_dir = f"{resumed[fetched.upsert_fetched_records][1]}/unreadable_payloads"
    quarantined_df = read_batches(spark, quarantine_dir, fetched.BATCH_SCHEMA).select(
        "batch_id"
    )
    expected_sql = """SELECT batch_id FROM record_batches
                  WHERE json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'ARRAY'"""
    assert_same_rows(quarantined_df.toArrow(), duck.sql(expected_sql).to_arrow_table())


@pytest.mark.parametrize("max_delay", [None, "30 days"])
def test_hourly_windows_ignore_session_time_zone(spark, tables, tmp_path, max_delay):
    # This local time does not exist in New York because of the daylight saving transition.
    dst_gap_time = datetime.datetime(2025, 3, 9, 2, 30)
    row = {"request_id": 1, "route": "predict", "sent_at": dst_gap_time, "body": "{}"}
    request_log = pa.Table.from_pylist(
        [row, row], tables.arrow("service_requests").schema
    )
    add_parquet_file(tmp_path, "service_requests", request_log)
    tables.link_into(tmp_path, *STATIC_TABLES)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    (window,) = requests.stream_decision_counts(
        session, str(tmp_path), max_delay=max_delay
    ).collect()
    assert (window.hour_start, window.request_count) == (
        dst_gap_time.replace(minute=0),
        1,
    )
