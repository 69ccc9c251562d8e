"""Tests for parsing malformed JSON requests and record batches. All payloads are synthetic."""

import pyarrow as pa
from riskframe.plans.serving.records import read_record_batches
from riskframe.sources.json_records import (
    RecordField,
    explode_records,
    unreadable_batches,
)
from riskframe.streaming.fetched import upsert_fetched_records
from tests.support import add_parquet_file, make_dataframe

VALID_BODIES = {
    '{"age": 31.5, "it\'s.odd": -2}': [31.5, -2.0],
    ' {\n"it\'s.odd" : "1e2", "age":"-3"}\t': [-3.0, 100.0],
    "{}": [40.0, 7.0],
    '{"age": null, "AGE": 1, "more": {"age": "x"}, "more": []}': [40.0, 7.0],
}
INVALID_VALUES = [
    "true",
    '""',
    '"n/a"',
    '"12,5"',
    '"5 "',
    '"5\\n"',
    '"5d"',
    '"NaN"',
    "[1]",
    '{"v": 1}',
]
INVALID_VALUES += ["1e400", '"1e400"']
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "42",
    "[{}]",
    '{"age": 1',
    '{"age": 1,}',
    '{"age": 1} and more',
    '{"age": 1}]',
    '{"age": 1},{"age": 2}',
    '{"age": 1}],"seal":1}',
    "{'age': 1}",
    '{"age": NaN}',
]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        '[{"n": 9007199254740993, "v": 2, "t": " é\\n"}, {"n": "1", "v": "2", "t": 3, "x": 0},'
        ' {"n": 1.5, "v": 1e-3, "T": "a"}, 7, null, "{\\"n\\": 1}", [{"n": 1}]]',
        "[]",
        '[{"n": 1}',
        '[{"n": 1}] trailing',
        '{"n": 1}',
        "<html>",
        None,
    ]
    batches_df = make_dataframe(spark, no=range(len(payloads)), payload=payloads)
    fields = [
        RecordField(*field)
        for field in zip("NVT", ("bigint", "double", "string"), "nvt")
    ]
    assert sorted(
        map(tuple, explode_records(batches_df, "payload", fields).collect())
    ) == [
        (0, 0, 9007199254740993, 2.0, " é\n"),
        (0, 1, None, None, None),
        (0, 2, None, 0.001, None),
        *((0, position, None, None, None) for position in range(3, 7)),
    ]
    assert {row.no for row in unreadable_batches(batches_df, "payload").collect()} == {
        2,
        3,
        4,
        5,
        6,
    }


def test_duplicate_json_key_drops_no_records_in_default_session(
    spark, tables, tmp_path
):
    batch = {
        "batch_id": 1,
        "payload": '[{"sk_id_curr":1,"x":1,"x":2},{"sk_id_curr":2}]',
    }
    schema = tables.arrow("record_batches").schema
    add_parquet_file(tmp_path, "record_batches", pa.Table.from_pylist([batch], schema))
    for job in (read_record_batches, upsert_fetched_records):
        rows = job(spark.newSession(), str(tmp_path)).collect()
        assert sorted(row.sk_id_curr for row in rows) == [1, 2]
