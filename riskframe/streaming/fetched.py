"""Maintain a local table of the latest record per applicant from remote data service responses."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aggregate
from riskframe.plans.loans import APPLICANT_KEY
from riskframe.plans.serving.records import RECORD_BATCHES, RECORD_FIELDS
from riskframe.session import resolve_output_dir
from riskframe.sources.folders import append_batch
from riskframe.sources.json_records import (
    explode_records,
    parse_payloads,
    unreadable_batches,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import stream_table
from riskframe.streaming.running import run_stream, repartition_stream

BATCH_SCHEMA = "batch_id bigint, fetched_at timestamp_ntz, payload string"

# Column order matters: the columns right after the key determine recency. NULL sorts first.
_STORED_SCHEMA = (
    "sk_id_curr bigint, fetched_at timestamp_ntz, batch_id bigint, record_no int, "
    "code_gender string, name_family_status string, "
    "amt_income_total double, amt_credit double, amt_annuity double"
)
_RECENCY_COLUMNS = ("fetched_at", "batch_id", "record_no")


def fetched_records_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of fetched records, which resolves to the latest record per applicant."""
    path = f"{output_dir}/fetched_records"
    return KeyedTable(
        spark, path, APPLICANT_KEY, _STORED_SCHEMA, precedence=_RECENCY_COLUMNS
    )


def upsert_fetched_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert the latest fetched record for each applicant and quarantine malformed payloads.

    Records are ordered by fetch time, so a late batch never overwrites a newer record. Writing
    a batch does not read the table unless a new snapshot is due.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = fetched_records_table(spark, output_root)
    columns = table.read().columns

    def upsert_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df = parse_payloads(repartition_stream(batch_df), "payload").persist()
        records_df = explode_records(batch_df, "payload", RECORD_FIELDS).select(
            *columns
        )
        try:
            malformed_df = unreadable_batches(batch_df, "payload")
            append_batch(malformed_df, f"{output_root}/unreadable_payloads", epoch_id)
            table.upsert(
                _get_latest_records(records_df).where(f"{APPLICANT_KEY} IS NOT NULL"),
                epoch_id,
            )
        finally:
            batch_df.unpersist()

    stream_df = stream_table(spark, data_dir, RECORD_BATCHES, BATCH_SCHEMA)
    run_stream(stream_df.writeStream.foreachBatch(upsert_batch), table.folder, follow)
    leading_cols = (APPLICANT_KEY, "batch_id", "fetched_at")
    return table.read().selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)}, record_no)"
    )


def _get_latest_records(records_df: DataFrame) -> DataFrame:
    struct_df = records_df.selectExpr(APPLICANT_KEY, "struct(*) AS record")
    return aggregate(struct_df, [APPLICANT_KEY], "max(record) AS record").select(
        "record.*"
    )
