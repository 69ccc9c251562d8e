"""Streaming jobs that score, explain and count service requests."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aggregate, literal
from riskframe.plans.loans import APPLICANT_KEY
from riskframe.plans.serving.service import (
    RANKED_REASONS,
    REQUEST_LOG_TABLE,
    Service,
    reason_names_sql,
)
from riskframe.session import resolve_output_dir
from riskframe.sources.folders import append_batch, read_batches
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import stream_table
from riskframe.streaming.running import upsert_stream, run_stream, repartition_stream

REQUEST_SCHEMA = "request_id bigint, route string, sent_at timestamp_ntz, sk_id_curr bigint, body string"
_REASONS_SCHEMA = (
    "request_id bigint, sk_id_curr bigint, found boolean, "
    "reasons array<string>, reason_values array<double>"
)
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, request_count bigint, rejected_count bigint, "
    "risky_count bigint, mean_prediction double"
)


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score incoming requests. The stream is stateless, so redelivered requests are scored again.

    Output is partitioned by status, which separates rejected requests with their body and reason.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/streamed_scores"
    requests_df = repartition_stream(
        _read_request_stream(spark, data_dir, "predict").select("request_id", "body")
    )
    responses_df = Service.load(spark, data_dir, model_dir).predict(requests_df)
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    run_stream(writer, path, follow)
    output_df = spark.read.schema(responses_df.schema).parquet(path)
    return output_df.select("request_id", "status", "prediction")


def explain_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Compute the applicant's ranked risk reasons for each incoming explanation request."""
    path = f"{resolve_output_dir(spark, output_dir)}/streamed_reasons"
    service = Service.load(spark, data_dir, model_dir)

    def explain_batch(batch_df: DataFrame, epoch_id: int) -> None:
        ranked_df = service.explain(batch_df).selectExpr(
            "*", f"{RANKED_REASONS} AS ranked"
        )
        responses_df = ranked_df.selectExpr(
            "request_id",
            APPLICANT_KEY,
            "ranked IS NOT NULL AS found",
            f"{reason_names_sql(service.scorer.features, 'ranked')} AS reasons",
            "ranked.contribution AS reason_values",
        )
        append_batch(responses_df, path, epoch_id)

    stream_df = _read_request_stream(spark, data_dir, "explain").select(
        "request_id", APPLICANT_KEY
    )
    run_stream(stream_df.writeStream.foreachBatch(explain_batch), path, follow)
    return read_batches(spark, path, _REASONS_SCHEMA)


def stream_decision_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of total, rejected and high-risk scoring requests.

    Requests are deduplicated and counted by event-time hour however late they arrive, so every id
    stays in the state store. ``max_delay``, such as '30 days', sets a watermark that lets Spark
    evict older ids and drop late data.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/hourly_decisions"
    table = KeyedTable(spark, path, "hour_start", _HOURLY_SCHEMA)
    service = Service.load(spark, data_dir, model_dir)
    # Convert in both directions via hours since the epoch to avoid time zone shifts.
    epoch_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    hours_sql = f"datediff(sent_at, {epoch_sql}) * 24L + hour(sent_at)"
    requests_df = repartition_stream(
        _read_request_stream(spark, data_dir, "predict").where("sent_at IS NOT NULL")
    )
    responses_df = service.predict(
        requests_df.selectExpr(
            "request_id", f"timestamp_seconds(({hours_sql}) * 3600) AS hour", "body"
        )
    ).select("request_id", "hour", "status", "prediction")
    if max_delay:
        responses_df = responses_df.withWatermark("hour", max_delay)
    counts_df = aggregate(
        responses_df.dropDuplicates(["request_id", "hour"]),
        ["hour"],
        "count(*) AS request_count",
        "count_if(status != 'scored') AS rejected_count",
        f"count_if(prediction > {literal(service.scorer.threshold)}) AS risky_count",
        "avg(prediction) AS mean_prediction",
    ).selectExpr(
        f"{epoch_sql} + make_dt_interval(0, int(unix_seconds(hour) div 3600)) AS hour_start",
        "* EXCEPT (hour)",
    )
    return upsert_stream(table, counts_df, follow)


def _read_request_stream(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    return stream_table(spark, data_dir, REQUEST_LOG_TABLE, REQUEST_SCHEMA).where(
        f"route = '{route}'"
    )
