"""DuckDB SQL for the streaming jobs' final results, over views named after the input tables."""

from riskframe.plans.preparation.duckdb_sql import above
from riskframe.plans.serving.duckdb_sql import READ_RECORD_BATCHES, SCORE_REQUESTS

SCORE_REQUEST_STREAM = f"""
    SELECT request_id, status, prediction
    FROM service_requests JOIN ({SCORE_REQUESTS}) USING (request_id)"""

STREAM_DECISION_COUNTS = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS request_count,
           count(*) FILTER (status != 'scored') AS rejected_count,
           count(*) FILTER (prediction > 0.35) AS risky_count, avg(prediction) AS mean_prediction
    FROM (SELECT DISTINCT request_id, sent_at FROM service_requests WHERE sent_at IS NOT NULL)
    JOIN ({SCORE_REQUESTS}) USING (request_id) GROUP BY ALL"""

STREAM_PAYMENT_ROLLUP = f"""
    SELECT sk_id_prev, count(*) AS payment_rows,
           count(*) FILTER ({above("days_entry_payment", "days_instalment")}) AS late_rows,
           count(*) FILTER ({above("amt_instalment", "amt_payment")}) AS low_rows,
           min(paid) AS amt_payment_min, max(paid) AS amt_payment_max,
           avg(paid) AS amt_payment_mean, coalesce(sum(paid), 0) AS amt_payment_sum
    FROM (SELECT *, if(isfinite(amt_payment), amt_payment, NULL) AS paid FROM installments_payments)
    WHERE sk_id_prev IS NOT NULL GROUP BY ALL"""

UPSERT_FETCHED_RECORDS = f"""
    SELECT sk_id_curr, batch_id, fetched_at, code_gender, name_family_status,
           amt_income_total, amt_credit, amt_annuity
    FROM ({READ_RECORD_BATCHES}) JOIN record_batches USING (batch_id)
    WHERE sk_id_curr IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sk_id_curr
        ORDER BY fetched_at DESC NULLS LAST, batch_id DESC, record_no DESC)"""
