"""DuckDB SQL equivalents of the history jobs, run against views named after the input tables."""

from riskframe.plans.inspection.duckdb_sql import unpivot_numeric_sql, unpivot_text_sql
from riskframe.plans.preparation.duckdb_sql import (
    DERIVE_BUREAU_FLAGS,
    DERIVE_CARD_FLAGS,
    DERIVE_INSTALLMENT_FLAGS,
)

ROLLUP_NUMERIC = f"""
    SELECT key AS sk_id_prev, column_name, min(v) AS min_value, max(v) AS max_value,
           median(v) AS median_value, avg(v) AS mean_value, coalesce(sum(v), 0) AS sum_value
    FROM (SELECT *, if(isfinite(value), value, NULL) AS v
          FROM ({unpivot_numeric_sql("installments_payments", "sk_id_prev")}))
    WHERE key IS NOT NULL GROUP BY ALL"""

ROLLUP_CATEGORICAL = f"""
    WITH cells AS (
        SELECT key, column_name, coalesce(value, 'missing') AS own
        FROM ({unpivot_text_sql("previous_application", "sk_id_curr")})
        QUALIFY avg((value IS NULL)::INT) OVER (PARTITION BY column_name) < 0.5)
    SELECT key AS sk_id_curr, column_name, category, count(*) AS row_count,
           count(*) FILTER (own = category) AS occurrences, occurrences / row_count AS share
    FROM cells JOIN (SELECT DISTINCT column_name, own AS category FROM cells) USING (column_name)
    WHERE key IS NOT NULL GROUP BY key, column_name, category"""


def _max_per_loan_sql(table: str, column: str) -> str:
    return f"""(SELECT max({column}) FROM {table} h
                WHERE h.sk_id_prev = loan.sk_id_prev AND isfinite({column}))"""


JOIN_LOAN_ROLLUPS = f"""
    SELECT sk_id_prev, sk_id_curr, {_max_per_loan_sql("pos_cash_balance", "sk_dpd")} AS sk_dpd_max_prev,
           {_max_per_loan_sql("pos_cash_balance", "cnt_instalment")} AS cnt_instalment_max,
           {_max_per_loan_sql("installments_payments", "amt_payment")} AS amt_payment_max,
           {_max_per_loan_sql("credit_card_balance", "sk_dpd")} AS sk_dpd_max_cred,
           {_max_per_loan_sql("credit_card_balance", "amt_balance")} AS amt_balance_max
    FROM previous_application loan"""

ATTACH_HISTORY_COUNTS = """
    SELECT sk_id_curr,
           (SELECT count(*) FROM previous_application p WHERE p.sk_id_curr = a.sk_id_curr)
               AS previous_app_counts,
           (SELECT count(*) FROM bureau b WHERE b.sk_id_curr = a.sk_id_curr) AS previous_loan_counts
    FROM application_train a"""

LATE_PAYMENT_HISTORY = f"""
    SELECT sk_id_curr, count(sk_id_prev) AS previous_app_counts,
           coalesce(sum(n), 0)::BIGINT AS payment_rows, coalesce(sum(late), 0)::BIGINT AS late_rows,
           coalesce(sum(low), 0)::BIGINT AS low_rows, avg(late / n) AS late_mean_mean,
           max(late / n) AS late_mean_max, avg(low / n) AS low_payment_mean_mean
    FROM application_train LEFT JOIN previous_application USING (sk_id_curr)
    LEFT JOIN (SELECT sk_id_prev, count(*) AS n, sum(late::INT) AS late,
                      sum(low_payment::INT) AS low
               FROM ({DERIVE_INSTALLMENT_FLAGS}) GROUP BY ALL) USING (sk_id_prev)
    GROUP BY ALL"""

CARD_USAGE_HISTORY = f"""
    SELECT sk_id_curr, count(*) AS card_count, sum(n)::BIGINT AS statement_rows,
           avg(over_limit) AS over_limit_mean_mean, avg(cleared) AS balance_cleared_mean_mean,
           avg(low) AS low_payment_mean_mean, avg(late) AS late_mean_mean
    FROM application_train JOIN previous_application USING (sk_id_curr)
    JOIN (SELECT sk_id_prev, count(*) AS n, avg(over_limit::INT) AS over_limit,
                 avg(balance_cleared::INT) AS cleared, avg(low_payment::INT) AS low,
                 avg(late::INT) AS late
          FROM ({DERIVE_CARD_FLAGS}) GROUP BY ALL) USING (sk_id_prev)
    GROUP BY ALL"""

BUREAU_ARREARS_HISTORY = f"""
    SELECT sk_id_curr, count(sk_id_bureau) AS previous_loan_counts,
           coalesce(sum(n), 0)::BIGINT AS status_rows,
           coalesce(sum(past_due), 0)::BIGINT AS past_due_rows,
           coalesce(sum(on_time), 0)::BIGINT AS on_time_rows,
           max(past_due / n) AS past_due_mean_max,
           median(b.amt_annuity / amt_credit_sum) FILTER (
               isfinite(b.amt_annuity) AND isfinite(amt_credit_sum) AND amt_credit_sum != 0
           ) AS loan_rate_median
    FROM application_train LEFT JOIN bureau b USING (sk_id_curr)
    LEFT JOIN (SELECT sk_id_bureau, count(*) AS n, sum(past_due::INT) AS past_due,
                      sum(on_time::INT) AS on_time
               FROM ({DERIVE_BUREAU_FLAGS}) GROUP BY ALL) USING (sk_id_bureau)
    GROUP BY ALL"""

REFRESH_LOAN_ROLLUP = """
    SELECT sk_id_prev, count(*) AS row_count, min(v) AS sk_dpd_min, max(v) AS sk_dpd_max,
           median(v) AS sk_dpd_median, avg(v) AS sk_dpd_mean, coalesce(sum(v), 0) AS sk_dpd_sum,
           CASE WHEN bool_and(delivered) THEN 'inserted'
                WHEN bool_or(delivered) THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM (SELECT sk_id_prev, if(isfinite(sk_dpd), sk_dpd, NULL) AS v,
                 months_balance IS NOT DISTINCT FROM -1 AS delivered
          FROM pos_cash_balance)
    WHERE sk_id_prev IS NOT NULL GROUP BY ALL"""
