"""DuckDB SQL equivalents of the preparation jobs, over views named after the input tables."""

from riskframe.plans.inspection.duckdb_sql import (
    ALL_NUMERIC_CELLS,
    unpivot_numeric_sql,
    unpivot_text_sql,
)


def above(expr: str, threshold: str) -> str:
    """Return a SQL greater-than predicate that is false for NULL and NaN."""
    return f"coalesce({expr} > {threshold} AND NOT isnan({expr}), false)"


def _nan_to_null_sql(expr: str) -> str:
    return f"nullif({expr}, 'NaN'::DOUBLE)"


DERIVE_POS_FLAGS = f"""
    SELECT sk_id_prev, months_balance, {above("sk_dpd", "0")} AS late_payment,
           {_nan_to_null_sql("cnt_instalment - cnt_instalment_future")} AS installments_paid
    FROM pos_cash_balance"""

DERIVE_INSTALLMENT_FLAGS = f"""
    SELECT sk_id_prev, num_instalment_number,
           {above("days_entry_payment", "days_instalment")} AS late,
           {above("amt_instalment", "amt_payment")} AS low_payment
    FROM installments_payments"""

DERIVE_CARD_FLAGS = f"""
    SELECT sk_id_prev, months_balance,
           {above("amt_balance", "amt_credit_limit_actual")} AS over_limit,
           coalesce(amt_balance = 0, false) AS balance_cleared,
           {above("amt_inst_min_regularity", "amt_payment_current")} AS low_payment,
           {above("sk_dpd", "0")} AS late
    FROM credit_card_balance"""

DERIVE_BUREAU_FLAGS = """
    SELECT *, coalesce(status IN ('1', '2', '3', '4', '5'), false) AS past_due,
           coalesce(status = '0', false) AS on_time
    FROM bureau_balance"""

DERIVE_APPLICATION_RATIOS = f"""
    SELECT sk_id_curr, {_nan_to_null_sql("amt_annuity / amt_credit")} AS loan_rate,
           {_nan_to_null_sql("amt_credit / amt_income_total")} AS credit_income_ratio,
           {_nan_to_null_sql("days_employed / days_birth")} AS employed_birth_ratio,
           coalesce(list_sum(scores), 0) AS ext_source_sum, list_avg(scores) AS ext_source_mean,
           coalesce(list_sum([x FOR x IN enquiries IF NOT isnan(x)]), 0) AS amt_req_sum
    FROM (SELECT *, list_value(*COLUMNS('amt_req_')) AS enquiries,
                 [x FOR x IN [ext_source_1, ext_source_2, ext_source_3] IF NOT isnan(x)] AS scores
          FROM application_train)"""

# The id and label columns are never null, so they add two to the kept column count.
DROP_SPARSE_DATA = f"""
    WITH cells AS (
        SELECT key, column_name, place, value IS NULL OR isnan(value) AS missing
        FROM ({unpivot_numeric_sql("application_train", "sk_id_curr")})
        UNION ALL
        SELECT key, column_name, place, value IS NULL
        FROM ({unpivot_text_sql("application_train", "sk_id_curr")}))
    SELECT key AS sk_id_curr, count(*) FILTER (dense AND missing)::INT AS missing_count,
           count(*) FILTER (dense)::INT + 2 AS kept_column_count,
           coalesce(list(column_name ORDER BY place) FILTER (NOT dense), []) AS dropped_columns
    FROM (SELECT *, avg(missing::INT) OVER (PARTITION BY column_name) < 0.5 AS dense FROM cells)
    GROUP BY key HAVING 10 * missing_count < 3 * kept_column_count"""

_NUMERIC_COLUMNS = (
    "COLUMNS(* EXCLUDE (sk_id_bureau, sk_id_curr, credit_active, credit_type))::DOUBLE"
)
IMPUTE_MISSING = f"""
    SELECT sk_id_bureau, sk_id_curr, coalesce(credit_active, 'missing') AS credit_active,
           coalesce(credit_type, 'missing') AS credit_type,
           if(isfinite({_NUMERIC_COLUMNS}), {_NUMERIC_COLUMNS},
              median(if(isfinite({_NUMERIC_COLUMNS}), {_NUMERIC_COLUMNS}, NULL)) OVER ())
    FROM (SELECT *, amt_annuity / amt_credit_sum AS loan_rate FROM bureau)"""

ONE_HOT_ENCODE = f"""
    WITH cells AS (
        SELECT replace(table_name, 'application_', '') AS source, key, column_name, place,
               coalesce(value, 'missing') AS value
        FROM ({unpivot_text_sql("application_train", "sk_id_curr")}
              UNION ALL {unpivot_text_sql("application_test", "sk_id_curr")}))
    SELECT source, key AS sk_id_curr,
           list((value = category)::INT ORDER BY known.place, category) AS indicators
    FROM cells
    JOIN (SELECT DISTINCT column_name, place, value AS category FROM cells
          WHERE source = 'train') known USING (column_name)
    GROUP BY ALL"""


def _winsorize_sql(column: str) -> str:
    sorted_sql = f"(SELECT list_sort(list({column})) AS v FROM payments WHERE isfinite({column}))"
    lower = f"(SELECT v[len(v) // 100 + 1] FROM {sorted_sql})"
    upper = f"(SELECT v[len(v) - len(v) // 100] FROM {sorted_sql})"
    return (
        f"if(isfinite({column}), least(greatest({column}, {lower}), {upper}), {column})"
    )


WINSORIZE_PAYMENTS = f"""
    WITH payments AS (FROM installments_payments)
    SELECT sk_id_prev, num_instalment_number, {_winsorize_sql("amt_instalment")} AS amt_instalment,
           {_winsorize_sql("amt_payment")} AS amt_payment
    FROM payments"""

ADAPTIVE_CLIP_BOUNDS = f"""
    WITH ranked AS (
        SELECT table_name, column_name, value, count(*) AS copies,
               sum(copies) OVER (own ORDER BY value) AS last_rank, sum(copies) OVER own AS n
        FROM ({ALL_NUMERIC_CELLS}) WHERE isfinite(value) GROUP BY table_name, column_name, value
        WINDOW own AS (PARTITION BY table_name, column_name)),
    tries AS (
        SELECT table_name, column_name, h::INT AS halvings,
               min(value) AS lower_bound, max(value) AS upper_bound
        FROM (SELECT *, n // (100 << h) AS k FROM (SELECT *, unnest(range(24)) AS h FROM ranked))
        WHERE last_rank > k AND last_rank - copies < n - k
        GROUP BY table_name, column_name, h HAVING count(*) >= 3
        QUALIFY h = min(h) OVER (PARTITION BY table_name, column_name)),
    sizes AS (SELECT table_name, column_name, max(n)::BIGINT AS value_count, count(*) AS variety
              FROM ranked GROUP BY ALL)
    SELECT sizes.table_name, sizes.column_name, value_count, halvings, lower_bound, upper_bound
    FROM sizes LEFT JOIN tries ON variety > 3
        AND tries.table_name = sizes.table_name AND tries.column_name = sizes.column_name"""

WINSORIZE_APPLICATIONS = f"""
    SELECT key AS sk_id_curr, column_name,
           if(isfinite(value), least(greatest(value, lower_bound), upper_bound),
              {_nan_to_null_sql("value")}) AS value,
           coalesce(isfinite(value) AND value NOT BETWEEN lower_bound AND upper_bound, false)
               AS clipped
    FROM ({unpivot_numeric_sql("application_train", "sk_id_curr")})
    LEFT JOIN ({ADAPTIVE_CLIP_BOUNDS}) USING (table_name, column_name)"""

# Model features for train and test applicants in long format, with NaN converted to NULL.
MODEL_CELLS = f"""
    SELECT replace(table_name, 'application_', '') AS source, key AS sk_id_curr, feature,
           feature_order, {_nan_to_null_sql("value")} AS value
    FROM ({unpivot_numeric_sql("application_train", "sk_id_curr")}
          UNION ALL {unpivot_numeric_sql("application_test", "sk_id_curr")})
    JOIN model_features ON feature = column_name"""

ROBUST_SCALE = f"""
    WITH cells AS ({MODEL_CELLS})
    SELECT source, sk_id_curr, feature,
           if(isfinite(value), (value - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]), NULL) AS scaled
    FROM cells
    LEFT JOIN (SELECT feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM cells
               WHERE source = 'train' AND isfinite(value) GROUP BY ALL) USING (feature)"""
