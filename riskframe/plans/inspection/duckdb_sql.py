"""DuckDB SQL equivalents of the inspection jobs, run against views named after the input tables."""

_APPLICATION_TEXT_COLUMNS = """name_contract_type, code_gender, flag_own_car, flag_own_realty,
    name_family_status, name_income_type, name_education_type, name_housing_type,
    occupation_type, organization_type, wall_material"""

# Table name -> (ID and label columns, categorical columns). All others are numeric features.
_TABLE_COLUMNS = {
    "application_train": ("sk_id_curr, target", _APPLICATION_TEXT_COLUMNS),
    "previous_application": (
        "sk_id_prev, sk_id_curr",
        """name_contract_type, name_contract_status, name_client_type, channel_type,
           name_goods_category, officer_note""",
    ),
    "pos_cash_balance": ("sk_id_prev, sk_id_curr", "name_contract_status"),
    "installments_payments": ("sk_id_prev, sk_id_curr", ""),
    "credit_card_balance": ("sk_id_prev, sk_id_curr", "name_contract_status"),
    "bureau": ("sk_id_bureau, sk_id_curr", "credit_active, credit_type"),
    "bureau_balance": ("sk_id_bureau", "status"),
    "application_test": ("sk_id_curr", _APPLICATION_TEXT_COLUMNS),
}
_TABLES = [table for table in _TABLE_COLUMNS if table != "application_test"]
_PARENT_TABLES = {
    "previous_application": ("application_train", "sk_id_curr"),
    "pos_cash_balance": ("previous_application", "sk_id_prev"),
    "installments_payments": ("previous_application", "sk_id_prev"),
    "credit_card_balance": ("previous_application", "sk_id_prev"),
    "bureau": ("application_train", "sk_id_curr"),
    "bureau_balance": ("bureau", "sk_id_bureau"),
}


def _cells(table: str, key: str, columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, key, column_name, place, value
        FROM (SELECT {key} AS key, {columns} FROM {table})
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (key))))
        JOIN (SELECT name AS column_name, cid AS place FROM pragma_table_info('{table}'))
            USING (column_name)"""


def unpivot_numeric_sql(table: str, key: str = "row_number() OVER ()") -> str:
    """Return SQL that unpivots the numeric features, with each column's position as ``place``."""
    excluded_cols = ", ".join(filter(None, _TABLE_COLUMNS[table]))
    return _cells(table, key, f"COLUMNS(* EXCLUDE ({excluded_cols}))::DOUBLE")


def unpivot_text_sql(table: str, key: str = "row_number() OVER ()") -> str:
    """Return SQL that unpivots the categorical columns to one row per input row and column."""
    return _cells(table, key, _TABLE_COLUMNS[table][1])


ALL_NUMERIC_CELLS = " UNION ALL ".join(unpivot_numeric_sql(table) for table in _TABLES)
_ALL_TEXT_CELLS = " UNION ALL ".join(
    unpivot_text_sql(table) for table in _TABLES if _TABLE_COLUMNS[table][1]
)
_ALL_ID_CELLS = " UNION ALL ".join(
    _cells(table, "0", _TABLE_COLUMNS[table][0]) for table in _TABLES
)


def _table_profile_sql(table: str) -> str:
    integrity_counts_sql = "NULL::BIGINT, NULL::BIGINT, NULL::BIGINT"
    if table in _PARENT_TABLES:
        parent, join_key = _PARENT_TABLES[table]
        integrity_counts_sql = f"""count(*) - count({join_key}),
            (SELECT count({join_key}) FROM {table} ANTI JOIN {parent} USING ({join_key})),
            (SELECT count(*) FROM {parent} ANTI JOIN {table} USING ({join_key}))"""
    return f"""
        SELECT '{table}', count(*), (SELECT count(*)::INT FROM pragma_table_info('{table}')),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), {integrity_counts_sql}
        FROM {table}"""


LOAD_SOURCE_TABLES = f"""
    SELECT * FROM ({" UNION ALL ".join(map(_table_profile_sql, _TABLES))}) AS report(
        table_name, row_count, column_count, repeated_rows,
        null_links, unmatched_links, childless_parents)"""

PROFILE_MISSING = f"""
    SELECT table_name, column_name, role, count(*) FILTER (missing) AS missing_count,
           avg(missing::INT) AS missing_share, missing_share < 0.5 AS kept
    FROM (SELECT table_name, column_name, 'numeric' AS role,
                 value IS NULL OR isnan(value) AS missing
          FROM ({ALL_NUMERIC_CELLS})
          UNION ALL
          SELECT table_name, column_name, 'categorical', value IS NULL FROM ({_ALL_TEXT_CELLS})
          UNION ALL
          SELECT table_name, column_name, if(column_name = 'target', 'label', 'identifier'),
                 value IS NULL
          FROM ({_ALL_ID_CELLS}))
    GROUP BY table_name, column_name, role"""

PROFILE_DISTINCT = f"""
    SELECT table_name, column_name, count(DISTINCT value) FILTER (isfinite(value)) AS distinct_count
    FROM ({ALL_NUMERIC_CELLS}) GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, count(DISTINCT value) FROM ({_ALL_TEXT_CELLS}) GROUP BY ALL"""

_CORRELATIONS = """
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b,
           count(*) FILTER (isfinite(a.value) AND isfinite(b.value)) AS pair_rows,
           nullif(corr(a.value, b.value) FILTER (isfinite(a.value) AND isfinite(b.value)),
                  'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (table_name, key)
    WHERE a.place < b.place GROUP BY ALL"""

CORRELATION_MATRIX = f"""
    WITH cells AS MATERIALIZED ({unpivot_numeric_sql("application_train")})
    SELECT * EXCLUDE (table_name) FROM ({_CORRELATIONS})"""

FIND_COLLINEAR_ROLLUPS = f"""
    WITH statistics AS (
        SELECT table_name || '.' || column_name AS source, key, min(value) AS min,
               max(value) AS max, median(value) AS median, avg(value) AS mean, sum(value) AS sum
        FROM ({" UNION ALL ".join(unpivot_numeric_sql(table, "sk_id_curr") for table in _TABLES[1:6])})
        WHERE isfinite(value) GROUP BY ALL),
    cells AS MATERIALIZED (
        SELECT '' AS table_name, key, source || '_' || statistic AS column_name,
               column_name AS place, value
        FROM statistics UNPIVOT (value FOR statistic IN (min, max, median, mean, sum)))
    SELECT column_a AS feature_a, column_b AS feature_b, pair_rows, r
    FROM ({_CORRELATIONS}) WHERE r > 0.85"""

# Requires the CTEs `gaps` (missing counts for all columns) and `related` (associated column pairs).
_PRUNING_REPORT = """
    SELECT own.table_name, own.column_name, count(rival.column_name) = 0 AS kept,
           coalesce(list(rival.column_name ORDER BY rival.place)
                    FILTER (rival.column_name IS NOT NULL), []) AS lost_to
    FROM gaps own
    LEFT JOIN (SELECT table_name, column_a, column_b FROM related
               UNION ALL SELECT table_name, column_b, column_a FROM related) pair
        ON pair.table_name = own.table_name AND pair.column_a = own.column_name
    LEFT JOIN gaps rival
        ON rival.table_name = own.table_name AND rival.column_name = pair.column_b
        AND (rival.missing, rival.place) < (own.missing, own.place)
    GROUP BY ALL"""

PRUNE_COLLINEAR = f"""
    WITH cells AS MATERIALIZED ({ALL_NUMERIC_CELLS}),
    gaps AS (SELECT table_name, column_name, place,
                    count(*) FILTER (value IS NULL OR isnan(value)) AS missing
             FROM cells GROUP BY ALL),
    related AS (SELECT * FROM ({_CORRELATIONS}) WHERE r > 0.85)
    {_PRUNING_REPORT}"""

CONTINGENCY_TABLES = f"""
    WITH cells AS MATERIALIZED ({unpivot_text_sql("application_train")} WHERE value IS NOT NULL),
    seen AS (SELECT a.column_name AS column_a, b.column_name AS column_b,
                    a.value AS value_a, b.value AS value_b, count(*) AS n
             FROM cells a JOIN cells b USING (key) WHERE a.place < b.place GROUP BY ALL)
    SELECT column_a, column_b, value_a, value_b, coalesce(n, 0) AS row_count
    FROM (SELECT DISTINCT column_a, column_b, value_a FROM seen)
    JOIN (SELECT DISTINCT column_a, column_b, value_b FROM seen) USING (column_a, column_b)
    LEFT JOIN seen USING (column_a, column_b, value_a, value_b)"""

# The p-value is one minus the series expansion of the regularised lower incomplete gamma function.
CHI_SQUARE_TESTS = f"""
    WITH grid AS (
        SELECT *, sum(row_count) OVER (PARTITION BY column_a, column_b, value_a)
                  * sum(row_count) OVER (PARTITION BY column_a, column_b, value_b)
                  / sum(row_count) OVER pair AS expected,
               (count(DISTINCT value_a) OVER pair - 1)
                  * (count(DISTINCT value_b) OVER pair - 1) AS dof
        FROM ({CONTINGENCY_TABLES}) WINDOW pair AS (PARTITION BY column_a, column_b)),
    tests AS (
        SELECT column_a, column_b, min(row_count) > 5 AS tested, dof,
               sum(greatest(abs(row_count - expected) - if(dof = 1, 0.5, 0), 0) ** 2
                   / expected) AS x
        FROM grid GROUP BY column_a, column_b, dof)
    SELECT column_a, column_b, tested, if(tested, dof, NULL)::INT AS dof,
           if(tested, x, NULL) AS statistic,
           CASE WHEN NOT tested THEN NULL WHEN dof = 0 OR x = 0 THEN 1
                ELSE greatest(1e-9, 1 - list_sum([
                    exp((dof / 2 + k) * ln(x / 2) - x / 2 - lgamma(dof / 2 + k + 1))
                    FOR k IN range(x::BIGINT + 200)])) END AS p_value
    FROM tests"""

PRUNE_DEPENDENT = f"""
    WITH gaps AS (SELECT table_name, column_name, place, count(*) - count(value) AS missing
                  FROM ({unpivot_text_sql("application_train")}) GROUP BY ALL),
    related AS (SELECT 'application_train' AS table_name, * FROM ({CHI_SQUARE_TESTS})
                WHERE p_value < 0.01)
    SELECT * EXCLUDE (table_name) FROM ({_PRUNING_REPORT})"""
