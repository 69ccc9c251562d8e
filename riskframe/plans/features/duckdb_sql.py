"""DuckDB reference queries for the storage jobs, over views named after the input tables."""

from riskframe.plans.preparation.duckdb_sql import MODEL_CELLS

STORE_TRAINING_TABLES = """
    SELECT row_number() OVER (ORDER BY sk_id_curr) - 1 AS row_index, sk_id_curr, amt_credit, target
    FROM application_train"""

REPLACE_SELECTED_TABLES = f"""
    SELECT sk_id_curr, feature, dense_rank() OVER (ORDER BY feature_order)::INT - 1 AS column_no,
           value, target
    FROM ({MODEL_CELLS}) JOIN application_train USING (sk_id_curr) WHERE source = 'train'"""
