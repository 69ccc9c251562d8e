"""DuckDB SQL equivalents of the non-random sampling jobs, over views named after the tables."""

STRATIFIED_FOLDS = """
    SELECT sk_id_curr, target,
           ntile(4) OVER (PARTITION BY target ORDER BY sk_id_curr)::INT - 1 AS fold
    FROM application_train"""

BALANCED_WEIGHTS = """
    SELECT sk_id_curr, target,
           count(*) OVER (PARTITION BY target) / count(*) OVER () AS class_share,
           1 / (class_share * count(DISTINCT target) OVER ()) AS weight
    FROM application_train"""
