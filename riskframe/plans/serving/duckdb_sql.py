"""DuckDB SQL equivalents of the serving jobs, over views named after the input tables."""

from riskframe.plans.preparation.duckdb_sql import MODEL_CELLS


def _score_trees_sql(features_sql: str, key: str) -> str:
    """Return SQL that computes the tree ensemble's ``log_odds`` and ``probability`` per key.

    ``features_sql`` must produce one ``value`` per key and ``feature``.
    """
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED ({features_sql}),
        node AS MATERIALIZED (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
        walk AS (
            SELECT {key}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
            FROM (SELECT DISTINCT {key} FROM inputs)
            UNION ALL
            SELECT {key}, tree_id,
                   if(coalesce(value <= threshold, missing_left), left_node, right_node)
            FROM walk JOIN node USING (tree_id, node) JOIN inputs USING ({key}, feature))
        SELECT {key}, sum(leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS probability
        FROM walk JOIN node USING (tree_id, node) GROUP BY {key}"""


SCORE_APPLICATIONS = f"""
    SELECT *, (probability > 0.35)::INT AS prediction
    FROM ({_score_trees_sql(MODEL_CELLS, "source, sk_id_curr")})"""

CONFORM_REQUESTS = f"""
    WITH sent AS (
        SELECT request_id, f.feature, f.feature_order, body ->> f.feature AS text
        FROM (SELECT *, unnest((SELECT list(m) FROM model_features m)) AS f
              FROM (SELECT DISTINCT request_id, body FROM service_requests
                    WHERE route = 'predict' AND json_type(try_cast(body AS JSON)) = 'OBJECT'))),
    judged AS (
        SELECT *, CASE WHEN text IS NULL THEN 'default'
                       WHEN text SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
                       THEN 'sent' ELSE 'invalid' END AS origin
        FROM sent)
    SELECT request_id, feature, feature_order,
           CASE origin WHEN 'sent' THEN text::DOUBLE WHEN 'default' THEN value END AS value, origin
    FROM judged
    LEFT JOIN (SELECT feature, value FROM ({MODEL_CELLS})
               WHERE source = 'train' AND sk_id_curr = 100002) USING (feature)"""

SCORE_REQUESTS = f"""
    WITH fields AS MATERIALIZED ({CONFORM_REQUESTS})
    SELECT request_id, coalesce(status, 'malformed') AS status,
           if(status = 'scored', probability, NULL) AS prediction
    FROM (SELECT DISTINCT request_id FROM service_requests WHERE route = 'predict')
    LEFT JOIN (SELECT request_id, if(bool_or(origin = 'invalid'), 'invalid', 'scored') AS status
               FROM fields GROUP BY ALL) USING (request_id)
    LEFT JOIN ({_score_trees_sql("FROM fields", "request_id")}) USING (request_id)"""

LOOKUP_APPLICANTS = (
    "SELECT * FROM application_train SEMI JOIN service_requests USING (sk_id_curr)"
)

FILTER_COHORT = """
    SELECT * FROM application_train WHERE code_gender = 'F' AND name_family_status = 'Married'"""


def _json_field_sql(name: str, data_type: str) -> str:
    type_pattern = {
        "BIGINT": "U?BIGINT",
        "DOUBLE": "U?BIGINT|DOUBLE",
        "VARCHAR": "VARCHAR",
    }[data_type]
    value = f"try_cast(record ->> '$.{name}' AS {data_type})"
    return (
        f"if(json_type(record, '$.{name}') SIMILAR TO '{type_pattern}', {value}, NULL)"
    )


READ_RECORD_BATCHES = f"""
    SELECT batch_id, record_no, {_json_field_sql("index", "BIGINT")} AS row_index,
           {_json_field_sql("sk_id_curr", "BIGINT")} AS sk_id_curr,
           {_json_field_sql("code_gender", "VARCHAR")} AS code_gender,
           {_json_field_sql("name_family_status", "VARCHAR")} AS name_family_status,
           {_json_field_sql("amt_income_total", "DOUBLE")} AS amt_income_total,
           {_json_field_sql("amt_credit", "DOUBLE")} AS amt_credit,
           {_json_field_sql("amt_annuity", "DOUBLE")} AS amt_annuity
    FROM (SELECT batch_id, generate_subscripts(records, 1)::INT - 1 AS record_no,
                 unnest(records) AS record
          FROM (SELECT DISTINCT batch_id, json_extract(try_cast(payload AS JSON), '$[*]') AS records
                FROM record_batches))"""
