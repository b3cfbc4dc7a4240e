"""DuckDB SQL reference queries for the integrity jobs."""

_FACT_KEY = "transaction_id, transaction_date"
_SCORE_KEY = f"{_FACT_KEY}, model_version, scored_at"
_PAYMENT_KEY = "time_seconds, customer_id, amount"

# Non-nullable columns per table, each mapped to its domain constraint (None if unrestricted).
_RULES = {
    "raw_transactions": {
        "time_seconds": None,
        "amount": ">= 0",
        "class": "IN (0, 1)",
        "transaction_type": "IN ('B2C', 'B2B')",
        "geo_area": None,
        "customer_id": None,
        "customer_type": "IN ('EXPAT', 'LOCAL')",
        "age": "BETWEEN 0 AND 120",
        "is_3ds": "IN (0, 1)",
        "is_tokenized": "IN (0, 1)",
    },
    "incoming_scores": {
        "transaction_id": None,
        "transaction_date": None,
        "risk_score": "BETWEEN 0 AND 1 AND isnan(risk_score) IS NOT TRUE",
        "threshold_used": "BETWEEN 0 AND 1 AND isnan(threshold_used) IS NOT TRUE",
    },
    "incoming_alerts": {
        "transaction_id": None,
        "transaction_date": None,
        "alert_type": None,
        "severity": "BETWEEN 1 AND 5",
    },
}

VALID_SCORE = """(risk_score BETWEEN 0 AND 1 AND threshold_used BETWEEN 0 AND 1
    AND isfinite(risk_score) AND isfinite(threshold_used))"""
# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_IS_STRICT_JSON = r"""(json_valid(details)
    AND NOT regexp_matches(regexp_replace(details, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'))"""

CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule_kind}' AS rule_kind, count(*) AS n_violations
    FROM {table} WHERE NOT ({column} {predicate})"""
    for table, columns in _RULES.items()
    for column, domain in columns.items()
    for rule_kind, predicate in (("not_null", "IS NOT NULL"), ("domain", domain))
    if predicate
)

CHECK_UNIQUE_KEYS = f"""
SELECT {_SCORE_KEY}, count(*) AS n_incoming, count(DISTINCT i.risk_score) AS n_distinct_scores,
       count(s.flag_xgb) > 0 AS already_stored
FROM incoming_scores i LEFT JOIN model_scores s USING ({_SCORE_KEY})
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL HAVING n_incoming > 1 OR already_stored"""


def _build_foreign_key_check(child: str, parent: str, **join_keys: str) -> str:
    has_null = " OR ".join(f"c.{child_key} IS NULL" for child_key in join_keys)
    join_condition = " AND ".join(
        f"c.{child_key} = p.{parent_key}" for child_key, parent_key in join_keys.items()
    )
    return f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS n_rows,
           count(*) FILTER (has_null) AS n_null_keys, count(*) FILTER (NOT has_null AND NOT found) AS n_orphan_rows,
           count(DISTINCT ({", ".join(join_keys)})) FILTER (NOT has_null AND NOT found) AS n_orphan_keys
    FROM (SELECT *, {has_null} AS has_null, EXISTS (SELECT 1 FROM {parent} p WHERE {join_condition}) AS found
          FROM {child} c)"""


CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    [
        _build_foreign_key_check(
            "fact_transactions", "dim_customer", customer_id="customer_id"
        ),
        _build_foreign_key_check(
            "raw_transactions", "dim_customer", customer_id="customer_id"
        ),
        _build_foreign_key_check(
            "fact_transactions", "dim_geo_area", geo_area_id="geo_area_id"
        ),
        _build_foreign_key_check(
            "raw_transactions", "dim_geo_area", geo_area="geo_area_name"
        ),
        *(
            _build_foreign_key_check(
                child,
                "fact_transactions",
                transaction_id="transaction_id",
                transaction_date="transaction_date",
            )
            for child in (
                "model_scores",
                "anomaly_scores",
                "alerts",
                "incoming_scores",
                "incoming_alerts",
            )
        ),
    ]
)

SCORING_BRIDGE = f"SELECT {_FACT_KEY}, {_PAYMENT_KEY}, transaction_type, geo_area_id FROM fact_transactions"

ATTACH_TRANSACTION_IDS = f"""
SELECT scoring_row_id, {_FACT_KEY}, {_PAYMENT_KEY}, f.transaction_type, geo_area_id,
       count(*) OVER (PARTITION BY {_PAYMENT_KEY}) > 1 AS is_ambiguous
FROM scoring_transactions JOIN fact_transactions f USING ({_PAYMENT_KEY})"""

SCORING_AUDIT = f"""
WITH pairs AS ({ATTACH_TRANSACTION_IDS}), per_fact AS (SELECT count(*) AS n FROM pairs GROUP BY transaction_id),
counts AS (
    SELECT (SELECT count(*) FROM scoring_transactions) AS n_file_rows,
           (SELECT count(*) FROM fact_transactions) AS n_bridge_rows,
           count(*) AS n_pairs, count(DISTINCT scoring_row_id) AS n_matched_rows
    FROM pairs)
SELECT *, n_file_rows - n_matched_rows AS n_unmatched_rows,
       (SELECT count(*) FROM per_fact WHERE n = 1) AS n_insertable,
       (SELECT count(*) FROM per_fact WHERE n > 1) AS n_ambiguous_facts
FROM counts"""


def _build_run_validation_query(
    incoming_table: str, is_valid: str, history_table: str
) -> str:
    return f"""
    SELECT model_version, scored_at, count(*) FILTER (class IS NULL) AS n_without_fact,
           count(*) FILTER (copies > 1 AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL) AS n_repeated,
           count(stored) AS n_already_stored, count(*) FILTER ({is_valid} IS NOT TRUE) AS n_invalid, count(*) AS n_rows,
           n_without_fact + n_repeated + n_already_stored + n_invalid = 0 AS is_accepted
    FROM (SELECT *, count(*) OVER (PARTITION BY {_SCORE_KEY}) AS copies FROM {incoming_table})
    LEFT JOIN fact_transactions USING ({_FACT_KEY})
    LEFT JOIN (SELECT {_SCORE_KEY}, 1 AS stored FROM {history_table}) USING ({_SCORE_KEY})
    GROUP BY model_version, scored_at"""


SCORE_RUN_VERDICTS = _build_run_validation_query(
    "incoming_scores", VALID_SCORE, "model_scores"
)

APPEND_MODEL_SCORES = f"""
SELECT {_SCORE_KEY}, risk_score, threshold_used, risk_score >= threshold_used AS flag_xgb
FROM incoming_scores JOIN ({SCORE_RUN_VERDICTS}) USING (model_version, scored_at) WHERE is_accepted"""

APPEND_ANOMALY_SCORES = f"""
WITH used AS (
    SELECT * FROM incoming_scores WHERE iforest_score IS NOT NULL OR iforest_flag IS NOT NULL OR lof_flag IS NOT NULL)
SELECT {_SCORE_KEY}, iforest_score, iforest_flag, lof_flag
FROM used JOIN ({_build_run_validation_query("used", "true", "anomaly_scores")}) USING (model_version, scored_at) WHERE is_accepted"""

APPEND_ALERTS_WITHOUT_IDS = f"""
WITH judged AS (
    SELECT a.*, CASE
        WHEN transaction_id IS NULL OR transaction_date IS NULL OR alert_type IS NULL OR severity IS NULL
            THEN 'missing_value'
        WHEN severity NOT BETWEEN 1 AND 5 THEN 'bad_severity' WHEN NOT {_IS_STRICT_JSON} THEN 'bad_details'
        WHEN f.class IS NULL THEN 'unknown_transaction' ELSE 'stored' END AS outcome
    FROM incoming_alerts a LEFT JOIN fact_transactions f USING ({_FACT_KEY}))
SELECT request_id, outcome, coalesce(created_at, TIMESTAMPTZ '2025-03-01 00:00:00+00') AS created_at, {_FACT_KEY},
       alert_type, severity, coalesce(details, '{{}}') AS details
FROM judged WHERE outcome = 'stored'
UNION ALL BY NAME SELECT request_id, outcome FROM judged WHERE outcome <> 'stored'"""

CASCADE_DELETE = f"""
WITH everything AS (
    SELECT {_FACT_KEY}, 'fact' AS kind FROM fact_transactions
    UNION ALL SELECT {_FACT_KEY}, 'score' FROM model_scores
    UNION ALL SELECT {_FACT_KEY}, 'anomaly' FROM anomaly_scores
    UNION ALL SELECT {_FACT_KEY}, 'alert' FROM alerts)
SELECT {_FACT_KEY}, count(*) FILTER (kind = 'fact') AS n_facts, count(*) FILTER (kind = 'score') AS n_model_scores,
       count(*) FILTER (kind = 'anomaly') AS n_anomaly_scores, count(*) FILTER (kind = 'alert') AS n_alerts
FROM everything ANTI JOIN deletion_requests USING ({_FACT_KEY}) GROUP BY ALL"""
