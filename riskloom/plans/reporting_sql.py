"""DuckDB SQL equivalents of the reporting jobs."""

from riskloom.plans.shared_sql import (
    DAILY_MEASURES,
    FACTS_CTE,
    FRAUD_AMOUNT,
    LATEST_SCORES_CTE,
    LATEST_ANOMALY_CTE,
    RATE_MEASURES,
    build_histogram_query,
)

_EXPECTED_LOSS_EXPR = "risk_score * CAST(cost_if_fraud AS DOUBLE)"
_QUEUE_ORDER = "expected_loss_aed DESC, risk_score DESC, transaction_id"

FRAUD_RATE_BY_GEO = f"""
SELECT geo_area_name, {RATE_MEASURES}, {FRAUD_AMOUNT}
FROM fact_transactions JOIN dim_geo_area USING (geo_area_id)
GROUP BY geo_area_name ORDER BY fraud_rate_pct DESC, n_tx DESC"""

FRAUD_RATE_BY_CONTROLS = f"""
SELECT transaction_type, is_3ds, is_tokenized, {RATE_MEASURES}, {FRAUD_AMOUNT}
FROM fact_transactions GROUP BY ALL ORDER BY fraud_rate_pct DESC, n_tx DESC"""

DAILY_MONITORING = f"""
SELECT transaction_date, {DAILY_MEASURES} FROM fact_transactions GROUP BY transaction_date ORDER BY transaction_date"""

CUSTOMER_RISK_PROFILE = f"""
SELECT customer_id, customer_type, age, {RATE_MEASURES},
       round(max(amount), 2) AS max_amount, count(*) FILTER (amount >= 50000) AS n_over_50k
FROM fact_transactions JOIN dim_customer USING (customer_id) GROUP BY ALL ORDER BY fraud_rate_pct DESC, n_tx DESC"""

RISKIEST_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, n_tx DESC, customer_id) AS INT) AS risk_rank,
       * EXCLUDE (max_amount, n_over_50k)
FROM ({CUSTOMER_RISK_PROFILE}) ORDER BY risk_rank LIMIT 50"""

ENRICHED_TRANSACTIONS = f"""
WITH {FACTS_CTE}
SELECT transaction_id, transaction_date, transaction_ts, customer_id, customer_type, age, geo_area_name,
       transaction_type, is_3ds, is_tokenized, amount, class = 1 AS is_fraud, cost_if_fraud,
       amount >= 50000 AS flag_over_50k
FROM facts JOIN dim_geo_area USING (geo_area_id) JOIN dim_customer USING (customer_id)"""

LATEST_MODEL_SCORE = f"""
WITH {LATEST_SCORES_CTE} SELECT * FROM latest SEMI JOIN fact_transactions USING (transaction_id, transaction_date)"""

EXPECTED_LOSS = f"""
WITH {FACTS_CTE}, {LATEST_SCORES_CTE}
SELECT transaction_id, transaction_date, transaction_ts, customer_id, geo_area_name, transaction_type, is_3ds,
       is_tokenized, amount, cost_if_fraud, model_version, scored_at, risk_score, {_EXPECTED_LOSS_EXPR} AS expected_loss_aed,
       threshold_used, flag_xgb
FROM facts JOIN dim_geo_area USING (geo_area_id) JOIN latest USING (transaction_id, transaction_date)"""

INVESTIGATION_QUEUE = f"""
SELECT CAST(row_number() OVER (ORDER BY {_QUEUE_ORDER}) AS INT) AS queue_rank, transaction_id, transaction_date,
       transaction_ts, customer_id, geo_area_name, transaction_type, is_3ds, is_tokenized, amount, risk_score,
       expected_loss_aed, model_version, scored_at
FROM ({EXPECTED_LOSS}) ORDER BY queue_rank LIMIT 500"""

ROUTE_DECISIONS = f"""
WITH {LATEST_SCORES_CTE}
SELECT transaction_id, transaction_date, amount, risk_score, risk_score >= 0.1621 AS is_flagged,
       CASE WHEN amount >= 50000 THEN 'manual_review' WHEN risk_score IS NULL THEN 'unscored'
            WHEN is_flagged THEN 'flagged' ELSE 'predicted_legit' END AS route
FROM fact_transactions LEFT JOIN latest USING (transaction_id, transaction_date)"""

TOP_LOSS_SEGMENTS = f"""
WITH sums AS (
    SELECT geo_area_name, transaction_type, is_3ds, is_tokenized, sum(expected_loss_aed) AS loss
    FROM ({EXPECTED_LOSS}) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY loss DESC, geo_area_name, transaction_type, is_3ds, is_tokenized) AS INT)
           AS loss_rank,
       geo_area_name, transaction_type, is_3ds, is_tokenized,
       geo_area_name || ' | ' || transaction_type || ' | 3DS=' || if(is_3ds, 'T', 'F')
           || ' | TOK=' || if(is_tokenized, 'T', 'F') AS segment,
       loss AS expected_loss_aed, loss / 1000000 AS expected_loss_m
FROM sums ORDER BY loss_rank LIMIT 15"""

TOP_LOSS_TRANSACTIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY expected_loss_aed DESC, transaction_id) AS INT) AS loss_rank, transaction_id,
       transaction_id || ' | ' || geo_area_name AS chart_label, expected_loss_aed,
       expected_loss_aed / 1000 AS expected_loss_k
FROM ({EXPECTED_LOSS}) ORDER BY loss_rank LIMIT 20"""

EXPECTED_LOSS_HISTOGRAM = f"""
WITH loss_values AS (SELECT 70 AS bins, expected_loss_aed AS x FROM ({EXPECTED_LOSS}))
SELECT * EXCLUDE (bins) FROM ({build_histogram_query("loss_values", "bins")})"""

QUEUE_HISTORY = f"""
WITH {FACTS_CTE},
instants AS (
    SELECT scored_at AS as_of, row_number() OVER (ORDER BY scored_at) AS step FROM model_scores GROUP BY scored_at),
known AS (
    SELECT * FROM instants JOIN model_scores ON scored_at <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, transaction_id, transaction_date ORDER BY scored_at DESC, model_version DESC) = 1),
losses AS (SELECT *, {_EXPECTED_LOSS_EXPR} AS expected_loss_aed FROM known JOIN facts USING (transaction_id, transaction_date)),
queues AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY {_QUEUE_ORDER}) AS INT) AS queue_rank
    FROM losses QUALIFY queue_rank <= 500)
SELECT q.as_of, q.queue_rank, q.transaction_id, q.model_version, q.risk_score, q.expected_loss_aed,
       p.queue_rank AS previous_rank
FROM queues q LEFT JOIN queues p ON p.transaction_id = q.transaction_id AND p.step = q.step - 1"""

QUEUE_CASE_CONTEXT = f"""
WITH cases AS ({INVESTIGATION_QUEUE}), {LATEST_ANOMALY_CTE},
earlier AS (
    SELECT c.transaction_id, count(f.amount) AS n_earlier, count(*) FILTER (f.class = 1) AS n_earlier_fraud,
           coalesce(sum(f.amount), 0) AS earlier_amount
    FROM cases c LEFT JOIN fact_transactions f ON f.customer_id = c.customer_id AND f.transaction_ts < c.transaction_ts
    GROUP BY ALL),
alerted AS (
    SELECT transaction_id, transaction_date, count(*) AS n, max(severity) AS max_severity FROM alerts GROUP BY ALL)
SELECT queue_rank, transaction_id, customer_id, expected_loss_aed, customer_type, age, n_earlier, n_earlier_fraud,
       earlier_amount, coalesce(n, 0) AS n_alerts, max_severity, iforest_flag, lof_flag
FROM cases JOIN earlier USING (transaction_id) LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN alerted USING (transaction_id, transaction_date)
LEFT JOIN latest_anomaly USING (transaction_id, transaction_date)"""

QUEUE_CAPTURE_CURVE = f"""
WITH {FACTS_CTE}, {LATEST_SCORES_CTE},
scored AS (SELECT *, {_EXPECTED_LOSS_EXPR} AS expected_loss_aed FROM facts JOIN latest USING (transaction_id, transaction_date)),
ranked AS (
    SELECT 'expected_loss' AS ranking, row_number() OVER (ORDER BY {_QUEUE_ORDER}) AS place, * FROM scored
    UNION ALL
    SELECT 'risk_score', row_number() OVER (ORDER BY risk_score DESC, transaction_id), * FROM scored)
SELECT ranking, CAST(pct AS INT) AS review_pct, count(*) AS n_reviewed, count(*) FILTER (class = 1) AS n_fraud_caught,
       coalesce(sum(cost_if_fraud) FILTER (class = 1), 0) AS cost_caught,
       50 * count(*) FILTER (class <> 1) AS false_alarm_cost
FROM ranked JOIN range(1, 101) AS steps(pct) ON place <= ((SELECT count(*) FROM scored) * pct + 99) // 100
GROUP BY ALL"""

EXPECTED_VS_REALISED_LOSS = f"""
WITH {FACTS_CTE}, {LATEST_SCORES_CTE}
SELECT transaction_date, geo_area_name, count(*) AS n_tx, count(risk_score) AS n_scored,
       coalesce(sum({_EXPECTED_LOSS_EXPR}), 0) AS expected_loss_aed,
       coalesce(sum(cost_if_fraud) FILTER (class = 1 AND risk_score IS NOT NULL), 0) AS realised_loss,
       coalesce(sum(cost_if_fraud) FILTER (class = 1 AND risk_score IS NULL), 0) AS unscored_loss,
       expected_loss_aed / nullif(realised_loss, 0) AS loss_ratio
FROM facts JOIN dim_geo_area USING (geo_area_id) LEFT JOIN latest USING (transaction_id, transaction_date)
GROUP BY transaction_date, geo_area_name"""

ALERT_OUTCOMES = f"""
WITH {FACTS_CTE}, {LATEST_SCORES_CTE},
alerted AS (SELECT transaction_id, transaction_date, alert_type, severity, count(*) AS n FROM alerts GROUP BY ALL)
SELECT alert_type, severity, CAST(sum(n) AS BIGINT) AS n_alerts, count(*) AS n_transactions,
       count(*) FILTER (class = 1) AS n_fraud,
       count(*) FILTER (class = 1 AND coalesce(risk_score, 0) < 0.1621) AS n_fraud_unflagged,
       coalesce(sum(cost_if_fraud) FILTER (class = 1), 0) AS fraud_cost
FROM alerted JOIN facts USING (transaction_id, transaction_date)
LEFT JOIN latest USING (transaction_id, transaction_date) GROUP BY ALL"""

EXPORT_REPORTS = f"""
WITH per_payment AS (
    SELECT 'expected_loss' AS report_name, transaction_date, amount, expected_loss_aed FROM ({EXPECTED_LOSS})
    UNION ALL
    SELECT 'investigation_queue', transaction_date, amount, expected_loss_aed FROM ({INVESTIGATION_QUEUE}))
SELECT report_name, transaction_date, count(*) AS n_rows, sum(amount) AS total_amount,
       sum(expected_loss_aed) AS total_expected_loss, count(*) AS n_known_areas
FROM per_payment GROUP BY ALL
UNION ALL
SELECT 'daily_monitoring', transaction_date, 1, CAST(total_amount AS DECIMAL(38, 6)), NULL, NULL
FROM ({DAILY_MONITORING})"""

BUILD_CHART_DATASETS = f"""
SELECT 'fraud_rate' AS chart, CAST(row_number() OVER (ORDER BY transaction_date) AS INT) AS point_no,
       CAST(transaction_date AS VARCHAR) AS point_label, CAST(fraud_rate_pct AS DOUBLE) AS point_value
FROM ({DAILY_MONITORING})
UNION ALL SELECT 'loss_histogram', bin_no + 1, NULL, n_rows FROM ({EXPECTED_LOSS_HISTOGRAM})
UNION ALL SELECT 'top_segments', loss_rank, segment, expected_loss_m FROM ({TOP_LOSS_SEGMENTS})
UNION ALL SELECT 'top_transactions', loss_rank, chart_label, expected_loss_k FROM ({TOP_LOSS_TRANSACTIONS})"""
