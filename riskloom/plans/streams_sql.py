"""DuckDB SQL for the streaming jobs' final results, which are independent of arrival order and batching."""

from riskloom.plans.integrity_sql import ATTACH_TRANSACTION_IDS, VALID_SCORE
from riskloom.plans.loading_sql import LATEST_CUSTOMERS_CTE
from riskloom.plans.reporting_sql import DAILY_MONITORING, INVESTIGATION_QUEUE
from riskloom.plans.shared_sql import FRAUD_COST, EVENT_TIME, LOADABLE

STREAM_LOAD_FACTS_WITHOUT_IDS = f"""
SELECT source_row_id, {EVENT_TIME} AT TIME ZONE 'UTC' AS transaction_ts, CAST({EVENT_TIME} AS DATE) AS transaction_date,
       customer_id, geo_area AS geo_area_name, amount, class = 1 AS is_fraud, {FRAUD_COST} AS cost_if_fraud,
       amount >= 50000 AS flag_over_50k
FROM raw_transactions WHERE {LOADABLE}"""

STREAM_UPSERT_CUSTOMERS = f"""
WITH {LATEST_CUSTOMERS_CTE}
SELECT customer_id, coalesce(w.customer_type, s.customer_type) AS customer_type, coalesce(w.age, s.age) AS age,
       w.delivery_date AS last_delivery_date
FROM dim_customer s FULL JOIN winners w USING (customer_id)"""

STREAM_DAILY_MONITORING = DAILY_MONITORING

STREAM_MERGE_LATEST_SCORES = f"""
WITH candidates AS (
    SELECT *, false AS is_incoming FROM model_scores
    UNION ALL
    SELECT transaction_id, transaction_date, model_version, scored_at, risk_score, threshold_used,
           risk_score >= threshold_used, true
    FROM incoming_scores WHERE {VALID_SCORE})
SELECT * FROM candidates SEMI JOIN fact_transactions USING (transaction_id, transaction_date)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, transaction_date
    ORDER BY scored_at DESC, model_version DESC, is_incoming, risk_score DESC, threshold_used DESC) = 1"""

STREAM_INVESTIGATION_QUEUE = INVESTIGATION_QUEUE

STREAM_MATCH_SCORING_ROWS = f"SELECT scoring_row_id, transaction_id, transaction_date FROM ({ATTACH_TRANSACTION_IDS})"
