"""DuckDB SQL reference queries for the loading jobs. Generated ids are implementation-defined and omitted."""

from riskloom.plans import reporting_sql
from riskloom.plans.shared_sql import (
    FRAUD_COST,
    EVENT_TIME,
    HAS_REQUIRED_VALUES,
    LOADABLE,
    RATE_MEASURES,
    VALID_CUSTOMER,
    VALID_TIME,
    build_delivery_validation_query,
)

_DELIVERY_VALIDATION_CTE = f"verdicts AS ({build_delivery_validation_query('raw_transactions', 'delivery_date')})"
_TABLES = (
    "dim_geo_area",
    "dim_customer",
    "fact_transactions",
    "model_scores",
    "anomaly_scores",
    "alerts",
)
_VIEWS = {
    "v_fraud_rate_by_geo": reporting_sql.FRAUD_RATE_BY_GEO,
    "v_fraud_rate_by_controls": reporting_sql.FRAUD_RATE_BY_CONTROLS,
    "v_daily_monitoring": reporting_sql.DAILY_MONITORING,
    "v_customer_risk_profile": reporting_sql.CUSTOMER_RISK_PROFILE,
    "v_latest_model_score": reporting_sql.LATEST_MODEL_SCORE,
    "v_expected_loss": reporting_sql.EXPECTED_LOSS,
    "v_investigation_queue": reporting_sql.INVESTIGATION_QUEUE,
    "v_scoring_bridge": "SELECT * FROM fact_transactions",
}

LATEST_CUSTOMERS_CTE = f"""winners AS (
    SELECT * FROM raw_transactions WHERE {VALID_CUSTOMER}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date DESC, source_row_id DESC) = 1)"""

CREATE_WAREHOUSE = " UNION ALL ".join(
    [
        "SELECT 'stg_transactions' AS relation_name, 'table' AS kind, CAST(0 AS BIGINT) AS n_rows",
        *(f"SELECT '{name}', 'table', count(*) FROM {name}" for name in _TABLES),
        *(
            f"SELECT '{name}', 'view', count(*) FROM ({query})"
            for name, query in _VIEWS.items()
        ),
    ]
)

LOAD_WAREHOUSE_WITHOUT_IDS = f"""
WITH {_DELIVERY_VALIDATION_CTE},
accepted AS (SELECT * FROM raw_transactions JOIN verdicts USING (delivery_date) WHERE failed_stage IS NULL),
customers AS (
    SELECT customer_id, arg_max(customer_type, delivery_date) AS final_type, arg_max(age, delivery_date) AS final_age
    FROM accepted GROUP BY customer_id)
SELECT source_row_id, {EVENT_TIME} AT TIME ZONE 'UTC' AS transaction_ts, CAST({EVENT_TIME} AS DATE) AS transaction_date,
       customer_id, final_type AS customer_type, final_age AS age, geo_area AS geo_area_name, transaction_type,
       is_3ds = 1 AS is_3ds, is_tokenized = 1 AS is_tokenized, amount, class = 1 AS is_fraud,
       {FRAUD_COST} AS cost_if_fraud, amount >= 50000 AS flag_over_50k
FROM accepted JOIN customers USING (customer_id) WHERE {HAS_REQUIRED_VALUES}"""

RESUME_INTERRUPTED_LOAD = f"""
WITH {_DELIVERY_VALIDATION_CTE}
SELECT delivery_date, if(failed_stage IS NULL, 'loaded', 'refused') AS status, failed_stage, n_rows, n_dropped,
       count(*) FILTER (failed_stage IS NULL AND {HAS_REQUIRED_VALUES}) AS n_facts,
       coalesce(sum(amount) FILTER (failed_stage IS NULL AND {HAS_REQUIRED_VALUES}), 0) AS total_amount
FROM raw_transactions JOIN verdicts USING (delivery_date) GROUP BY ALL"""

LOAD_DIM_GEO_WITHOUT_IDS = """
SELECT geo_area_name, false AS is_new FROM dim_geo_area
UNION
SELECT geo_area, true FROM raw_transactions
WHERE geo_area IS NOT NULL AND geo_area NOT IN (SELECT geo_area_name FROM dim_geo_area)"""

UPSERT_DIM_CUSTOMER = f"""
WITH {LATEST_CUSTOMERS_CTE}
SELECT customer_id, coalesce(w.customer_type, s.customer_type) AS customer_type, coalesce(w.age, s.age) AS age,
       CASE WHEN s.age IS NULL THEN 'inserted'
            WHEN w.age <> s.age OR w.customer_type <> s.customer_type THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM dim_customer s FULL JOIN winners w USING (customer_id)"""

CUSTOMER_ATTRIBUTE_CONFLICTS = """
SELECT delivery_date, customer_id, count(*) AS n_rows, count(DISTINCT (customer_type, age)) AS n_variants,
       count(DISTINCT customer_type) AS n_types, min(age) AS min_age, max(age) AS max_age
FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY ALL HAVING n_variants > 1"""

LOAD_FACTS_WITH_QUARANTINE = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'customer_id' WHEN amount IS NULL THEN 'amount'
        WHEN class IS NULL THEN 'class' WHEN geo_area IS NULL THEN 'geo_area'
        WHEN {VALID_TIME} IS NOT TRUE THEN 'time_seconds' WHEN amount < 0 THEN 'amount'
        WHEN class NOT IN (0, 1) THEN 'class'
        WHEN (transaction_type IN ('B2C', 'B2B')) IS NOT TRUE THEN 'transaction_type'
        WHEN (customer_type IN ('EXPAT', 'LOCAL')) IS NOT TRUE THEN 'customer_type'
        WHEN (age BETWEEN 0 AND 120) IS NOT TRUE THEN 'age'
        WHEN (is_3ds IN (0, 1)) IS NOT TRUE THEN 'is_3ds'
        WHEN (is_tokenized IN (0, 1)) IS NOT TRUE THEN 'is_tokenized' END AS reason
    FROM raw_transactions)
SELECT source_row_id,
       CASE WHEN NOT {HAS_REQUIRED_VALUES} THEN 'dropped' WHEN reason IS NOT NULL THEN 'quarantined' ELSE 'loaded' END AS outcome,
       reason, if(reason IS NULL, {EVENT_TIME} AT TIME ZONE 'UTC', NULL) AS transaction_ts,
       if(reason IS NULL, CAST({EVENT_TIME} AS DATE), NULL) AS transaction_date,
       if(reason IS NULL, {FRAUD_COST}, NULL) AS cost_if_fraud
FROM judged"""

MERGE_NEW_FACTS = f"""
WITH stored AS (
    SELECT time_seconds, customer_id, amount, min(transaction_id) AS stored_id FROM fact_transactions GROUP BY ALL),
loadable AS (
    SELECT *, first(source_row_id) OVER (
        PARTITION BY time_seconds, customer_id, amount ORDER BY delivery_date, source_row_id) AS first_id
    FROM raw_transactions WHERE {LOADABLE})
SELECT source_row_id,
       CASE WHEN stored_id IS NOT NULL THEN 'already_stored' WHEN source_row_id = first_id THEN 'inserted'
            ELSE 'repeat' END AS outcome,
       stored_id AS stored_transaction_id, if(stored_id IS NULL, first_id, NULL) AS inserted_row_id
FROM loadable LEFT JOIN stored USING (time_seconds, customer_id, amount)"""

ASSIGN_TRANSACTION_IDS = f"""
SELECT source_row_id, delivery_date,
       (SELECT coalesce(max(transaction_id), 0) FROM fact_transactions)
           + row_number() OVER (ORDER BY delivery_date, source_row_id) AS transaction_id
FROM raw_transactions WHERE {HAS_REQUIRED_VALUES}"""

REFRESH_DAILY_MONITORING = f"""
WITH delivered AS (
    SELECT delivery_date, CAST({EVENT_TIME} AS DATE) AS transaction_date, class, amount
    FROM raw_transactions WHERE {LOADABLE}),
everything AS (SELECT * FROM delivered UNION ALL SELECT NULL, transaction_date, class, amount FROM fact_transactions),
steps AS (SELECT delivery_date, transaction_date, count(*) AS n_added FROM delivered GROUP BY ALL)
SELECT s.delivery_date, transaction_date, n_added, {RATE_MEASURES}
FROM steps s JOIN everything e USING (transaction_date)
WHERE e.delivery_date IS NULL OR e.delivery_date <= s.delivery_date GROUP BY ALL"""
