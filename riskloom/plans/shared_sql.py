"""DuckDB SQL fragments shared across jobs."""

FRAUD_COST = "CAST(round(CAST(amount AS DECIMAL(30, 6)) * 4.19, 6) AS DECIMAL(20, 6))"

FACTS_CTE = f"facts AS (SELECT *, {FRAUD_COST} AS cost_if_fraud FROM fact_transactions)"

SCORE_RECENCY_RANK = "row_number() OVER (PARTITION BY transaction_id, transaction_date ORDER BY scored_at DESC, model_version DESC)"
LATEST_SCORES_CTE = (
    f"latest AS (SELECT * FROM model_scores QUALIFY {SCORE_RECENCY_RANK} = 1)"
)
LATEST_ANOMALY_CTE = f"""latest_anomaly AS (
    SELECT transaction_id, transaction_date, iforest_flag, lof_flag FROM anomaly_scores QUALIFY {SCORE_RECENCY_RANK} = 1)"""

VALID_CUSTOMER = "(customer_id IS NOT NULL AND customer_type IN ('EXPAT', 'LOCAL') AND age BETWEEN 0 AND 120)"
HAS_REQUIRED_VALUES = "(customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL AND geo_area IS NOT NULL)"
# The bounds are offsets in seconds from 2025-01-01 to the start of year 1 and the end of year 9999.
# DuckDB relies on Parquet statistics, which exclude NaN, so a range predicate alone may not filter out NaN.
VALID_TIME = "(isfinite(time_seconds) AND time_seconds >= -63871286400 AND time_seconds < 251666611200)"
LOADABLE = f"""({HAS_REQUIRED_VALUES} AND {VALID_CUSTOMER} AND {VALID_TIME} AND amount >= 0 AND class IN (0, 1)
    AND is_3ds IN (0, 1) AND is_tokenized IN (0, 1) AND transaction_type IN ('B2C', 'B2B'))"""
EVENT_TIME = f"""(CASE WHEN {VALID_TIME} THEN make_timestamp(
    (1735689600 + CAST(floor(time_seconds) AS BIGINT)) * 1000000
    + CAST((time_seconds - floor(time_seconds)) * 1000000 AS BIGINT)) END)"""


def percentage(numerator: str, denominator: str) -> str:
    """Build a percentage expression. Uses integer arithmetic to round exactly, as DuckDB divides decimals as doubles."""
    return f"CAST(CAST((2000000 * {numerator} + {denominator}) // (2 * nullif({denominator}, 0)) AS BIGINT) * 0.0001 AS DECIMAL(7, 4))"


def _mean_amount(condition: str) -> str:
    sum_micros = f"sum(CAST(CAST(amount AS DECIMAL(30, 6)) * 1000000 AS HUGEINT)) FILTER ({condition})"
    count = f"count(*) FILTER ({condition})"
    return f"CAST(CAST(({sum_micros} + 5000 * {count}) // (10000 * nullif({count}, 0)) AS BIGINT) * 0.01 AS DECIMAL(18, 2))"


RATE_MEASURES = f"""count(*) AS n_tx, count(*) FILTER (class = 1) AS n_fraud,
    {percentage("count(*) FILTER (class = 1)", "count(*)")} AS fraud_rate_pct,
    round(sum(amount), 2) AS total_amount"""
FRAUD_AMOUNT = "round(coalesce(sum(amount) FILTER (class = 1), 0), 2) AS fraud_amount"
DAILY_MEASURES = f"""{RATE_MEASURES}, {FRAUD_AMOUNT},
    {_mean_amount("true")} AS avg_amount, {_mean_amount("class = 1")} AS avg_amount_fraud"""


def build_delivery_validation_query(payments_table: str, delivery_key: str) -> str:
    """Build a query that returns each delivery's `failed_stage`, `n_rows` and `n_dropped`."""
    return f"""
    SELECT {delivery_key}, count(*) AS n_rows, count(*) FILTER (NOT {HAS_REQUIRED_VALUES}) AS n_dropped, CASE
        WHEN bool_or(class NOT IN (0, 1) OR is_3ds NOT IN (0, 1) OR is_tokenized NOT IN (0, 1)
                     OR transaction_type NOT IN ('B2C', 'B2B')) THEN 'staging'
        WHEN bool_or(customer_id IS NOT NULL AND {VALID_CUSTOMER} IS NOT TRUE)
             OR count(DISTINCT (customer_id, customer_type, age)) FILTER (customer_id IS NOT NULL)
                > count(DISTINCT customer_id) THEN 'customer'
        WHEN bool_or({HAS_REQUIRED_VALUES} AND (amount < 0 OR transaction_type IS NULL OR is_3ds IS NULL OR is_tokenized IS NULL
                                 OR {VALID_TIME} IS NOT TRUE)) THEN 'fact' END AS failed_stage
    FROM {payments_table} GROUP BY {delivery_key}"""


def build_histogram_query(table: str, group_keys: str) -> str:
    """Build a histogram query over column `x` of `table`, per group. `group_keys` must include the bin count, `bins`."""
    return f"""
    WITH spans AS (
        SELECT {group_keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM {table} GROUP BY {group_keys}),
    filled AS (
        SELECT {group_keys}, least(bins - 1, floor((x - lo) / (hi - lo) * bins)) AS bin_no, count(*) AS n
        FROM {table} JOIN spans USING ({group_keys}) GROUP BY ALL)
    SELECT {group_keys}, CAST(bin_no AS INT) AS bin_no, lo + bin_no * (hi - lo) / bins AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS n_rows
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans) LEFT JOIN filled USING ({group_keys}, bin_no)"""
