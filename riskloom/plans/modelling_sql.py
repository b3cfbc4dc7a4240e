"""DuckDB SQL reference queries for the feature engineering jobs. Trained models have no SQL equivalent."""

from riskloom.plans.shared_sql import FRAUD_COST, percentage
from riskloom.schemas import COMPONENTS

_TYPE_CODE = "CASE transaction_type WHEN 'B2C' THEN 0 WHEN 'B2B' THEN 1 END"
_CUSTOMER_CODE = "CASE customer_type WHEN 'EXPAT' THEN 0 WHEN 'LOCAL' THEN 1 END"
_FEATURES = {
    **{name: name for name in COMPONENTS},
    "amount": "amount",
    "transaction_type": _TYPE_CODE,
    "time_days": "time_days",
    "customer_type": _CUSTOMER_CODE,
    **{name: name for name in ("age", "is_3ds", "is_tokenized")},
}

_VOCABULARY_CTE = """labelled AS (SELECT * FROM raw_transactions WHERE class IN (0, 1)),
vocabulary AS (
    SELECT coalesce(list_sort(list(DISTINCT geo_area)), []) AS areas FROM labelled WHERE geo_area IS NOT NULL)"""
_ONE_HOT = "[CAST(area IS NOT DISTINCT FROM geo_area AS INT) FOR area IN areas]"

_SPLIT_SIZES_CTE = """sizes AS (
    SELECT class, (2 * count(*) + 5) // 10 AS test, (count(*) - test + 2) // 4 AS validation,
           count(*) - test - validation AS train
    FROM raw_transactions WHERE class IN (0, 1) GROUP BY class)"""


def _build_feature_values_query(table: str, id_col: str) -> str:
    """Build a query that unpivots to one row per payment and feature; `x` is null if missing or non-finite."""
    feature_exprs = ", ".join(f"CAST({expr} AS DOUBLE)" for expr in _FEATURES.values())
    return f"""
    SELECT {id_col}, feature_idx, feature_name, if(isfinite(x), x, NULL) AS x
    FROM (SELECT {id_col}, unnest(range({len(_FEATURES)} + len(areas))) AS feature_idx,
                 unnest({list(_FEATURES)} || ['geo_area_' || area FOR area IN areas]) AS feature_name,
                 unnest([{feature_exprs}] || CAST({_ONE_HOT} AS DOUBLE[])) AS x
          FROM {table}, vocabulary)"""


DATASET_PROFILE = f"""
SELECT count(*) AS n_rows, count(*) FILTER (class IN (0, 1)) AS n_labelled, count(*) FILTER (class = 1) AS n_fraud,
       {percentage("n_fraud", "n_labelled")} AS fraud_rate_pct, count(*) FILTER (amount >= 50000) AS n_over_50k,
       coalesce(sum({FRAUD_COST}) FILTER (class = 1), 0) AS fraud_cost
FROM raw_transactions"""

SPLIT_SUMMARY = f"""
WITH {_SPLIT_SIZES_CTE}
SELECT split, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n * class) AS BIGINT) AS n_fraud
FROM (UNPIVOT sizes ON train, validation, test INTO NAME split VALUE n) GROUP BY split HAVING n_rows > 0"""

CLASS_WEIGHT_CANDIDATES = f"""
WITH {_SPLIT_SIZES_CTE},
balance AS (
    SELECT max(train) FILTER (class = 0) AS n_neg, max(train) FILTER (class = 1) AS n_pos, n_neg / n_pos AS r
    FROM sizes)
SELECT unnest([1, 2, 3, 4, 5, 6]) AS candidate_no, n_neg, n_pos, r AS class_ratio,
       unnest([r, r / 2, r / 4, r / 8, r / 16, 10]) AS pos_weight
FROM balance"""

ENCODE_CATEGORIES = f"""
WITH {_VOCABULARY_CTE}
SELECT scoring_row_id, {_TYPE_CODE} AS transaction_type_code, {_CUSTOMER_CODE} AS customer_type_code,
       {_ONE_HOT} AS geo_one_hot
FROM scoring_transactions, vocabulary"""

FIT_FEATURE_SCALER = f"""
WITH {_VOCABULARY_CTE}
SELECT CAST(feature_idx AS INT) AS feature_idx, feature_name, count(x) AS n_present, coalesce(avg(x), 0) AS mean_value,
       if(min(x) < max(x), stddev_pop(x), 1) AS scale_value
FROM ({_build_feature_values_query("labelled", "source_row_id")}
      UNION ALL SELECT NULL, unnest(range({len(_FEATURES)})), unnest({list(_FEATURES)}), NULL)
GROUP BY ALL"""

PREPARE_FEATURES = f"""
WITH {_VOCABULARY_CTE}
SELECT scoring_row_id, list(coalesce((x - mean_value) / scale_value, 0) ORDER BY feature_idx) AS features
FROM ({_build_feature_values_query("scoring_transactions", "scoring_row_id")}) JOIN ({FIT_FEATURE_SCALER}) USING (feature_idx)
GROUP BY scoring_row_id"""
