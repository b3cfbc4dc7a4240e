"""DuckDB reference queries for the evaluation jobs. Each threshold is evaluated against every row by brute force."""

from riskloom.plans.shared_sql import (
    FACTS_CTE,
    LATEST_SCORES_CTE,
    LATEST_ANOMALY_CTE,
    build_histogram_query,
)

_SCORED_FACTS_CTE = f"""{FACTS_CTE},
pairs AS (
    SELECT * FROM facts JOIN model_scores USING (transaction_id, transaction_date)
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY transaction_id, transaction_date, model_version))"""

_FLAGGED_FACTS_CTE = f"""{FACTS_CTE}, {LATEST_SCORES_CTE}, {LATEST_ANOMALY_CTE},
flagged AS (
    SELECT transaction_id, transaction_date, model_version, class, cost_if_fraud, risk_score,
           risk_score >= 0.1621 AS by_classifier, coalesce(iforest_flag OR lof_flag, false) AS by_detector,
           by_classifier OR (by_detector AND amount < 50000) AS by_ensemble
    FROM facts JOIN latest USING (transaction_id, transaction_date)
    LEFT JOIN latest_anomaly USING (transaction_id, transaction_date))"""


def _cost_sql(flag: str) -> str:
    return f"""(50 * count(*) FILTER (class = 0 AND {flag})
        + coalesce(sum(cost_if_fraud) FILTER (class = 1 AND NOT {flag}), 0))"""


def _cost_curve_sql(
    keys: str, n_low: int = 30, n_mid: int = 30, n_high: int = 100
) -> str:
    return f"""{_SCORED_FACTS_CTE},
    grid AS (
        SELECT CAST(row_number() OVER (ORDER BY lo, step) - 1 AS INT) AS grid_idx,
               round(lo + step * (hi - lo) / (n - 1), 9) AS threshold
        FROM (SELECT *, unnest(range(n)) AS step
              FROM (VALUES (0.01, 0.5, {n_low}), (0.5, 0.9, {n_mid}), (0.9, 0.999, {n_high})) AS ranges(lo, hi, n))),
    curve AS (
        SELECT {keys}, grid_idx, threshold, count(*) FILTER (class = 0 AND risk_score >= threshold) AS fp,
               count(*) FILTER (class = 1 AND risk_score < threshold) AS fn,
               {_cost_sql("risk_score >= threshold")} AS total_cost, count(*) AS n_rows
        FROM pairs, grid GROUP BY {keys}, grid_idx, threshold)"""


def _classification_report_sql(predictions_sql: str, key: str) -> str:
    """Build SQL that continues a WITH clause. `predictions_sql` must select `key`, `class` and the prediction as `guess`."""
    return f""", decisions AS ({predictions_sql}),
    classes AS (
        SELECT {key}, report_row,
               coalesce(count(*) FILTER (class = code AND guess = code)
                        / nullif(count(*) FILTER (guess = code), 0), 0) AS p,
               coalesce(count(*) FILTER (class = code AND guess = code)
                        / nullif(count(*) FILTER (class = code), 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (class = code) AS n,
               count(*) FILTER (class = guess) / count(*) AS accuracy
        FROM decisions, (VALUES ('legit', 0), ('fraud', 1)) AS labels(report_row, code) GROUP BY {key}, report_row)
    SELECT {key}, report_row, p AS precision_score, r AS recall_score, f AS f1_score, n AS support, accuracy
    FROM classes
    UNION ALL
    SELECT {key}, 'macro_avg', avg(p), avg(r), avg(f), CAST(sum(n) AS BIGINT), max(accuracy) FROM classes GROUP BY {key}
    UNION ALL
    SELECT {key}, 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
           CAST(sum(n) AS BIGINT), max(accuracy)
    FROM classes GROUP BY {key}"""


_BEST_THRESHOLD_CTE = """best AS (
    SELECT * FROM curve QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY total_cost, grid_idx) = 1)"""
_NEAR_BEST_CTE = f"""{_cost_curve_sql("model_version")}, {_BEST_THRESHOLD_CTE},
near_best AS (
    SELECT c.*, b.threshold AS best_threshold, b.total_cost AS min_cost, b.fn AS best_fn,
           100 * CAST(c.total_cost - b.total_cost AS DOUBLE) / nullif(b.total_cost, 0) AS delta_cost_pct
    FROM curve c JOIN best b USING (model_version) WHERE abs(c.threshold - b.threshold) <= 0.10)"""

COST_CURVE = (
    f"WITH {_cost_curve_sql('model_version')} SELECT * EXCLUDE (n_rows) FROM curve"
)

BEST_THRESHOLD = f"""
WITH {_cost_curve_sql("model_version", 20, 20, 60)}, {_BEST_THRESHOLD_CTE}
SELECT model_version, grid_idx, threshold, total_cost AS min_cost, fp, fn FROM best"""

THRESHOLD_SENSITIVITY = f"""
WITH {_NEAR_BEST_CTE}
SELECT model_version, grid_idx, threshold, fp, fn, total_cost, delta_cost_pct, threshold = best_threshold AS is_best
FROM near_best"""

OPERATIONAL_THRESHOLD = f"""
WITH {_NEAR_BEST_CTE}
SELECT model_version, best_threshold, min_cost, threshold AS operational_threshold,
       max(threshold) OVER (PARTITION BY model_version) AS zone_high, zone_high - threshold AS zone_width,
       total_cost AS operational_cost, fp, fn, best_fn - fn AS extra_frauds_caught,
       total_cost - min_cost AS extra_cost, delta_cost_pct AS extra_cost_pct
FROM near_best WHERE threshold = best_threshold OR (min_cost > 0 AND total_cost * 100 <= min_cost * 105)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY grid_idx) = 1"""

EXACT_COST_THRESHOLD = f"""
WITH {_SCORED_FACTS_CTE},
candidates AS (
    SELECT DISTINCT model_version, risk_score AS threshold,
           count(*) FILTER (class = 0) OVER at_or_above AS fp,
           count(*) FILTER (class = 1) OVER whole - count(*) FILTER (class = 1) OVER at_or_above AS fn,
           50 * fp + sum(if(class = 1, cost_if_fraud, 0)) OVER whole
               - sum(if(class = 1, cost_if_fraud, 0)) OVER at_or_above AS min_cost
    FROM pairs
    WINDOW whole AS (PARTITION BY model_version), at_or_above AS (PARTITION BY model_version ORDER BY risk_score DESC)),
deployed AS (SELECT model_version, {_cost_sql("risk_score >= 0.1621")} AS deployed_cost FROM pairs GROUP BY model_version)
SELECT model_version, count(*) OVER (PARTITION BY model_version) AS n_candidates, threshold, min_cost, fp, fn,
       deployed_cost, deployed_cost - min_cost AS saving
FROM candidates JOIN deployed USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY min_cost, threshold) = 1"""

THRESHOLD_BACKTEST = f"""
WITH {_cost_curve_sql("model_version, transaction_date")},
tuned AS (
    SELECT today.*, sum(past.total_cost) AS tuning_cost, CAST(sum(past.n_rows) AS BIGINT) AS n_tuning
    FROM curve today JOIN curve past USING (model_version, grid_idx)
    WHERE past.transaction_date < today.transaction_date GROUP BY ALL)
SELECT model_version, transaction_date, threshold, n_tuning, n_rows AS n_tx, fp, fn, total_cost,
       min(total_cost) OVER (PARTITION BY model_version, transaction_date) AS hindsight_cost
FROM tuned
QUALIFY row_number() OVER (PARTITION BY model_version, transaction_date ORDER BY tuning_cost, grid_idx) = 1"""

COMPARE_MODEL_VERSIONS = f"""
WITH {_SCORED_FACTS_CTE},
duels AS (
    SELECT a.model_version AS version_a, b.model_version AS version_b, a.class, a.cost_if_fraud,
           a.risk_score >= 0.1621 AS by_a, b.risk_score >= 0.1621 AS by_b, abs(a.risk_score - b.risk_score) AS gap
    FROM pairs a JOIN pairs b USING (transaction_id, transaction_date) WHERE a.model_version < b.model_version)
SELECT version_a, version_b, count(*) AS n_common, count(*) FILTER (by_a AND NOT by_b) AS n_only_a,
       count(*) FILTER (by_b AND NOT by_a) AS n_only_b, {_cost_sql("by_a")} AS cost_a, {_cost_sql("by_b")} AS cost_b,
       avg(gap) AS mean_abs_difference
FROM duels GROUP BY version_a, version_b"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_FACTS_CTE}
SELECT model_version,
       count(*) FILTER (class = 0 AND risk_score < 0.1621) AS tn,
       count(*) FILTER (class = 0 AND risk_score >= 0.1621) AS fp,
       count(*) FILTER (class = 1 AND risk_score < 0.1621) AS fn,
       count(*) FILTER (class = 1 AND risk_score >= 0.1621) AS tp
FROM pairs GROUP BY model_version"""

_VERSION_DECISIONS = (
    "SELECT model_version, class, CAST(risk_score >= 0.1621 AS INT) AS guess FROM pairs"
)
CLASSIFICATION_REPORT = f"WITH {_SCORED_FACTS_CTE} {_classification_report_sql(_VERSION_DECISIONS, 'model_version')}"

BUSINESS_IMPACT = f"""
WITH {_SCORED_FACTS_CTE},
counts AS (
    SELECT model_version, count(*) AS n_rows, count(*) FILTER (amount < 50000) AS n_main,
           count(*) FILTER (amount >= 50000) AS n_high_value,
           count(*) FILTER (amount < 50000 AND class = 0 AND risk_score >= 0.1621) AS fp,
           count(*) FILTER (amount < 50000 AND class = 1 AND risk_score < 0.1621) AS fn,
           coalesce(sum(cost_if_fraud) FILTER (amount < 50000 AND class = 1 AND risk_score < 0.1621), 0) AS missed,
           12000000 / nullif(n_main, 0) AS s
    FROM pairs GROUP BY model_version)
SELECT * EXCLUDE (missed, s), fp / nullif(n_main, 0) AS fp_rate, fn / nullif(n_main, 0) AS fn_rate,
       50 * fp * s AS annual_fp_cost, missed * s AS annual_fn_cost, 200 * n_high_value * s AS annual_manual_cost,
       annual_fp_cost + annual_fn_cost + annual_manual_cost AS annual_total_cost
FROM counts"""

SCORE_STATISTICS = f"""
WITH {_SCORED_FACTS_CTE}
SELECT model_version, class, count(*) AS n_rows, min(risk_score) AS min_score, max(risk_score) AS max_score,
       avg(risk_score) AS mean_score, median(risk_score) AS median_score,
       100 * count(*) FILTER (risk_score > 0.5) / count(*) AS pct_above_50,
       100 * count(*) FILTER (risk_score > 0.9) / count(*) AS pct_above_90,
       100 * count(*) FILTER (risk_score > 0.99) / count(*) AS pct_above_99
FROM pairs GROUP BY model_version, class"""

SCORE_HISTOGRAMS = f"""
WITH {_SCORED_FACTS_CTE},
score_values AS (
    SELECT model_version, 'all' AS series, 100 AS bins, risk_score AS x FROM pairs
    UNION ALL SELECT model_version, if(class = 1, 'fraud', 'legit'), 80, risk_score FROM pairs)
SELECT * EXCLUDE (bins) FROM ({build_histogram_query("score_values", "model_version, series, bins")})"""

FLAG_BY_PERCENTILE = """
WITH finite AS (
    SELECT transaction_id, transaction_date, model_version, scored_at, iforest_score
    FROM anomaly_scores WHERE isfinite(iforest_score)),
runs AS (
    SELECT model_version, scored_at, list_sort(list(iforest_score)) AS sorted, 995 * (count(*) - 1) AS thousandths
    FROM finite GROUP BY ALL),
cutoffs AS (
    SELECT model_version, scored_at, sorted[thousandths // 1000 + 1] AS low,
           low + (coalesce(sorted[thousandths // 1000 + 2], low) - low) * (thousandths % 1000 / 1000) AS cutoff
    FROM runs)
SELECT finite.*, cutoff, iforest_score >= cutoff AS is_flagged
FROM finite JOIN cutoffs USING (model_version, scored_at)"""

ANOMALY_FLAG_COUNTS = """
SELECT model_version, scored_at, count(*) AS n_rows, count(*) FILTER (iforest_flag) AS n_iforest,
       count(*) FILTER (lof_flag) AS n_lof, count(*) FILTER (iforest_flag AND lof_flag) AS n_both,
       n_iforest + n_lof - n_both AS n_either,
       count(*) FILTER (iforest_flag IS NULL OR lof_flag IS NULL) AS n_incomplete
FROM anomaly_scores GROUP BY model_version, scored_at"""

ENSEMBLE_FLAGS = f"""
WITH {_FLAGGED_FACTS_CTE}
SELECT transaction_id, transaction_date, risk_score, by_classifier AS flag_xgb, by_detector AS flag_anomaly,
       by_ensemble AS flag_ensemble
FROM flagged"""

FRAUD_CAPTURE_SUMMARY = f"WITH {_FLAGGED_FACTS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{kind}' AS flag_kind, count(*) AS n_fraud, count(*) FILTER (by_{kind}) AS n_caught,
           count(*) FILTER (NOT by_{kind}) AS n_missed,
           coalesce(sum(cost_if_fraud) FILTER (by_{kind}), 0) AS cost_caught,
           coalesce(sum(cost_if_fraud) FILTER (NOT by_{kind}), 0) AS cost_missed
    FROM flagged WHERE class = 1""" for kind in ("classifier", "ensemble"))

ENSEMBLE_UPLIFT = f"""
WITH {_FLAGGED_FACTS_CTE}
SELECT model_version,
       count(*) FILTER (by_classifier AND class = 1) AS classifier_tp,
       count(*) FILTER (by_classifier AND class = 0) AS classifier_fp,
       count(*) FILTER (by_ensemble AND class = 1) AS ensemble_tp,
       count(*) FILTER (by_ensemble AND class = 0) AS ensemble_fp,
       ensemble_tp - classifier_tp AS extra_tp, ensemble_fp - classifier_fp AS extra_fp,
       coalesce(ensemble_tp / nullif(ensemble_tp + ensemble_fp, 0), 0) AS ensemble_precision,
       coalesce(ensemble_tp / nullif(count(*) FILTER (class = 1), 0), 0) AS ensemble_recall
FROM flagged GROUP BY model_version"""

_FLAG_PREDICTIONS = """
    SELECT 'classifier' AS flag_kind, class, CAST(by_classifier AS INT) AS guess FROM flagged
    UNION ALL SELECT 'ensemble', class, CAST(by_ensemble AS INT) FROM flagged"""
ENSEMBLE_CLASSIFICATION_REPORT = f"WITH {_FLAGGED_FACTS_CTE} {_classification_report_sql(_FLAG_PREDICTIONS, 'flag_kind')}"
