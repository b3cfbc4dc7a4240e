"""Evaluation jobs for the stored score histories: thresholds, classification metrics, distributions and the ensemble."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation import distributions, ensemble, metrics, thresholds
from riskloom.functions.decisions import classifier_flag
from riskloom.operators import history
from riskloom.schemas import FACT_KEY, RUN_KEY, SCORE_KEY
from riskloom.sources.tables import read_facts, read_table

VERSION_KEYS = ["model_version"]


def _load_scored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts joined to their latest score from each model version."""
    return history.with_score_per_version(
        read_facts(spark, data_dir), read_table(spark, data_dir, "model_scores")
    )


def _load_flagged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scored facts with flags derived from their latest score and latest anomaly row."""
    scored_df = history.with_latest_score(
        read_facts(spark, data_dir), read_table(spark, data_dir, "model_scores")
    )
    return ensemble.with_flags(
        history.with_latest_anomaly_flags(
            scored_df, read_table(spark, data_dir, "anomaly_scores")
        )
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of false positives and false negatives at each of 160 thresholds, per model version."""
    return thresholds.cost_curve(
        _load_scored_facts(spark, data_dir), VERSION_KEYS
    ).drop("n_rows")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model version's minimum-cost threshold on the coarse 100-point grid."""
    curve = thresholds.cost_curve(
        _load_scored_facts(spark, data_dir), VERSION_KEYS, thresholds.QUICK_GRID
    )
    return thresholds.cheapest_point(curve, VERSION_KEYS)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost increase around each model version's minimum-cost threshold."""
    return thresholds.sensitivity(cost_curve(spark, data_dir), VERSION_KEYS)


def operational_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold to deploy: the lowest one near the optimum whose cost is within 5% of the minimum."""
    return thresholds.operational_threshold(cost_curve(spark, data_dir), VERSION_KEYS)


def exact_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost threshold across all distinct scores, and its savings over the deployed threshold."""
    return thresholds.exact_cheapest_threshold(
        _load_scored_facts(spark, data_dir), VERSION_KEYS
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cost incurred by a threshold that is retuned daily on all earlier days."""
    return thresholds.backtest(_load_scored_facts(spark, data_dir), VERSION_KEYS)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the payments scored by both."""
    return metrics.compare_versions(_load_scored_facts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix at the deployed threshold."""
    return metrics.confusion_matrix(
        _load_scored_facts(spark, data_dir), classifier_flag(), VERSION_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision, recall, F1 and accuracy."""
    return metrics.classification_report(
        confusion_matrix(spark, data_dir), VERSION_KEYS
    )


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's annual cost of false positives, false negatives and manual reviews."""
    return metrics.business_impact(
        _load_scored_facts(spark, data_dir), classifier_flag(), VERSION_KEYS
    )


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the scores per model version and class."""
    return distributions.score_statistics(
        _load_scored_facts(spark, data_dir), VERSION_KEYS
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of each model version's scores, overall and per class."""
    return distributions.score_histograms(
        _load_scored_facts(spark, data_dir), VERSION_KEYS
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of the scores per model version and day."""
    return distributions.approx_score_quantiles(
        _load_scored_facts(spark, data_dir), [*VERSION_KEYS, "transaction_date"]
    )


def flag_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute flags for the stored anomaly scores, using each run's exact 99.5th percentile as the cutoff."""
    scores = read_table(spark, data_dir, "anomaly_scores").select(
        *SCORE_KEY, "iforest_score"
    )
    return distributions.flag_by_percentile(
        scores, "iforest_score", RUN_KEY, "transaction_id"
    )


def approx_anomaly_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anomaly run's approximate 99.5th percentile and the number of scores it would flag."""
    scores = read_table(spark, data_dir, "anomaly_scores")
    return distributions.approx_cutoffs(
        scores, "iforest_score", RUN_KEY, "transaction_id"
    )


def anomaly_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by each anomaly detector and by both, per run."""
    return ensemble.detector_counts(
        read_table(spark, data_dir, "anomaly_scores"), RUN_KEY
    )


def ensemble_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the classifier flag and both anomaly flags into one decision per payment."""
    return _load_flagged_facts(spark, data_dir).select(
        *FACT_KEY, "risk_score", "flag_xgb", "flag_anomaly", "flag_ensemble"
    )


def fraud_capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and cost of detected and missed frauds for the classifier and the ensemble."""
    return ensemble.capture_summary(_load_flagged_facts(spark, data_dir))


def ensemble_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false positives that the anomaly detectors add to each classifier version."""
    return ensemble.uplift(_load_flagged_facts(spark, data_dir), VERSION_KEYS)


def ensemble_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision, recall, F1 and accuracy between the standalone classifier and the ensemble."""
    return metrics.classification_report(
        ensemble.confusion_matrices(_load_flagged_facts(spark, data_dir)), ["flag_kind"]
    )
