"""Jobs for feature engineering, training, anomaly detection and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.config import DEPLOYED_THRESHOLD, DEPLOYED_VERSION
from riskloom.functions.decisions import classifier_flag
from riskloom.functions.money import with_risk_columns
from riskloom.models import (
    anomalies,
    features,
    outlier_factor,
    scoring,
    splitting,
    training,
)
from riskloom.models.classifier import RiskModel, TrainingSet
from riskloom.models.features import FeatureScaler
from riskloom.models.isolation_forest import isolation_scores
from riskloom.plans.workspace import RUN_TIME, open_seeded_warehouse, resolve_work_dir
from riskloom.reports import payments
from riskloom.sources.publishing import (
    new_edition,
    publish_tables,
    read_published,
    write_tables,
)
from riskloom.sources.tables import read_table
from riskloom.warehouse.tables import AREAS, CUSTOMERS, FACTS, MODEL_SCORES
from riskloom.workflows import QueueWorkflow

RAW_ID = "source_row_id"
SCORING_ID = "scoring_row_id"


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def _read_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.labelled(_read_raw_transactions(spark, data_dir))


def _read_scoring_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_transactions")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw payments with row, fraud and high-value payment counts."""
    return payments.profile_payments(
        with_risk_columns(_read_raw_transactions(spark, data_dir))
    )


def stratified_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a deterministic 60/20/20 train/validation/test split, stratified by class."""
    split_df = splitting.stratified_split(
        _read_raw_transactions(spark, data_dir), RAW_ID
    )
    publish_tables(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/reports",
        {"split_summary": splitting.split_summary(split_df)},
    )
    return split_df.select(RAW_ID, "class", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and fraud counts for each split."""
    return splitting.split_summary(
        splitting.stratified_split(_read_raw_transactions(spark, data_dir), RAW_ID)
    )


def class_weight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split's class imbalance ratio and the six candidate positive class weights."""
    return training.weight_candidates(_read_raw_transactions(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring file's categorical columns using the training vocabulary."""
    areas = list(features.count_areas(_read_labelled_transactions(spark, data_dir)))
    encoded = features.encode_categories(
        _read_scoring_transactions(spark, data_dir), areas
    )
    return encoded.select(
        SCORING_ID, "transaction_type_code", "customer_type_code", "geo_one_hot"
    )


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the feature scaler and save each feature's index, mean and scale."""
    scaler_dir = f"{resolve_work_dir(spark, work_dir)}/scaler"
    publish_tables(
        spark,
        scaler_dir,
        {
            "features": FeatureScaler.fit(
                _read_labelled_transactions(spark, data_dir)
            ).to_frame(spark)
        },
    )
    return read_published(spark, scaler_dir, "features")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the scoring file into standardised feature vectors with a scaler fitted only on training data."""
    scaler = FeatureScaler.fit(_read_labelled_transactions(spark, data_dir))
    return scaler.transform(_read_scoring_transactions(spark, data_dir)).select(
        SCORING_ID, "features"
    )


def train_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save the classifier on all labelled payments, and score the scoring file with the saved model.

    Fraud rows are weighted to balance the classes. The model is saved in `work_dir/model`.
    """
    model_dir = f"{resolve_work_dir(spark, work_dir)}/model"
    TrainingSet.prepare(_read_raw_transactions(spark, data_dir), RAW_ID).fit().save(
        spark, model_dir
    )
    return (
        RiskModel.load(spark, model_dir)
        .score(_read_scoring_transactions(spark, data_dir))
        .select(SCORING_ID, "class", "risk_score")
    )


def search_class_weight(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train one classifier per candidate class weight and save the one with the lowest validation cost.

    The search results and each candidate's validation scores are also written to `work_dir/model`.
    """
    search = training.search_class_weight(
        splitting.stratified_split(_read_raw_transactions(spark, data_dir), RAW_ID),
        RAW_ID,
    )
    with new_edition(spark, f"{resolve_work_dir(spark, work_dir)}/model") as path:
        search.model.write(spark, path)
        write_tables(
            spark,
            path,
            {
                "weight_search": search.results,
                "validation_scores": search.validation_scores,
            },
        )
    return search.results


def boosting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation log loss after each of the 100 boosting iterations."""
    return training.boosting_progress(
        splitting.stratified_split(_read_raw_transactions(spark, data_dir), RAW_ID),
        RAW_ID,
    )


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's payments with a classifier trained on all earlier weeks."""
    return training.rolling_backtest(_read_raw_transactions(spark, data_dir), RAW_ID)


def train_and_tune_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, tune, evaluate and save the classifier, and return each labelled payment's score and flag.

    Candidates are fitted on the training split, and the class weight and threshold are tuned on the validation split.
    The test split is held out for evaluation. The model, cost curve and test reports are saved in `work_dir/model`.
    """
    run = training.train_and_tune(
        _read_raw_transactions(spark, data_dir),
        RAW_ID,
        f"{resolve_work_dir(spark, work_dir)}/model",
    )
    best_params = {
        "pos_weight": lit(run.model.pos_weight),
        "threshold": lit(run.model.threshold),
    }
    return run.scores.drop("amount").withColumns(
        {**best_params, "flag_xgb": classifier_flag(run.model.threshold)}
    )


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw payments with an isolation forest fitted on legitimate payments, and flag the most anomalous."""
    scaler = FeatureScaler.fit(_read_labelled_transactions(spark, data_dir))
    vectors = anomalies.detector_input(
        _read_raw_transactions(spark, data_dir), RAW_ID, scaler, col("class") == 0
    )
    return isolation_scores(vectors, RAW_ID)


def _compute_lof_against_legit(
    rows: DataFrame, id_col: str, settings: outlier_factor.OutlierSettings
) -> DataFrame:
    is_legit = col("class") == 0
    vectors = anomalies.detector_input(
        rows, id_col, FeatureScaler.fit(rows.filter(is_legit)), is_legit
    )
    return outlier_factor.outlier_factors(vectors, id_col, settings)


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact local outlier factor of each row in the scoring file against the file's legitimate rows."""
    return _compute_lof_against_legit(
        _read_scoring_transactions(spark, data_dir), SCORING_ID, outlier_factor.EXACT
    ).drop("is_fit_row")


def approx_local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each raw payment's local outlier factor. Use when exact neighbour search is too expensive."""
    return _compute_lof_against_legit(
        _read_raw_transactions(spark, data_dir), RAW_ID, outlier_factor.APPROXIMATE
    )


def anomaly_ensemble_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tune the classifier, run both anomaly detectors on the rows it does not flag, and combine the flags.

    Detector outputs are written to `work_dir/anomalies`, along with the additional true and false positives they
    produce on the test split.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    run = training.train_and_tune(
        _read_raw_transactions(spark, data_dir), RAW_ID, f"{output_dir}/model"
    )
    predictions = anomalies.run_ensemble(
        run.rows, RAW_ID, run.model, f"{output_dir}/anomalies", run_time=RUN_TIME
    )
    return predictions.withColumn("threshold", lit(run.model.threshold)).select(
        RAW_ID,
        "class",
        "split",
        "risk_score",
        "threshold",
        "flag_xgb",
        *anomalies.DETECTOR_COLUMNS,
        "flag_ensemble",
    )


def score_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier, run the production scoring job with it and return the appended scores.

    Rows that match no fact, or match the same fact as another row, are written to `unplaced_scores`. The run's row
    counts are recorded in the `scoring_runs` table.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    TrainingSet.prepare(_read_raw_transactions(spark, data_dir), RAW_ID).fit().save(
        spark, f"{output_dir}/model"
    )
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir, FACTS, MODEL_SCORES)
    run = scoring.ScoringRun(DEPLOYED_VERSION, RUN_TIME)
    scoring_df = _read_scoring_transactions(spark, data_dir)
    scoring.score_batch(
        scoring_df,
        SCORING_ID,
        f"{output_dir}/model",
        warehouse,
        run,
        DEPLOYED_THRESHOLD,
    )
    return warehouse.snapshot().read_written(MODEL_SCORES).filter(run.owns_row())


def rescore_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rescore all stored payments with a newly trained model and return the new and previous scores.

    Features are built from the fact and dimension tables, so the original source files are not required.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    TrainingSet.prepare(_read_raw_transactions(spark, data_dir), RAW_ID).fit().save(
        spark, f"{output_dir}/model"
    )
    warehouse = open_seeded_warehouse(
        spark, data_dir, output_dir, AREAS, CUSTOMERS, FACTS, MODEL_SCORES
    )
    run = scoring.ScoringRun(DEPLOYED_VERSION, RUN_TIME)
    return scoring.rescore_facts(
        f"{output_dir}/model", warehouse, run, DEPLOYED_THRESHOLD
    )


def raw_to_investigation_queue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw payments to the investigation queue, starting with an empty warehouse.

    The stages are load, train, tune, score and export. A rerun with the same `work_dir` resumes at the first
    incomplete stage.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    queue = QueueWorkflow(
        _read_raw_transactions(spark, data_dir),
        warehouse,
        f"{output_dir}/model",
        f"{output_dir}/exports",
    ).run()
    return queue.select(
        "queue_rank",
        RAW_ID,
        "transaction_date",
        "customer_id",
        "geo_area_name",
        "amount",
        "risk_score",
        "expected_loss_aed",
    )
