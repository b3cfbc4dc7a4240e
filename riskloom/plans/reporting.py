"""Jobs for monitoring reports, expected loss and the investigation queue."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from riskloom.config import REVIEW_QUEUE_SIZE
from riskloom.functions.money import RISK_COLUMNS, sum_money
from riskloom.operators.integrity import with_exists_flag
from riskloom.plans.workspace import resolve_work_dir
from riskloom.reports import exports, fraud_rates, loss, payments, queue
from riskloom.schemas import CUSTOMER, FACT_KEY
from riskloom.sources.publishing import publish_tables, read_published
from riskloom.sources.report_csv import read_report
from riskloom.sources.tables import read_facts, read_table


def fraud_rate_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment volume and fraud rate per area, ordered by descending fraud rate."""
    return fraud_rates.summarise_by_area(
        read_facts(spark, data_dir), read_table(spark, data_dir, "dim_geo_area")
    )


def fraud_rate_by_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per combination of payment type, 3-D Secure and tokenization."""
    return fraud_rates.summarise_by_controls(read_facts(spark, data_dir))


def daily_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts, fraud counts and amounts per day."""
    return fraud_rates.summarise_by_day(read_facts(spark, data_dir))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's fraud rate, spending and high-value payment count."""
    return fraud_rates.summarise_by_customer(
        read_facts(spark, data_dir), read_table(spark, data_dir, "dim_customer")
    )


def riskiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 customers with the highest fraud rate."""
    return fraud_rates.get_riskiest_customers(
        read_facts(spark, data_dir), read_table(spark, data_dir, "dim_customer")
    )


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into one row per payment for analysis."""
    areas = read_table(spark, data_dir, "dim_geo_area")
    customers = read_table(spark, data_dir, "dim_customer")
    return payments.with_dimensions(
        read_facts(spark, data_dir), areas, customers
    ).select(
        *FACT_KEY,
        "transaction_ts",
        *CUSTOMER.names,
        *loss.SEGMENT_COLUMNS,
        "amount",
        *RISK_COLUMNS,
    )


def latest_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each payment across all model versions."""
    return loss.latest_scores(
        read_facts(spark, data_dir), read_table(spark, data_dir, "model_scores")
    )


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored payment's expected loss: its latest risk score times `cost_if_fraud`."""
    areas = read_table(spark, data_dir, "dim_geo_area")
    scores = read_table(spark, data_dir, "model_scores")
    return loss.expected_loss(read_facts(spark, data_dir), areas, scores)


def _read_top_loss_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_table(spark, data_dir, "dim_geo_area")
    scores = read_table(spark, data_dir, "model_scores")
    return loss.get_top_loss_candidates(
        read_facts(spark, data_dir), areas, scores, REVIEW_QUEUE_SIZE
    )


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 payments with the highest expected loss.

    Ranking by expected loss directs analysts to the largest financial exposure, which may not have the highest score.
    """
    return queue.investigation_queue(_read_top_loss_candidates(spark, data_dir))


def route_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route high-value payments to manual review and all others by the classifier's prediction."""
    return loss.route_transactions(
        read_facts(spark, data_dir), read_table(spark, data_dir, "model_scores")
    )


def top_loss_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 segments (area, payment type and controls) with the highest total expected loss."""
    return loss.top_segments(expected_loss(spark, data_dir))


def top_loss_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 payments with the highest expected loss, with chart labels."""
    return loss.top_transactions(_read_top_loss_candidates(spark, data_dir))


def expected_loss_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of expected loss with 70 equal-width bins."""
    return loss.loss_histogram(expected_loss(spark, data_dir))


def queue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a queue snapshot as of each scoring run, with each payment's current and previous rank."""
    return queue.queue_history(
        read_facts(spark, data_dir), read_table(spark, data_dir, "model_scores")
    )


def queue_case_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each queued payment with customer history, alerts and anomaly flags."""
    context_dfs = (
        read_table(spark, data_dir, name)
        for name in ("dim_customer", "anomaly_scores", "alerts")
    )
    return queue.case_context(
        _read_top_loss_candidates(spark, data_dir),
        read_facts(spark, data_dir),
        *context_dfs,
    )


def queue_capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud captured at each queue size, ranking by expected loss or by risk score alone."""
    return queue.capture_curve(
        read_facts(spark, data_dir), read_table(spark, data_dir, "model_scores")
    )


def expected_vs_realised_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score coverage, expected loss and realised loss per day and area."""
    areas = read_table(spark, data_dir, "dim_geo_area")
    scores = read_table(spark, data_dir, "model_scores")
    return loss.compare_expected_and_realised(
        read_facts(spark, data_dir), areas, scores
    )


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frauds among alerted payments, and those the classifier missed, per alert type and severity."""
    alerts = read_table(spark, data_dir, "alerts")
    scores = read_table(spark, data_dir, "model_scores")
    return loss.alert_outcomes(alerts, read_facts(spark, data_dir), scores)


def export_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export three reports as CSV, read them back and return control totals per report and day.

    Totals are computed from the written files so they can verify the export's integrity. Replaces any previous
    export in `work_dir/exports`.
    """
    reports = {
        "daily_monitoring": daily_monitoring(spark, data_dir),
        "expected_loss": expected_loss(spark, data_dir),
        "investigation_queue": investigation_queue(spark, data_dir),
    }
    export_path = exports.export_reports(
        spark, f"{resolve_work_dir(spark, work_dir)}/exports", reports
    )
    exported_reports = {
        name: read_report(spark, f"{export_path}/{name}", df.schema).withColumn(
            "report_name", lit(name)
        )
        for name, df in reports.items()
    }

    group_keys = ["report_name", "transaction_date"]
    daily_grouped = exported_reports.pop("daily_monitoring").groupBy(*group_keys)
    payment_dfs = (
        df.select(*group_keys, "geo_area_name", "amount", "expected_loss_aed")
        for df in exported_reports.values()
    )
    area_totals = (
        reduce(DataFrame.union, payment_dfs)
        .groupBy(*group_keys, "geo_area_name")
        .agg(
            count("*").alias("n"),
            sum_money("amount").alias("amount"),
            F.sum("expected_loss_aed").alias("loss"),
        )
    )
    payment_report_totals = (
        with_exists_flag(
            area_totals,
            read_table(spark, data_dir, "dim_geo_area"),
            ["geo_area_name"],
            "is_known",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            sum_money("amount").alias("total_amount"),
            F.sum("loss").alias("total_expected_loss"),
            expr("sum(if(is_known, n, 0))").alias("n_known_areas"),
        )
    )
    daily_report_totals = daily_grouped.agg(
        count("*").alias("n_rows"), sum_money("total_amount").alias("total_amount")
    )
    return payment_report_totals.unionByName(
        daily_report_totals, allowMissingColumns=True
    )


def build_chart_datasets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export two reports as CSV, then build and publish the four monitoring chart datasets from those exports."""
    job_dir = resolve_work_dir(spark, work_dir)
    reports = {
        "daily_monitoring": daily_monitoring(spark, data_dir),
        "expected_loss": expected_loss(spark, data_dir),
    }
    export_path = exports.export_reports(spark, f"{job_dir}/exports", reports)
    charts = exports.chart_datasets(
        spark, f"{export_path}/daily_monitoring", f"{export_path}/expected_loss"
    )
    publish_tables(spark, f"{job_dir}/charts", charts)
    published_charts = {
        name: read_published(spark, f"{job_dir}/charts", name) for name in charts
    }
    return exports.stack_charts(published_charts).drop("value_text")
