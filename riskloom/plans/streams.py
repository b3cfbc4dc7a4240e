"""Streaming jobs. Each processes all available input in micro-batches, then stops and returns the result.

A job restarted with the same `work_dir` resumes from its checkpoint without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.money import RISK_COLUMNS
from riskloom.models.classifier import RiskModel, TrainingSet
from riskloom.plans.workspace import open_seeded_warehouse, resolve_work_dir
from riskloom.reports.payments import with_area
from riskloom.schemas import CUSTOMER, FACT_KEY, PAYMENT_KEY
from riskloom.sources.publishing import has_published_version
from riskloom.sources.tables import read_table
from riskloom.streaming import matching, payments, scores
from riskloom.streaming.runner import run_available_now, stream_table
from riskloom.warehouse.daily_report import read_daily_report
from riskloom.warehouse.loading import (
    with_delivery_columns,
    filter_to_payment_deliveries,
)
from riskloom.warehouse.tables import AREAS, CUSTOMERS, FACTS, MODEL_SCORES


def stream_load_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the payment stream exactly once, quarantine invalid rows and return the new facts."""
    job_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, job_dir, AREAS, CUSTOMERS, FACTS)
    payment_stream = stream_table(spark, data_dir, "raw_transactions", job_dir)
    run_available_now(
        payments.load_facts(payment_stream, warehouse), f"{job_dir}/checkpoint"
    )
    snapshot = warehouse.snapshot()
    raw_payments = with_delivery_columns(
        read_table(spark, data_dir, "raw_transactions")
    )
    return with_area(
        filter_to_payment_deliveries(snapshot.read_written(FACTS), raw_payments),
        snapshot.read(AREAS),
    ).select(
        "source_row_id",
        "transaction_id",
        "transaction_ts",
        "transaction_date",
        "customer_id",
        "geo_area_name",
        "amount",
        *RISK_COLUMNS,
    )


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert customers from the payment stream into the customer dimension."""
    job_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, job_dir, CUSTOMERS)
    payment_stream = stream_table(
        spark, data_dir, "raw_transactions", job_dir, CUSTOMERS.schema.names
    )
    run_available_now(
        payments.maintain_customer_dimension(payment_stream, warehouse),
        f"{job_dir}/checkpoint",
    )
    return warehouse.read(CUSTOMERS).select(
        *CUSTOMER.names, col("delivery_date").alias("last_delivery_date")
    )


def stream_daily_monitoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily fraud report from the fact stream, with no cutoff for late data."""
    job_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, job_dir)
    fact_stream = stream_table(
        spark,
        data_dir,
        "fact_transactions",
        job_dir,
        ["transaction_date", "amount", "class"],
    )
    run_available_now(
        payments.maintain_daily_report(fact_stream, warehouse), f"{job_dir}/checkpoint"
    )
    return read_daily_report(warehouse.snapshot())


def stream_merge_latest_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each payment's latest score from an unordered stream of new scores."""
    job_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, job_dir, FACTS, MODEL_SCORES)
    score_stream = stream_table(spark, data_dir, "incoming_scores", job_dir)
    run_available_now(
        scores.merge_latest_scores(score_stream, warehouse), f"{job_dir}/checkpoint"
    )
    return warehouse.read(scores.LATEST_SCORES)


def stream_investigation_queue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the investigation queue as new scores arrive and supersede older ones."""
    job_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, job_dir, FACTS, AREAS)
    score_stream = stream_table(spark, data_dir, "model_scores", job_dir)
    run_available_now(
        scores.maintain_queue(score_stream, warehouse), f"{job_dir}/checkpoint"
    )
    return warehouse.read(scores.LIVE_QUEUE).orderBy("queue_rank")


def stream_score_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the payment stream with a saved model, then approve, flag or route each payment to manual review."""
    job_dir = resolve_work_dir(spark, work_dir)
    if not has_published_version(spark, f"{job_dir}/model"):
        training_set = TrainingSet.prepare(
            read_table(spark, data_dir, "raw_transactions"), "source_row_id"
        )
        training_set.fit().save(spark, f"{job_dir}/model")
    model = RiskModel.load(spark, f"{job_dir}/model")
    scoring_stream = stream_table(spark, data_dir, "scoring_transactions", job_dir)
    decisions = payments.score_and_route(scoring_stream, model).select(
        "scoring_row_id", "class", "risk_score", "flag_xgb", "route"
    )
    run_available_now(
        decisions.writeStream.format("parquet").option("path", f"{job_dir}/decisions"),
        f"{job_dir}/checkpoint",
    )
    return spark.read.schema(decisions.schema).parquet(f"{job_dir}/decisions")


def stream_match_scoring_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match a stream of scoring rows to a stream of facts, regardless of arrival order."""
    job_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, job_dir)
    scoring_stream = stream_table(
        spark,
        data_dir,
        "scoring_transactions",
        job_dir,
        ["scoring_row_id", *PAYMENT_KEY],
    )
    fact_stream = stream_table(
        spark, data_dir, "fact_transactions", job_dir, [*FACT_KEY, *PAYMENT_KEY]
    )
    run_available_now(
        matching.match_streams(scoring_stream, fact_stream, warehouse),
        f"{job_dir}/checkpoint",
    )
    return warehouse.read(matching.MATCHES)
