"""Jobs for data quality checks, fact matching, history table appends and cascading deletes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from riskloom.operators import history, integrity
from riskloom.plans.workspace import RUN_TIME, open_seeded_warehouse, resolve_work_dir
from riskloom.schemas import FACT_KEY, SCORE_KEY
from riskloom.sources.publishing import publish_tables
from riskloom.sources.tables import read_table
from riskloom.warehouse import alerts, bridge, catalog, rules, score_runs
from riskloom.warehouse.deletion import delete_facts
from riskloom.warehouse.tables import ALERTS, ANOMALY_SCORES, FACTS, MODEL_SCORES


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null and domain constraint in incoming payments, scores and alerts."""
    payment_domains = rules.payment_domains()
    score_domains = rules.score_domains()
    constraints_by_table = {
        "raw_transactions": (
            [*payment_domains, "time_seconds", "geo_area", "customer_id"],
            payment_domains,
        ),
        "incoming_scores": ([*score_domains, *FACT_KEY], score_domains),
        "incoming_alerts": (rules.ALERT_REQUIRED_COLUMNS, rules.alert_domains()),
    }
    violation_counts = [
        integrity.count_violations(
            read_table(spark, data_dir, name), required_columns, domains
        ).select(lit(name).alias("table_name"), "*")
        for name, (required_columns, domains) in constraints_by_table.items()
    ]
    return reduce(DataFrame.union, violation_counts)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming score keys that are duplicated in the input or already stored."""
    incoming = read_table(spark, data_dir, "incoming_scores")
    existing = read_table(spark, data_dir, "model_scores")
    n_scores = count_distinct("risk_score").alias("n_distinct_scores")
    return integrity.find_duplicate_keys(
        incoming,
        history.filter_to_incoming_runs(existing, incoming),
        SCORE_KEY,
        n_scores,
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and incoming rows that reference a missing customer, area or fact."""
    fact_child_tables = (
        "model_scores",
        "anomaly_scores",
        "alerts",
        "incoming_scores",
        "incoming_alerts",
    )
    foreign_keys = [
        ("fact_transactions", "dim_customer", ["customer_id"]),
        ("fact_transactions", "dim_geo_area", ["geo_area_id"]),
        ("raw_transactions", "dim_customer", ["customer_id"]),
        ("raw_transactions", "dim_geo_area", ["geo_area_name"]),
        *((child, "fact_transactions", FACT_KEY) for child in fact_child_tables),
    ]

    def check_foreign_key(child: str, parent: str, join_keys: list[str]) -> DataFrame:
        child_df = read_table(spark, data_dir, child).withColumnRenamed(
            "geo_area", "geo_area_name"
        )
        orphan_counts = integrity.count_orphans(
            child_df, read_table(spark, data_dir, parent), join_keys
        )
        return orphan_counts.select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )

    return reduce(
        DataFrame.union,
        (check_foreign_key(*foreign_key) for foreign_key in foreign_keys),
    )


def scoring_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact columns that scoring jobs use to look up transaction ids."""
    return bridge.select_bridge_columns(
        read_table(spark, data_dir, "fact_transactions")
    )


def attach_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scoring file to the facts on time, customer and amount."""
    scoring_df = read_table(spark, data_dir, "scoring_transactions")
    facts = read_table(spark, data_dir, "fact_transactions")
    return bridge.match_rows(scoring_df, facts, "scoring_row_id")


def scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows and ambiguous matches when joining the scoring file to the facts."""
    scoring_df = read_table(spark, data_dir, "scoring_transactions")
    facts = read_table(spark, data_dir, "fact_transactions")
    return bridge.audit_matches(scoring_df, facts)


def append_model_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each incoming scoring run atomically to the score history and return the new rows.

    A run is rejected if it contains an invalid score, an unknown fact, or a duplicate or already stored key.
    Violation counts per run are recorded in the `score_run_verdicts` table.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir, FACTS, MODEL_SCORES)
    return score_runs.append_model_scores(
        warehouse, read_table(spark, data_dir, "incoming_scores")
    )


def append_anomaly_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each incoming detector run atomically to the anomaly history and return the new rows."""
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir, FACTS, ANOMALY_SCORES)
    return score_runs.append_anomaly_scores(
        warehouse, read_table(spark, data_dir, "incoming_scores")
    )


def score_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the score append and return each run's acceptance status and violation counts."""
    incoming, facts, existing = (
        read_table(spark, data_dir, name)
        for name in ("incoming_scores", "fact_transactions", "model_scores")
    )
    return score_runs.judge_runs(incoming, rules.has_valid_score(), facts, existing)


def append_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate incoming alerts, apply defaults, append them with new ids and return each request's outcome.

    Requests are validated independently. Rejected requests are written to `refused_alerts` with the reason.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir, FACTS, ALERTS)
    return alerts.append_alerts(
        warehouse, read_table(spark, data_dir, "incoming_alerts"), RUN_TIME
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete the requested facts and their scores and alerts from a warehouse copy, and count the remaining rows.

    Requests must match on both id and date. Deleted row counts per table are written to `work_dir/reports`.
    """
    tables_by_metric = {
        "n_facts": FACTS,
        "n_model_scores": MODEL_SCORES,
        "n_anomaly_scores": ANOMALY_SCORES,
        "n_alerts": ALERTS,
    }
    output_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    catalog.import_tables(warehouse, data_dir, list(tables_by_metric.values()))
    deleted_counts = delete_facts(
        warehouse, read_table(spark, data_dir, "deletion_requests")
    )
    publish_tables(spark, f"{output_dir}/reports", {"deleted_rows": deleted_counts})

    snapshot = warehouse.snapshot()
    remaining = [
        snapshot.read(table).select(*FACT_KEY, lit(name).alias("counted_as"))
        for name, table in tables_by_metric.items()
    ]
    count_exprs = [
        count_if(col("counted_as") == name).alias(name) for name in tables_by_metric
    ]
    return reduce(DataFrame.union, remaining).groupBy(*FACT_KEY).agg(*count_exprs)
