"""Cost-aware fraud analytics for card payments. All paths may be on any file system that Spark reaches."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom import workflows
from riskloom.config import DEPLOYED_VERSION
from riskloom.models import anomalies, scoring, training
from riskloom.models.classifier import BOOSTING, Boosting
from riskloom.plans import find_jobs
from riskloom.reports import exports
from riskloom.schemas import FACT_ID
from riskloom.session import build_session, create_local_df
from riskloom.sources.database import Database
from riskloom.sources.payment_csv import read_payments
from riskloom.sources.publishing import publish_tables, read_published
from riskloom.warehouse import catalog, staging
from riskloom.warehouse.deletion import delete_facts
from riskloom.warehouse.store import Warehouse

Arguments = argparse.Namespace
CSV_ROW_ID = "line_id"


def create(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the warehouse's tables and views."""
    warehouse = Warehouse(spark, args.warehouse)
    catalog.create(warehouse, args.reset)
    if args.import_from:
        catalog.import_tables(warehouse, args.import_from)
    return catalog.build_inventory(warehouse)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage and load the CSV files that are new, and report each file's outcome."""
    warehouse = catalog.open_existing(spark, args.warehouse)
    workflows.ingest_csv_folder(warehouse, args.csv)
    return staging.build_file_report(warehouse.snapshot()).orderBy(
        "file_id", "file_name"
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and tune the classifier on CSV files, and save it with its evaluation."""
    run = training.train_and_tune(
        read_payments(spark, args.csv).rows,
        CSV_ROW_ID,
        args.model,
        Boosting(args.trees),
    )
    if args.anomalies:
        anomalies.run_ensemble(run.rows, CSV_ROW_ID, run.model, args.anomalies)
        if args.warehouse:
            warehouse = catalog.open_existing(spark, args.warehouse)
            anomalies.store_detector_outputs(
                warehouse, run.rows, CSV_ROW_ID, args.anomalies
            )
        return read_published(spark, args.anomalies, "test_classification_reports")
    return read_published(spark, args.model, "test_classification_report")


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score CSV files with a saved model, and append the scores to the warehouse, which may be a JDBC URL."""
    rows = read_payments(spark, args.csv).rows
    run = scoring.ScoringRun(args.version, args.run_time)
    if args.warehouse.startswith("jdbc:"):
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        database = Database(spark, args.warehouse, properties)
        return scoring.score_into_database(
            rows, CSV_ROW_ID, args.model, database, run, args.threshold
        ).counts
    warehouse = catalog.open_existing(spark, args.warehouse)
    return scoring.score_batch(
        rows, CSV_ROW_ID, args.model, warehouse, run, args.threshold
    )


def rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score every stored payment with a saved model, and count how its decisions differ from the previous ones."""
    warehouse = catalog.open_existing(spark, args.warehouse)
    run = scoring.ScoringRun(args.version, args.run_time)
    scores = scoring.rescore_facts(args.model, warehouse, run, args.threshold)
    return (
        scores.groupBy("previous_flag", "flag_xgb")
        .count()
        .orderBy("previous_flag", "flag_xgb")
    )


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the three reports as CSV, and build the chart data from them."""
    snapshot = catalog.open_existing(spark, args.warehouse).snapshot()
    views = catalog.build_views(snapshot)
    reports = {
        name: views[f"v_{name}"] for name in ("daily_monitoring", "expected_loss")
    }
    reports["investigation_queue"] = workflows.get_current_queue(snapshot)
    path = exports.export_reports(spark, f"{args.output}/reports", reports)
    charts = exports.chart_datasets(
        spark, f"{path}/daily_monitoring", f"{path}/expected_loss"
    )
    publish_tables(spark, f"{args.output}/charts", charts)
    return read_published(spark, f"{args.output}/charts", "top_segments")


def delete(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete the facts named in a Parquet table of requests, with their scores and alerts."""
    requests = spark.read.schema(FACT_ID).parquet(args.requests)
    return delete_facts(catalog.open_existing(spark, args.warehouse), requests)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the warehouse's tables and views."""
    return catalog.WarehouseReader(spark, args.warehouse).sql(args.query)


def jobs(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the ready-made jobs and what each is for."""
    purposes = [
        (name, function.__doc__.splitlines()[0])
        for name, function in find_jobs().items()
    ]
    return create_local_df(spark, purposes, "job string, purpose string")


def job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made jobs over a folder of Parquet tables."""
    function = find_jobs()[args.name]
    writes = "work_dir" in inspect.signature(function).parameters
    result = (
        function(spark, args.data_dir, args.work_dir)
        if writes
        else function(spark, args.data_dir)
    )
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[SparkSession, Arguments], DataFrame], *arguments: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for name in arguments:
            options.add_argument(name)
        options.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        return options

    options = command(create, "warehouse")
    options.add_argument("--reset", action="store_true", help="empty all tables first")
    options.add_argument(
        "--import-from",
        metavar="DATA_DIR",
        help="copy the stored tables of this folder in",
    )
    command(load, "csv", "warehouse")
    options = command(train, "csv", "model")
    options.add_argument("--trees", type=int, default=BOOSTING.n_trees)
    options.add_argument(
        "--anomalies",
        metavar="FOLDER",
        help="also run the anomaly detectors, and report there",
    )
    options.add_argument(
        "--warehouse",
        help="with --anomalies: store the detectors' outputs in this warehouse",
    )
    scoring_options = [
        command(score, "csv", "model", "warehouse"),
        command(rescore, "model", "warehouse"),
    ]
    scoring_options[0].add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="JSON with user and password",
    )
    for options in scoring_options:
        options.add_argument(
            "--threshold", type=float, help="default: the one saved with the model"
        )
        options.add_argument("--version", default=DEPLOYED_VERSION)
        options.add_argument(
            "--run-time",
            type=_instant,
            default=datetime.now(timezone.utc),
            help="repeat it to restart; default: now",
        )
    command(export, "warehouse", "output")
    command(delete, "requests", "warehouse")
    command(sql, "warehouse", "query")
    command(jobs).set_defaults(rows=len(find_jobs()))
    options = command(job)
    options.add_argument(
        "name",
        choices=sorted(find_jobs()),
        metavar="name",
        help="see the command `jobs`",
    )
    options.add_argument("data_dir")
    options.add_argument(
        "--work-dir",
        metavar="FOLDER",
        help="where the job keeps its warehouse, model and reports",
    )
    options.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.action(spark, args).show(args.rows, truncate=False)
