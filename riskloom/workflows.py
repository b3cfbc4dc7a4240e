"""End-to-end workflows, each with a single idempotent entry point that is safe to rerun after a failure."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from riskloom.config import REVIEW_QUEUE_SIZE
from riskloom.models.classifier import BOOSTING, Boosting, RiskModel
from riskloom.models.scoring import ScoringRun, store_scores
from riskloom.models.training import train_and_tune
from riskloom.reports import fraud_rates
from riskloom.reports.exports import export_reports
from riskloom.reports.loss import get_top_loss_candidates
from riskloom.reports.queue import investigation_queue
from riskloom.schemas import FACT_KEY
from riskloom.warehouse import catalog, staging
from riskloom.warehouse.loading import (
    SOURCE_ROW_KEY,
    with_delivery_columns,
    write_deliveries,
)
from riskloom.warehouse.store import Snapshot, Transaction, Warehouse
from riskloom.warehouse.tables import AREAS, FACTS, MODEL_SCORES


def ingest_csv_folder(warehouse: Warehouse, csv_folder: str) -> DataFrame:
    """Stage and load new files from `csv_folder`, then return the daily report.

    `n_new` counts each day's facts loaded from deliveries, excluding imported ones. Use `staging.build_file_report`
    to see which files were rejected and where they failed.
    """
    catalog.create(warehouse)
    staging.stage_files(warehouse, csv_folder)
    staging.load_staged(warehouse)
    totals_df = fraud_rates.aggregate_totals(
        warehouse.read(FACTS), ["transaction_date"], count("delivery_id").alias("n_new")
    )
    return fraud_rates.compute_daily_measures(totals_df, "n_new")


def get_current_queue(
    snapshot: Snapshot, tie_break: str = "transaction_id"
) -> DataFrame:
    """Return the rows of `v_investigation_queue`, computed from only the payments large enough to qualify."""
    table_dfs = map(snapshot.read, (FACTS, AREAS, MODEL_SCORES))
    losses_df = get_top_loss_candidates(
        *table_dfs, REVIEW_QUEUE_SIZE, "source_row_id", costs=snapshot.warehouse.costs
    )
    return investigation_queue(losses_df, tie_break=tie_break)


@dataclass(frozen=True)
class QueueWorkflow:
    """Build the investigation queue from raw payments: load, train and tune, score, export.

    Each stage commits a completion marker atomically with its data. Rerunning with the same `name` resumes at the
    first incomplete stage; a new `name` loads any new data and retrains the model.
    """

    payments: DataFrame
    warehouse: Warehouse
    model_folder: str
    export_folder: str
    name: str = "first run"
    boosting: Boosting = BOOSTING

    def run(self) -> DataFrame:
        """Run the remaining stages and return the queue."""
        catalog.create(self.warehouse)
        stages: list[Callable[[Transaction], None]] = [
            self.load,
            self.train,
            self.score,
            self.export,
        ]
        for stage in stages:
            with self.warehouse.transaction() as txn:
                completion_marker = f"{self.name} finished {stage.__name__}"
                if completion_marker not in txn.marks:
                    stage(txn)
                    txn.marks[completion_marker] = True
        return self.queue(self.warehouse.snapshot())

    def load(self, txn: Transaction) -> None:
        write_deliveries(txn, with_delivery_columns(self.payments))

    def train(self, txn: Transaction) -> None:
        train_and_tune(
            self.payments,
            "source_row_id",
            self.model_folder,
            self.boosting,
            costs=txn.warehouse.costs,
        )

    def score(self, txn: Transaction) -> None:
        """Score each fact from its raw source row, because the fact table lacks some model features."""
        model = RiskModel.load(txn.spark, self.model_folder)
        scores_df = model.score(with_delivery_columns(self.payments)).select(
            *SOURCE_ROW_KEY, "risk_score"
        )
        scored_facts_df = (
            txn.read_written(FACTS)
            .select(*FACT_KEY, *SOURCE_ROW_KEY)
            .join(scores_df, SOURCE_ROW_KEY)
        )
        store_scores(txn, scored_facts_df, ScoringRun(), model.threshold)

    def export(self, txn: Transaction) -> None:
        daily_df = fraud_rates.summarise_by_day(txn.read(FACTS))
        reports = {"investigation_queue": self.queue(txn), "daily_monitoring": daily_df}
        export_reports(txn.spark, self.export_folder, reports)

    @staticmethod
    def queue(snapshot: Snapshot) -> DataFrame:
        """Return the queue, breaking ties by `source_row_id`, which unlike a surrogate id is stable across runs."""
        return get_current_queue(snapshot, tie_break="source_row_id")
