"""Streaming payment jobs: fact loading, customer upserts, scoring and daily reporting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.config import COSTS, Costs
from riskloom.functions.decisions import classifier_flag, route
from riskloom.functions.money import with_risk_columns
from riskloom.models.classifier import RiskModel
from riskloom.reports.fraud_rates import aggregate_totals
from riskloom.streaming.runner import build_warehouse_writer
from riskloom.warehouse.daily_report import DAILY_TOTALS
from riskloom.warehouse.dimensions import upsert_customers
from riskloom.warehouse.loading import load_rows
from riskloom.warehouse.store import Transaction, Warehouse
from riskloom.warehouse.tables import CUSTOMERS


def load_facts(payments: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load valid payments with their areas and customers. Invalid rows go to `rejected_payments`."""
    return build_warehouse_writer(
        payments, warehouse, partial(load_rows, keep_newer=True)
    )


def maintain_customer_dimension(
    payments: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the customer dimension from the stream. Late rows never overwrite newer values."""
    attributes = payments.select(*CUSTOMERS.schema.names)
    return build_warehouse_writer(
        attributes, warehouse, partial(upsert_customers, keep_newer=True)
    )


def maintain_daily_report(facts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep the stored daily report current. State is one row per date, so no watermark is needed to drop late facts."""
    daily = aggregate_totals(
        with_risk_columns(facts, warehouse.costs), ["transaction_date"]
    )

    def publish(txn: Transaction, daily_totals: DataFrame) -> None:
        txn.replace(DAILY_TOTALS, daily_totals.hint("rebalance"))

    return build_warehouse_writer(daily, warehouse, publish).outputMode("complete")


def score_and_route(
    payments: DataFrame, model: RiskModel, costs: Costs = COSTS
) -> DataFrame:
    """Add `risk_score`, `flag_xgb` and `route` to the stream. Needs no state or shuffle and works with any sink."""
    decisions = {
        "flag_xgb": classifier_flag(model.threshold),
        "route": route(model.threshold, costs),
    }
    return model.score(payments).withColumns(decisions)
