"""Materialized daily report, updated incrementally without rescanning the fact table.

Only exact, additive counts and sums are stored. Rates and rounded amounts are derived on read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.functions.event_time import with_event_time
from riskloom.functions.money import with_risk_columns
from riskloom.reports.fraud_rates import (
    TOTAL_COLUMNS,
    merge_totals,
    compute_daily_measures,
    aggregate_totals,
)
from riskloom.schemas import BIGINT, DATE, MONEY_SUM, build_schema
from riskloom.session import checkpoint, run_concurrently
from riskloom.warehouse.loading import (
    RECEIVED_ROWS,
    with_delivery_columns,
    exclude_processed_rows,
)
from riskloom.warehouse.rules import is_loadable
from riskloom.warehouse.store import Snapshot, Table, Warehouse
from riskloom.warehouse.tables import FACTS

DAILY_TOTALS = Table(
    "daily_totals",
    build_schema(
        transaction_date=DATE,
        n_tx=BIGINT,
        n_fraud=BIGINT,
        amount_sum=MONEY_SUM,
        fraud_sum=MONEY_SUM,
    ),
)
# Increments per delivery and transaction date, and the keys of rows already included in the report.
DAILY_ADDITIONS = Table(
    "daily_additions", build_schema(DAILY_TOTALS.schema, delivery_date=DATE)
)
REPORTED_ROWS = Table("reported_rows", RECEIVED_ROWS.schema)


def read_daily_report(snapshot: Snapshot) -> DataFrame:
    return compute_daily_measures(snapshot.read(DAILY_TOTALS))


def read_restatements(snapshot: Snapshot) -> DataFrame:
    """Return each date's totals as of each delivery that changed them, with the number of new payments in `n_added`."""
    increments = merge_totals(
        snapshot.read(DAILY_ADDITIONS), ["delivery_date", "transaction_date"]
    )
    final_totals = snapshot.read(DAILY_TOTALS).withColumnsRenamed(
        {name: f"final_{name}" for name in TOTAL_COLUMNS}
    )
    latest_first = Window.partitionBy("transaction_date").orderBy(desc("delivery_date"))
    as_of_totals = {
        name: col(f"final_{name}") - F.sum(name).over(latest_first) + col(name)
        for name in TOTAL_COLUMNS
    }
    return increments.join(final_totals, "transaction_date").withColumns(
        {"n_added": col("n_tx"), **as_of_totals}
    )


def rebuild_daily_report(warehouse: Warehouse) -> None:
    """Recompute the report from the full fact table and reset its restatement history."""
    with warehouse.transaction() as txn:
        txn.replace(
            DAILY_TOTALS, aggregate_totals(txn.read(FACTS), ["transaction_date"])
        )
        txn.replace(
            REPORTED_ROWS, txn.read_written(FACTS).filter("delivery_id IS NOT NULL")
        )
        txn.truncate(DAILY_ADDITIONS)


def merge_deliveries(warehouse: Warehouse, payments: DataFrame) -> None:
    """Merge loadable payments that aren't in the report yet, including new rows from partially received deliveries."""
    with warehouse.transaction() as txn:
        loadable = with_delivery_columns(
            payments.filter(is_loadable(warehouse.time_origin))
        )
        new_rows = with_event_time(
            exclude_processed_rows(loadable, txn.read(REPORTED_ROWS)),
            warehouse.time_origin,
        )
        increments = checkpoint(
            aggregate_totals(
                with_risk_columns(new_rows, warehouse.costs),
                ["delivery_date", "transaction_date"],
            )
        )
        if increments.isEmpty():
            return
        merged = merge_totals(
            txn.read(DAILY_TOTALS).unionByName(increments.drop("delivery_date")),
            ["transaction_date"],
        )
        run_concurrently(
            txn.spark,
            [
                lambda: txn.append(REPORTED_ROWS, new_rows),
                lambda: txn.append(DAILY_ADDITIONS, increments),
                lambda: txn.replace(DAILY_TOTALS, merged),
            ],
        )
