"""Create the warehouse, import existing tables, and register its tables and views for SQL queries."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from riskloom.reports import fraud_rates, loss, queue
from riskloom.schemas import MONEY_SUM, PAYMENT
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_table, table_path
from riskloom.warehouse.bridge import DATES_CONSISTENT_MARKER, select_bridge_columns
from riskloom.warehouse.store import Snapshot, Table, Transaction, Warehouse
from riskloom.warehouse.tables import (
    AREAS,
    CUSTOMERS,
    FACTS,
    MODEL_SCORES,
    STAGING,
    STAR_SCHEMA,
    STORED_TABLES,
)

# Views that share a scan or shuffle with another relation.
_QUERY_GROUP_BY_RELATION = {
    "v_scoring_bridge": FACTS.name,
    "v_expected_loss": "v_latest_model_score",
    "v_investigation_queue": "v_latest_model_score",
}


def create(warehouse: Warehouse, reset: bool = False) -> None:
    """Create any missing tables. With `reset`, drop all tables and progress markers first."""
    with warehouse.transaction() as txn:
        if reset:
            txn.tables = {name: {"folders": []} for name in txn.tables}
            txn.marks.clear()
        for table in STAR_SCHEMA:
            txn.create(table)


def open_existing(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at `root`. Raises if none exists, so a mistyped path isn't treated as an empty warehouse."""
    warehouse = Warehouse(spark, root)
    if not warehouse.snapshot().tables:
        raise FileNotFoundError(f"no warehouse has been created in {root}")
    return warehouse


def import_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[Table] = STORED_TABLES
) -> None:
    """Copy tables from `data_dir` into the warehouse, skipping non-empty or already imported ones to avoid duplicates."""
    spark = warehouse.spark
    with warehouse.transaction() as txn:
        pending = [
            table
            for table in tables
            if not txn.holds_files(table) and _import_marker(table) not in txn.marks
        ]
        copy_tasks = [
            partial(txn.append, table, read_table(spark, data_dir, table.name))
            for table in pending
        ]
        run_concurrently(spark, copy_tasks)
        for table in pending:
            _record_import(txn, table)


def link_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[Table] = STORED_TABLES
) -> None:
    """Like `import_tables`, but reference the source files in place. Only later changes are written."""
    with warehouse.transaction() as txn:
        for table in tables:
            if not txn.holds_files(table) and _import_marker(table) not in txn.marks:
                txn.link(table, table_path(data_dir, table.name))
                _record_import(txn, table)


def _record_import(txn: Transaction, table: Table) -> None:
    txn.marks[_import_marker(table)] = True
    if table is FACTS:
        txn.marks.pop(DATES_CONSISTENT_MARKER, None)


def _import_marker(table: Table) -> str:
    """Return the marker key that prevents a repeated import from restoring deleted rows."""
    return f"imported {table.name}"


def build_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    facts, areas, customers, scores = map(
        snapshot.read, (FACTS, AREAS, CUSTOMERS, MODEL_SCORES)
    )
    losses = loss.expected_loss(facts, areas, scores)
    return {
        "v_fraud_rate_by_geo": fraud_rates.summarise_by_area(facts, areas),
        "v_fraud_rate_by_controls": fraud_rates.summarise_by_controls(facts),
        "v_daily_monitoring": fraud_rates.summarise_by_day(facts),
        "v_customer_risk_profile": fraud_rates.summarise_by_customer(facts, customers),
        "v_latest_model_score": loss.latest_scores(facts, scores),
        "v_expected_loss": losses,
        "v_investigation_queue": queue.investigation_queue(losses),
        "v_scoring_bridge": select_bridge_columns(facts),
    }


def group_relations_by_query(names: Iterable[str]) -> list[tuple[str, ...]]:
    """Group relations that are cheaper to compute in a single query. Separate groups share no work."""
    groups = {}
    for name in names:
        groups.setdefault(_QUERY_GROUP_BY_RELATION.get(name, name), []).append(name)
    return [tuple(group) for group in groups.values()]


def register(warehouse: Warehouse) -> dict[str, str]:
    """Register the seven tables and eight views as temp views, and return a mapping of name to kind.

    They are refreshed on every commit by this application. Use `WarehouseReader` to also see other applications' commits.
    """
    warehouse.follow(_register_relations)
    return _register_relations(warehouse)


def _register_relations(warehouse: Warehouse) -> dict[str, str]:
    snapshot = warehouse.snapshot()
    tables = {table.name: snapshot.read(table) for table in STAR_SCHEMA}
    tables[STAGING.name] = tables[STAGING.name].select(*PAYMENT.names)
    relations_by_kind = {"table": tables, "view": build_views(snapshot)}
    for relations in relations_by_kind.values():
        for name, df in relations.items():
            df.createOrReplaceTempView(name)
    return {
        name: kind
        for kind, relations in relations_by_kind.items()
        for name in relations
    }


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return `kind` and `n_rows` per `relation_name`, counted from the registered temp views."""
    counts = [
        warehouse.spark.table(name).agg(
            lit(name).alias("relation_name"),
            lit(kind).alias("kind"),
            count("*").alias("n_rows"),
        )
        for name, kind in register(warehouse).items()
    ]
    return reduce(DataFrame.union, counts)


class WarehouseReader:
    """SQL interface to the warehouse at `root`. Each query sees all prior commits from any application."""

    def __init__(self, spark: SparkSession, root: str):
        # A separate session avoids temp view name collisions with other warehouses.
        self._warehouse = open_existing(spark.newSession(), root)
        self._version, self._kinds = 0, {}

    def relations(self) -> dict[str, str]:
        """Return the name and kind of each table and view, re-registering them if the warehouse has changed."""
        version = self._warehouse.version()
        if version != self._version:
            self._version, self._kinds = version, _register_relations(self._warehouse)
        return self._kinds

    def sql(self, query: str) -> DataFrame:
        self.relations()
        return self._warehouse.spark.sql(query)

    def control_totals(self, *names: str) -> DataFrame:
        """Return `n_rows`, `total_amount` and `total_score` per `relation_name`, for reconciling warehouse states.

        Defaults to all tables and views if no `names` are given.
        """

        def compute_totals(name: str) -> DataFrame:
            df = self.sql(f"TABLE {name}")

            def sum_first_available(*candidates: str) -> Column:
                return next(
                    (F.sum(column) for column in candidates if column in df.columns),
                    lit(None),
                )

            return df.agg(
                lit(name).alias("relation_name"),
                count("*").alias("n_rows"),
                sum_first_available("amount", "total_amount")
                .cast(MONEY_SUM)
                .alias("total_amount"),
                sum_first_available("risk_score").cast("double").alias("total_score"),
            )

        return reduce(DataFrame.union, map(compute_totals, names or self.relations()))
