"""Jobs that create the warehouse and load raw payments into it."""

from collections import defaultdict
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from riskloom.functions.money import RISK_COLUMNS
from riskloom.operators.integrity import with_exists_flag
from riskloom.operators.ranking import number_rows
from riskloom.plans import integrity
from riskloom.plans.workspace import open_seeded_warehouse, resolve_work_dir
from riskloom.reports.fraud_rates import base_measures
from riskloom.reports.loss import SEGMENT_COLUMNS
from riskloom.reports.payments import with_dimensions
from riskloom.schemas import CUSTOMER
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.publishing import publish_tables
from riskloom.sources.tables import read_table
from riskloom.warehouse import catalog, daily_report, dimensions, loading, rules
from riskloom.warehouse.tables import AREAS, CUSTOMERS, FACTS, STAGING


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def create_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create the seven tables and eight views, import the existing data and return row counts per relation.

    All relations can then be queried by name in the session. The job is idempotent: reruns preserve existing data.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir)
    catalog.import_tables(warehouse, data_dir)
    return catalog.build_inventory(warehouse)


def load_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each daily delivery atomically and return the new facts joined to their dimensions.

    Rows missing a customer, amount, class or area are dropped. Any other violation rejects the whole delivery. The
    `deliveries` table records each delivery's status and dropped row count. Facts from other deliveries are excluded
    from the result.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, work_dir, AREAS, CUSTOMERS, FACTS
    )
    payments = loading.with_delivery_columns(_read_raw_transactions(spark, data_dir))
    loading.load_deliveries(warehouse, payments)
    snapshot = warehouse.snapshot()
    loaded = loading.filter_to_payment_deliveries(
        snapshot.read_written(FACTS), payments
    )
    return with_dimensions(
        loaded, snapshot.read(AREAS), snapshot.read(CUSTOMERS)
    ).select(
        "source_row_id",
        "transaction_id",
        "transaction_ts",
        "transaction_date",
        *CUSTOMER.names,
        *SEGMENT_COLUMNS,
        "amount",
        *RISK_COLUMNS,
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Test failure recovery: interrupt a load, resume it, rerun it and report each delivery's outcome.

    Fact counts come from the written table, so the report verifies that no rows were lost or duplicated.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, work_dir, AREAS, CUSTOMERS, FACTS
    )
    payments = loading.with_delivery_columns(_read_raw_transactions(spark, data_dir))
    accepted_id = when(col("status") == "loaded", col("delivery_id"))
    n_rows, last_accepted_id = (
        loading.validate_deliveries(payments)
        .agg(F.sum("n_rows"), F.max(accepted_id))
        .first()
    )

    def fail_on_last_accepted_delivery(validation_results: DataFrame) -> None:
        """Simulate a killed job, leaving the files for a batch of deliveries written but uncommitted."""
        if not validation_results.filter(
            col("delivery_id") == last_accepted_id
        ).isEmpty():
            raise InterruptedError

    with suppress(InterruptedError):
        loading.load_deliveries(
            warehouse, payments, (n_rows or 0) // 2 + 1, fail_on_last_accepted_delivery
        )
    loading.load_deliveries(warehouse, payments)
    loading.load_deliveries(warehouse, payments)
    report = loading.build_delivery_report(warehouse.snapshot())
    return report.withColumn("delivery_id", to_date("delivery_id")).withColumnRenamed(
        "delivery_id", "delivery_date"
    )


def load_dim_geo(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new area names from incoming payments into the area dimension, preserving existing ids."""
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir)
    catalog.import_tables(warehouse, data_dir, [AREAS])
    existing_areas = warehouse.read(AREAS)
    with warehouse.transaction() as txn:
        dimensions.add_areas(txn, _read_raw_transactions(spark, data_dir))
    current_areas = with_exists_flag(
        warehouse.read(AREAS), existing_areas, ["geo_area_id"], "was_stored"
    )
    return current_areas.selectExpr(
        "geo_area_name", "geo_area_id", "NOT was_stored AS is_new"
    )


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid attributes into the customer dimension and return each customer's change type.

    Rows with a customer id but invalid attributes are quarantined in `invalid_customer_rows`.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir, CUSTOMERS)
    attributes = struct("customer_type", "age")
    existing_customers = warehouse.read(CUSTOMERS).select(
        "customer_id", attributes.alias("before")
    )
    with warehouse.transaction() as txn:
        dimensions.quarantine_invalid_customers(
            txn, _read_raw_transactions(spark, data_dir)
        )
        dimensions.upsert_customers(txn, _read_raw_transactions(spark, data_dir))
    change_kind = when(col("before").isNull(), "inserted").when(
        col("before") == attributes, "unchanged"
    )
    current_customers = warehouse.read(CUSTOMERS).join(
        existing_customers, "customer_id", "left"
    )
    return current_customers.select(
        *CUSTOMER.names, change_kind.otherwise("updated").alias("change_kind")
    )


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting types or ages within a delivery. Any conflict rejects that delivery."""
    return dimensions.find_attribute_conflicts(_read_raw_transactions(spark, data_dir))


def load_facts_with_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid payments, quarantine the rest and return each row's outcome from the written tables.

    Use this when one invalid row should not block a whole delivery. Rejected rows are stored unchanged in
    `rejected_payments`, and counts by reason are written to `work_dir/reports`.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(
        spark, data_dir, output_dir, AREAS, CUSTOMERS, FACTS
    )
    payments = _read_raw_transactions(spark, data_dir)
    loading.load_with_quarantine(warehouse, payments)
    snapshot = warehouse.snapshot()
    publish_tables(
        spark,
        f"{output_dir}/reports",
        {"rejections": loading.build_rejection_report(snapshot)},
    )
    loaded = snapshot.read_written(FACTS).selectExpr(
        *loading.SOURCE_ROW_KEY,
        "'loaded' AS outcome",
        "transaction_ts",
        "transaction_date",
        "cost_if_fraud",
    )
    rejected = loading.with_delivery_columns(snapshot.read(loading.REJECTED_PAYMENTS))
    outcomes = rejected.select(
        *loading.SOURCE_ROW_KEY, "outcome", "reason"
    ).unionByName(loaded, allowMissingColumns=True)
    return outcomes.join(
        loading.with_delivery_columns(payments), loading.SOURCE_ROW_KEY, "semi"
    ).drop("delivery_id")


def merge_new_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments, insert those not already stored and return each loadable row's outcome.

    Payments are deduplicated on time, customer and amount, keeping the first row in arrival order.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, work_dir, AREAS, CUSTOMERS, FACTS
    )
    return loading.merge_payments(warehouse, _read_raw_transactions(spark, data_dir))


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive transaction ids to new payments in arrival order, starting after the highest stored id."""
    max_id = (
        read_table(spark, data_dir, "fact_transactions")
        .agg(F.max("transaction_id"))
        .first()[0]
        or 0
    )
    payments = (
        _read_raw_transactions(spark, data_dir)
        .filter(rules.has_required_values())
        .select("source_row_id", "delivery_date")
    )
    return number_rows(payments, dimensions.ARRIVAL_ORDER, "transaction_id", max_id)


def refresh_daily_monitoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge deliveries into the stored daily report and return the restated metrics per delivery and affected date."""
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir, FACTS)
    daily_report.rebuild_daily_report(warehouse)
    daily_report.merge_deliveries(warehouse, _read_raw_transactions(spark, data_dir))
    restatements = daily_report.read_restatements(warehouse.snapshot())
    return restatements.select(
        "delivery_date", "transaction_date", "n_added", *base_measures()
    )


def operate_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run six separate jobs against one persistent warehouse and return control totals per relation after each.

    The jobs create the warehouse, append scores, detector outputs and alerts, delete facts and load payments. They
    share only the warehouse path. After each job, a read-only session queries the tables and views by name.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    append_jobs = [
        integrity.append_model_scores,
        integrity.append_anomaly_scores,
        integrity.append_alerts,
    ]
    totals_by_group = defaultdict(list)
    for step_no, job in enumerate(
        [create_warehouse, *append_jobs, integrity.cascade_delete, load_warehouse], 1
    ):
        job(spark, data_dir, output_dir)
        reader = catalog.WarehouseReader(spark, f"{output_dir}/warehouse")
        for names in catalog.group_relations_by_query(
            name for name in reader.relations() if name != STAGING.name
        ):
            totals_by_group[names].append(
                reader.control_totals(*names).select(lit(step_no).alias("step_no"), "*")
            )
    # Each query is pinned to the snapshot it was built on. A single plan lets steps reuse stages over unchanged files.
    combined_totals = [
        reduce(DataFrame.union, step_totals) for step_totals in totals_by_group.values()
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(checkpoint, df) for df in combined_totals]),
    )
