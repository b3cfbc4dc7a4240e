"""Update the area and customer dimensions from incoming payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, struct

from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import first_per_group
from riskloom.schemas import RAW_PAYMENT
from riskloom.session import checkpoint
from riskloom.warehouse.rules import has_valid_customer
from riskloom.warehouse.store import Table, Transaction
from riskloom.warehouse.tables import AREAS, CUSTOMERS

INVALID_CUSTOMER_ROWS = Table("invalid_customer_rows", RAW_PAYMENT, sparse=True)

ARRIVAL_ORDER = ("delivery_date", "source_row_id")


def add_areas(changes: Transaction, payments: DataFrame) -> None:
    """Insert area names missing from the dimension. Names are matched exactly, and existing ids never change."""
    incoming_areas = (
        payments.select(col("geo_area").alias("geo_area_name")).dropna().distinct()
    )
    new_areas = checkpoint(
        incoming_areas.join(changes.read(AREAS), "geo_area_name", "anti")
    )
    if not new_areas.isEmpty():
        changes.insert(AREAS, new_areas, "geo_area_name")


def upsert_customers(
    changes: Transaction,
    payments: DataFrame,
    arrival: tuple[str, ...] = ARRIVAL_ORDER,
    keep_newer: bool = False,
) -> None:
    """Upsert the latest valid record for each customer, ordered by `arrival`. No history is kept (SCD Type 1).

    Incoming values overwrite stored ones. With `keep_newer` they only overwrite values that arrived before
    them, which makes the result independent of the order in which batches are merged.
    """
    latest_first = [desc(name) for name in arrival]
    latest_records = first_per_group(
        payments.filter(has_valid_customer()), ["customer_id"], latest_first
    )
    latest_records = checkpoint(latest_records.to(CUSTOMERS.schema))
    if keep_newer:
        candidates = latest_records.union(changes.read_keys(CUSTOMERS, latest_records))
        latest_records = checkpoint(
            first_per_group(candidates, ["customer_id"], latest_first)
        )
    changes.upsert(CUSTOMERS, latest_records)


def quarantine_invalid_customers(changes: Transaction, payments: DataFrame) -> None:
    """Quarantine rows that have a customer id but invalid customer attributes, skipping those already quarantined."""
    invalid = payments.filter(col("customer_id").isNotNull() & ~has_valid_customer())
    changes.append(
        INVALID_CUSTOMER_ROWS,
        invalid.join(changes.read(INVALID_CUSTOMER_ROWS), "source_row_id", "anti"),
    )


def find_attribute_conflicts(payments: DataFrame) -> DataFrame:
    """Return customers with conflicting attributes within a delivery.

    Conflicts are rare, so a first aggregation finds them and the distinct counts run only on the affected rows.
    """
    keys = ["delivery_date", "customer_id"]
    attributes = struct("customer_type", "age")
    customer_rows = payments.filter("customer_id IS NOT NULL")
    conflicts = (
        customer_rows.groupBy(*keys)
        .agg((F.min(attributes) != F.max(attributes)).alias("differs"))
        .filter("differs")
    )
    return (
        lookup_join(
            customer_rows,
            checkpoint(conflicts),
            keys,
            "semi",
            spread_by="source_row_id",
        )
        .groupBy(*keys, "customer_type", "age")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_variants"),
            count_distinct("customer_type").alias("n_types"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )
