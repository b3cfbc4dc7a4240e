"""Working directory, warehouse setup and run timestamp for the jobs."""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from riskloom.session import new_temp_path
from riskloom.warehouse import catalog
from riskloom.warehouse.store import Table, Warehouse

# Jobs write a fixed run timestamp so that their results are reproducible.
RUN_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or new_temp_path(spark, "job")


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None, *tables: Table
) -> Warehouse:
    """Open the warehouse at `work_dir/warehouse` and seed `tables` by linking to `data_dir`, without copying data."""
    warehouse = Warehouse(spark, f"{resolve_work_dir(spark, work_dir)}/warehouse")
    catalog.create(warehouse)
    catalog.link_tables(warehouse, data_dir, tables)
    return warehouse
