"""Cascading deletes for the fact table and its child tables."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.operators.joins import is_broadcastable, lookup_join
from riskloom.schemas import FACT_KEY
from riskloom.session import checkpoint, run_concurrently, create_local_df
from riskloom.warehouse.store import Table, Warehouse, count_rows_by_date
from riskloom.warehouse.tables import FACT_CHILD_TABLES, FACTS


def delete_facts(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete facts by id and date, cascading to their scores and alerts. Returns `n_deleted` per table.

    Only affected date partitions are rewritten. All four tables are committed atomically, so an interrupted run
    never leaves orphaned scores or alerts.
    """
    keys = checkpoint(requests.select(*FACT_KEY).dropna().distinct())
    requested_dates = count_rows_by_date(keys)
    broadcast_keys = is_broadcastable(keys)
    tables = (FACTS, *FACT_CHILD_TABLES)

    with warehouse.transaction() as txn:

        def delete_from(table: Table) -> int:
            def join_with_keys(dates: dict[str, int], how: str) -> DataFrame:
                df = txn.read(table, dates)
                spread_by = table.id_column or "scored_at"
                return lookup_join(
                    df, keys, FACT_KEY, how, spread_by=spread_by, small=broadcast_keys
                )

            deleted_per_date = count_rows_by_date(
                join_with_keys(requested_dates, "semi")
            )
            if deleted_per_date:
                if table.id_column:
                    # Record the id high-water mark before deleting, so that deleted ids are never reused.
                    txn.last_id(table)
                txn.replace_dates(
                    table, deleted_per_date, join_with_keys(deleted_per_date, "anti")
                )
            return sum(deleted_per_date.values())

        deleted_counts = run_concurrently(
            warehouse.spark, [partial(delete_from, table) for table in tables]
        )
    report = [(table.name, n_rows) for table, n_rows in zip(tables, deleted_counts)]
    return create_local_df(
        warehouse.spark, report, "table_name string, n_deleted bigint"
    )
