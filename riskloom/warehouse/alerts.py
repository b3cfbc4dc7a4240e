"""Validation and storage of incoming alert requests."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.functions.parsing import is_json
from riskloom.operators.integrity import (
    all_not_null,
    first_failed_rule,
    find_orphan_keys,
)
from riskloom.operators.joins import lookup_join
from riskloom.schemas import ALERT_REQUEST, FACT_KEY, STRING, build_schema
from riskloom.session import checkpoint, run_concurrently, materialize
from riskloom.warehouse.rules import ALERT_REQUIRED_COLUMNS, alert_domains
from riskloom.warehouse.store import Table, Warehouse, count_rows_by_date
from riskloom.warehouse.tables import ALERTS, FACTS

REJECTED_ALERTS = Table(
    "refused_alerts", build_schema(ALERT_REQUEST, reason=STRING), sparse=True
)


def validate_requests(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a rejection `reason`, null if valid. Only keys are joined to facts, to avoid shuffling large `details`."""
    orphans = checkpoint(
        find_orphan_keys(requests, facts, FACT_KEY).select(
            *FACT_KEY, lit(True).alias("is_unknown")
        )
    )
    reason = first_failed_rule(
        {
            "missing_value": all_not_null(ALERT_REQUIRED_COLUMNS),
            "bad_severity": alert_domains()["severity"],
            "bad_details": col("details").isNull() | is_json(col("details")),
            "unknown_transaction": col("is_unknown").isNull(),
        }
    )
    joined = lookup_join(requests, orphans, FACT_KEY, "left", spread_by="request_id")
    return joined.select(*requests.columns, reason.alias("reason"))


def append_alerts(
    warehouse: Warehouse, requests: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Insert valid requests as alerts with new ids. Invalid requests go to `refused_alerts`.

    `created_at` defaults to `run_time`, or now, and `details` to an empty object. Returns each request's `outcome`,
    with the stored alert if there is one.
    """
    defaults = {
        "created_at": coalesce(
            "created_at", lit(run_time or datetime.now(timezone.utc))
        ),
        "details": coalesce("details", lit("{}")),
    }
    with warehouse.transaction() as txn:
        validated = materialize(
            validate_requests(requests, txn.read(FACTS, count_rows_by_date(requests))),
            "alert-requests",
        )
        inserted, rejected = run_concurrently(
            warehouse.spark,
            [
                lambda: txn.insert(
                    ALERTS,
                    validated.filter("reason IS NULL").withColumns(defaults),
                    "request_id",
                ),
                lambda: txn.append(
                    REJECTED_ALERTS, validated.filter("reason IS NOT NULL")
                ),
            ],
        )
    outcomes = rejected.select("request_id", col("reason").alias("outcome"))
    return outcomes.unionByName(
        inserted.withColumn("outcome", lit("stored")), allowMissingColumns=True
    )
