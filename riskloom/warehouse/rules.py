"""Warehouse validation rules, shared by loads and audits, which differ only in how they handle violations."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from riskloom.config import TIME_ORIGIN
from riskloom.functions.decisions import null_as_false
from riskloom.functions.event_time import has_event_time
from riskloom.operators.integrity import all_not_null, first_failed_rule
from riskloom.schemas import CUSTOMER_TYPES, FACT_KEY, TRANSACTION_TYPES

# A payment missing any of these is dropped; this never causes its delivery to be rejected.
PAYMENT_REQUIRED_COLUMNS = ["customer_id", "amount", "class", "geo_area"]
STAGING_CHECKED_COLUMNS = ["class", "transaction_type", "is_3ds", "is_tokenized"]
ALERT_REQUIRED_COLUMNS = [*FACT_KEY, "alert_type", "severity"]


def payment_domains() -> dict[str, Column]:
    """Return the domain constraint for each column, in the order in which violations are reported."""
    return {
        "amount": col("amount") >= 0,
        "class": col("class").isin(0, 1),
        "transaction_type": col("transaction_type").isin(*TRANSACTION_TYPES),
        "customer_type": col("customer_type").isin(*CUSTOMER_TYPES),
        "age": col("age").between(0, 120),
        "is_3ds": col("is_3ds").isin(0, 1),
        "is_tokenized": col("is_tokenized").isin(0, 1),
    }


def score_domains() -> dict[str, Column]:
    """Return range checks for the score columns. NaN fails them because Spark sorts it above every number."""
    return {name: col(name).between(0, 1) for name in ("risk_score", "threshold_used")}


def alert_domains() -> dict[str, Column]:
    return {"severity": col("severity").between(1, 5)}


def staging_violation() -> Column:
    """Return the name of the first column that fails staging validation, or null. Null values pass."""
    domains = payment_domains()
    return first_failed_rule(
        {name: col(name).isNull() | domains[name] for name in STAGING_CHECKED_COLUMNS}
    )


def has_valid_customer() -> Column:
    domains = payment_domains()
    return null_as_false(
        col("customer_id").isNotNull() & domains["customer_type"] & domains["age"]
    )


def has_valid_score() -> Column:
    return null_as_false(reduce(and_, score_domains().values()))


def has_required_values() -> Column:
    return all_not_null(PAYMENT_REQUIRED_COLUMNS)


def _fact_rules(origin: datetime) -> dict[str, Column]:
    return {"time_seconds": has_event_time(origin), **payment_domains()}


def stage_violation(stage: Column, origin: datetime = TIME_ORIGIN) -> Column:
    """Return the first column that fails a row-level check for `stage` (`staging`, `customer` or `fact`), or null."""
    domains = payment_domains()
    customer_violation = first_failed_rule(
        {name: domains[name] for name in ("customer_type", "age")}
    )
    return (
        when(stage == "staging", staging_violation())
        .when(
            (stage == "customer") & col("customer_id").isNotNull(), customer_violation
        )
        .when(
            (stage == "fact") & has_required_values(),
            first_failed_rule(_fact_rules(origin)),
        )
    )


def is_loadable(origin: datetime = TIME_ORIGIN) -> Column:
    """Return whether the payment can be loaded as a fact. Never null; uses simple comparisons for predicate pushdown."""
    checks = _fact_rules(origin)
    return reduce(
        and_, checks.values(), all_not_null([*PAYMENT_REQUIRED_COLUMNS, *checks])
    )


def rejected_payments(payments: DataFrame, origin: datetime = TIME_ORIGIN) -> DataFrame:
    """Return non-loadable rows with their `outcome` (`dropped` or `quarantined`) and the failing column as `reason`."""
    missing_column = first_failed_rule(
        {name: col(name).isNotNull() for name in PAYMENT_REQUIRED_COLUMNS}
    )
    outcome = when(has_required_values(), "quarantined").otherwise("dropped")
    reason = coalesce(missing_column, first_failed_rule(_fact_rules(origin)))
    return payments.filter(~is_loadable(origin)).withColumns(
        {"outcome": outcome, "reason": reason}
    )
