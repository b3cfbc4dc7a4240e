"""Payment volume and fraud rate by area, security control, day and customer.

Facts are aggregated by key before joining to a dimension, so rows for a skewed customer or area key are
combined map-side instead of being shuffled individually.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from riskloom.functions.money import sum_money, percentage, rounded_ratio
from riskloom.operators.ranking import top_k

TOTAL_COLUMNS = ("n_tx", "n_fraud", "amount_sum", "fraud_sum")
CONTROL_COLUMNS = ["transaction_type", "is_3ds", "is_tokenized"]


def aggregate_totals(
    facts: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the exact counts and sums used by all fraud rate reports. `facts` may be a streaming DataFrame."""
    return facts.groupBy(*group_keys).agg(
        count("*").alias("n_tx"),
        count_if("is_fraud").alias("n_fraud"),
        sum_money("amount").alias("amount_sum"),
        sum_money("amount", col("is_fraud")).alias("fraud_sum"),
        *extra_aggs,
    )


def merge_totals(partial_totals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge partial results of `aggregate_totals` into one row per group."""
    return partial_totals.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def base_measures() -> list[Column | str]:
    """Return the `n_tx`, `n_fraud`, `fraud_rate_pct` and `total_amount` expressions over `aggregate_totals` output."""
    return [
        "n_tx",
        "n_fraud",
        percentage(col("n_fraud"), col("n_tx")).alias("fraud_rate_pct"),
        col("amount_sum").cast("decimal(38,2)").alias("total_amount"),
    ]


def _fraud_amount() -> Column:
    return col("fraud_sum").cast("decimal(38,2)").alias("fraud_amount")


def _risk_sort_order() -> list[Column]:
    return [desc("fraud_rate_pct"), desc("n_tx")]


def summarise_by_area(facts: DataFrame, areas: DataFrame) -> DataFrame:
    area_totals = merge_totals(
        aggregate_totals(facts, ["geo_area_id"]).join(areas, "geo_area_id"),
        ["geo_area_name"],
    )
    return area_totals.select(
        "geo_area_name", *base_measures(), _fraud_amount()
    ).orderBy(*_risk_sort_order())


def summarise_by_controls(facts: DataFrame) -> DataFrame:
    return (
        aggregate_totals(facts, CONTROL_COLUMNS)
        .select(*CONTROL_COLUMNS, *base_measures(), _fraud_amount())
        .orderBy(*_risk_sort_order())
    )


def compute_daily_measures(daily_totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the daily monitoring report from `aggregate_totals` output grouped by `transaction_date`."""

    def mean(sum_col: str, count_col: str) -> Column:
        return rounded_ratio(col(sum_col), col(count_col), 2).cast("decimal(18,2)")

    return daily_totals.select(
        "transaction_date",
        *base_measures(),
        _fraud_amount(),
        mean("amount_sum", "n_tx").alias("avg_amount"),
        mean("fraud_sum", "n_fraud").alias("avg_amount_fraud"),
        *extra_cols,
    ).orderBy("transaction_date")


def summarise_by_day(facts: DataFrame) -> DataFrame:
    return compute_daily_measures(aggregate_totals(facts, ["transaction_date"]))


def summarise_by_customer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    customer_totals = aggregate_totals(
        facts,
        ["customer_id"],
        F.max("amount").cast("decimal(18,2)").alias("max_amount"),
        count_if("flag_over_50k").alias("n_over_50k"),
    )
    return (
        customer_totals.join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_type",
            "age",
            *base_measures(),
            "max_amount",
            "n_over_50k",
        )
        .orderBy(*_risk_sort_order())
    )


def get_riskiest_customers(
    facts: DataFrame, customers: DataFrame, k: int = 50
) -> DataFrame:
    risk_profiles = summarise_by_customer(facts, customers).drop(
        "max_amount", "n_over_50k"
    )
    return top_k(risk_profiles, [*_risk_sort_order(), "customer_id"], k, "risk_rank")
