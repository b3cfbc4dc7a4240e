"""Exact monetary arithmetic. Amounts use decimal types, so sums and ties do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

from riskloom.config import COSTS, Costs
from riskloom.schemas import COST, MONEY_SUM

RISK_COLUMNS = ["is_fraud", "cost_if_fraud", "flag_over_50k"]


def is_fraud() -> Column:
    return col("class") == 1


def cost_if_fraud(costs: Costs = COSTS) -> Column:
    """Return the loss incurred if the payment is fraudulent, rounded half away from zero to six decimal places."""
    return (col("amount") * lit(costs.fraud_multiplier)).cast(COST)


def is_high_value(costs: Costs = COSTS) -> Column:
    return col("amount") >= costs.high_value_amount


def with_risk_columns(payments: DataFrame, costs: Costs = COSTS) -> DataFrame:
    """Add the `is_fraud`, `cost_if_fraud` and `flag_over_50k` columns used by reports and evaluations."""
    return payments.withColumns(
        {
            "is_fraud": is_fraud(),
            "cost_if_fraud": cost_if_fraud(costs),
            "flag_over_50k": is_high_value(costs),
        }
    )


def sum_money(column: str, condition: Column | None = None) -> Column:
    """Return the exact sum of a monetary column over rows matching `condition`, or 0 if there are none."""
    value = col(column) if condition is None else when(condition, col(column))
    return coalesce(F.sum(value), lit(0)).cast(MONEY_SUM)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return a non-negative ratio rounded half up to `scale` decimal places, or null if the denominator is 0.

    Integer division avoids double rounding: decimal division rounds its quotient, and rounding that again can turn
    0.004999... into 0.01.
    """
    scaled_numerator = numerator.cast("decimal(30,6)") * (2 * 10**scale) + denominator
    quotient = call_function("div", scaled_numerator, nullif(denominator, lit(0)) * 2)
    return quotient * lit(Decimal(1).scaleb(-scale))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to four decimal places."""
    return rounded_ratio(part * 100, total, 4).cast("decimal(7,4)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
