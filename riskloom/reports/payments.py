"""Payment enrichment and profiling, independent of model scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif

from riskloom.functions.labels import flag_label
from riskloom.functions.money import sum_money, percentage
from riskloom.functions.parsing import parse_finite
from riskloom.operators.joins import lookup_join
from riskloom.schemas import CUSTOMER


def with_area(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Enrich facts with `geo_area_name`, dropping rows with no matching area."""
    return lookup_join(facts, areas, ["geo_area_id"], spread_by="transaction_id")


def with_dimensions(
    facts: DataFrame, areas: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich facts with the area name and the customer's type and age."""
    customer_attrs = customers.select(*CUSTOMER.names)
    return lookup_join(
        with_area(facts, areas),
        customer_attrs,
        ["customer_id"],
        spread_by="transaction_id",
    )


def facts_to_payments(
    facts: DataFrame, areas: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconstruct the source payment columns from facts. Dimension attributes are null for unmatched keys."""
    for dimension, join_key in (
        (areas, "geo_area_id"),
        (customers.select(*CUSTOMER.names), "customer_id"),
    ):
        facts = lookup_join(
            facts, dimension, [join_key], "left", spread_by="transaction_id"
        )
    control_cols = {
        name: col(name).cast("smallint") for name in ("is_3ds", "is_tokenized")
    }
    derived_cols = {
        "geo_area": col("geo_area_name"),
        "time_days": col("time_seconds") / 86_400,
    }
    return facts.withColumns(derived_cols | control_cols)


def profile_payments(payments: DataFrame) -> DataFrame:
    """Return a single-row summary of row counts, fraud metrics and high-value payments."""
    n_labelled = count_if(col("class").isin(0, 1))
    n_fraud = count_if("is_fraud")
    return payments.agg(
        count("*").alias("n_rows"),
        n_labelled.alias("n_labelled"),
        n_fraud.alias("n_fraud"),
        percentage(n_fraud, n_labelled).alias("fraud_rate_pct"),
        count_if("flag_over_50k").alias("n_over_50k"),
        sum_money("cost_if_fraud", col("is_fraud")).alias("fraud_cost"),
    )


def sum_raw_amounts_by_controls(raw_payments: DataFrame) -> DataFrame:
    """Parse and sum `amount` strings per normalised `is_3ds` and `is_tokenized`, ignoring non-numeric amounts."""
    return (
        raw_payments.withColumn("amount", parse_finite(col("amount")))
        .groupBy(
            *(
                flag_label(nullif(name, lit(""))).alias(name)
                for name in ("is_3ds", "is_tokenized")
            )
        )
        .agg(count("amount").alias("n_rows"), F.sum("amount").alias("total_amount"))
        .filter("n_rows > 0")
    )
