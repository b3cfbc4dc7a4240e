"""Expected loss reports. A payment's expected loss is its latest risk score times `cost_if_fraud`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
)

from riskloom.config import COSTS, DEPLOYED_THRESHOLD, Costs
from riskloom.functions.decisions import (
    classifier_flag,
    expected_loss_aed,
    null_as_false,
    route,
)
from riskloom.functions.labels import segment_label, transaction_label
from riskloom.functions.money import sum_money
from riskloom.operators.histogram import histogram
from riskloom.operators.history import get_latest_per_fact, with_latest_score
from riskloom.operators.ranking import top_k
from riskloom.reports.fraud_rates import CONTROL_COLUMNS
from riskloom.reports.payments import with_area
from riskloom.schemas import FACT_KEY, MODEL_SCORE, RUN_KEY
from riskloom.session import materialize

SEGMENT_COLUMNS = ["geo_area_name", *CONTROL_COLUMNS]
_CANDIDATE_MULTIPLIER = 20


def latest_scores(facts: DataFrame, scores: DataFrame) -> DataFrame:
    return with_latest_score(facts, scores).select(*MODEL_SCORE.names)


def expected_loss(
    facts: DataFrame, areas: DataFrame, scores: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute expected loss for each scored fact, flagged or not. `extra_cols` lists additional fact columns to keep."""
    return _compute_expected_loss(with_latest_score(facts, scores), areas, *extra_cols)


def _compute_expected_loss(
    scored_facts: DataFrame, areas: DataFrame, *extra_cols: str
) -> DataFrame:
    return with_area(scored_facts, areas).select(
        *FACT_KEY,
        "transaction_ts",
        "customer_id",
        *SEGMENT_COLUMNS,
        "amount",
        "cost_if_fraud",
        *RUN_KEY,
        "risk_score",
        expected_loss_aed().alias("expected_loss_aed"),
        "threshold_used",
        "flag_xgb",
        *extra_cols,
    )


def get_top_loss_candidates(
    facts: DataFrame,
    areas: DataFrame,
    scores: DataFrame,
    k: int,
    *extra_cols: str,
    costs: Costs = COSTS
) -> DataFrame:
    """Return a superset of the top `k` rows of `expected_loss`, usually without shuffling the score history.

    Scores are at most 1, so `cost_if_fraud` is an upper bound on expected loss. Losses are computed for the largest
    payments first, and payments whose cost is below the `k`-th highest of those losses are pruned. All remaining
    payments are evaluated, with no row limit. `costs` must match the values used to compute `cost_if_fraud`.
    """
    fact_cols = [
        "transaction_ts",
        "customer_id",
        "geo_area_id",
        *CONTROL_COLUMNS,
        "amount",
        "cost_if_fraud",
        *extra_cols,
    ]
    facts = facts.select(*FACT_KEY, *fact_cols)

    def compute_losses(candidates: DataFrame) -> DataFrame:
        return _compute_expected_loss(
            get_latest_per_fact(scores.join(candidates, FACT_KEY)), areas, *extra_cols
        )

    largest_payments = broadcast(
        facts.orderBy(desc("amount"), "transaction_id").limit(k * _CANDIDATE_MULTIPLIER)
    )
    kth_row = (
        compute_losses(largest_payments)
        .select("expected_loss_aed")
        .orderBy(desc("expected_loss_aed"))
        .offset(k - 1)
        .first()
    )
    min_amount = (
        int(kth_row.expected_loss_aed / float(costs.fraud_multiplier)) - 1
        if kth_row
        else 0
    )
    # Materialize the candidates so Spark has size statistics and can broadcast them if they are small enough.
    return compute_losses(
        materialize(facts.filter(col("amount") >= min_amount), "queue-contenders")
    )


def top_segments(losses: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` segments (area, payment type and controls) with the highest total expected loss."""
    segment_totals = losses.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("expected_loss_aed").alias("expected_loss_aed")
    )
    return top_k(
        segment_totals, [desc("expected_loss_aed"), *SEGMENT_COLUMNS], k, "loss_rank"
    ).select(
        "loss_rank",
        *SEGMENT_COLUMNS,
        segment_label().alias("segment"),
        "expected_loss_aed",
        (col("expected_loss_aed") / 1e6).alias("expected_loss_m"),
    )


def top_transactions(losses: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        losses, [desc("expected_loss_aed"), "transaction_id"], k, "loss_rank"
    ).select(
        "loss_rank",
        "transaction_id",
        transaction_label().alias("chart_label"),
        "expected_loss_aed",
        (col("expected_loss_aed") / 1e3).alias("expected_loss_k"),
    )


def loss_histogram(losses: DataFrame, bins: int = 70) -> DataFrame:
    return histogram(losses, "expected_loss_aed", bins)


def route_transactions(
    facts: DataFrame,
    scores: DataFrame,
    threshold: float = DEPLOYED_THRESHOLD,
    costs: Costs = COSTS,
) -> DataFrame:
    """Return each fact's routing decision at `threshold`, ignoring the threshold stored with its score."""
    return with_latest_score(facts, scores, "left").select(
        *FACT_KEY,
        "amount",
        "risk_score",
        classifier_flag(threshold).alias("is_flagged"),
        route(threshold, costs).alias("route"),
    )


def compare_expected_and_realised(
    facts: DataFrame, areas: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return score coverage, expected loss and realised loss per day and area."""
    is_scored = col("risk_score").isNotNull()
    is_fraud = col("is_fraud")
    return (
        with_area(with_latest_score(facts, scores, "left"), areas)
        .groupBy("transaction_date", "geo_area_name")
        .agg(
            count("*").alias("n_tx"),
            count_if(is_scored).alias("n_scored"),
            coalesce(F.sum(expected_loss_aed()), lit(0.0)).alias("expected_loss_aed"),
            sum_money("cost_if_fraud", is_fraud & is_scored).alias("realised_loss"),
            sum_money("cost_if_fraud", is_fraud & ~is_scored).alias("unscored_loss"),
        )
        .withColumn(
            "loss_ratio",
            try_divide("expected_loss_aed", col("realised_loss").cast("double")),
        )
    )


def alert_outcomes(
    alerts: DataFrame,
    facts: DataFrame,
    scores: DataFrame,
    threshold: float = DEPLOYED_THRESHOLD,
) -> DataFrame:
    """Count frauds among alerted payments, and those the classifier missed, per alert type and severity."""
    is_fraud = col("is_fraud")
    return (
        alerts.groupBy(*FACT_KEY, "alert_type", "severity")
        .count()
        .join(with_latest_score(facts, scores, "left"), FACT_KEY)
        .groupBy("alert_type", "severity")
        .agg(
            F.sum("count").alias("n_alerts"),
            count("*").alias("n_transactions"),
            count_if(is_fraud).alias("n_fraud"),
            count_if(is_fraud & ~null_as_false(classifier_flag(threshold))).alias(
                "n_fraud_unflagged"
            ),
            sum_money("cost_if_fraud", is_fraud).alias("fraud_cost"),
        )
    )
