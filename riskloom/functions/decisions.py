"""Column expressions that derive fraud flags and routing decisions from risk scores."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom.config import COSTS, DEPLOYED_THRESHOLD, Costs
from riskloom.functions.money import is_high_value


def null_as_false(condition: Column) -> Column:
    """Return `condition` with nulls replaced by false."""
    return coalesce(condition, lit(False))


def classifier_flag(threshold: float | Column = DEPLOYED_THRESHOLD) -> Column:
    """Flag scores at or above the threshold. Return null if the score is null."""
    return col("risk_score") >= threshold


def anomaly_flag() -> Column:
    """Return true if either anomaly detector flagged the payment."""
    return null_as_false(col("iforest_flag") | col("lof_flag"))


def ensemble_flag(
    threshold: float | Column = DEPLOYED_THRESHOLD, costs: Costs = COSTS
) -> Column:
    """OR the classifier and anomaly flags, ignoring anomalies on high-value payments, which are always reviewed."""
    return classifier_flag(threshold) | (
        anomaly_flag() & null_as_false(~is_high_value(costs))
    )


def route(
    threshold: float | Column = DEPLOYED_THRESHOLD, costs: Costs = COSTS
) -> Column:
    """Return the payment's routing decision: `manual_review`, `unscored`, `flagged` or `predicted_legit`."""
    return (
        when(is_high_value(costs), "manual_review")
        .when(col("risk_score").isNull(), "unscored")
        .when(classifier_flag(threshold), "flagged")
        .otherwise("predicted_legit")
    )


def expected_loss_aed() -> Column:
    """Return the expected loss: fraud probability multiplied by fraud cost."""
    return col("risk_score") * col("cost_if_fraud").cast("double")
