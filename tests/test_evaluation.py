from decimal import Decimal

import numpy as np
import pytest
from riskloom.functions.money import with_risk_columns
from riskloom.plans import evaluation
from tests.comparing import open_tables, collect_sorted_rows

SCORED_SCHEMA = "risk_score double, class smallint, amount int"


@pytest.fixture
def seven(spark):
    non_fraud_rows = [(0.05, 0, 100), (0.2, 0, 100), (0.6, 0, 100), (0.7, 0, 50_000)]
    rows = [*non_fraud_rows, (0.1, 1, 10), (0.2, 1, 100), (0.95, 1, 1000)]
    return with_risk_columns(spark.createDataFrame(rows, SCORED_SCHEMA))


def make_cost_curve_df(spark, cost_by_threshold: dict[float, int]):
    rows = [
        (index, threshold, 0, index, Decimal(cost))
        for index, (threshold, cost) in enumerate(cost_by_threshold.items())
    ]
    return spark.createDataFrame(
        rows,
        "grid_idx int, threshold double, fp long, fn long, total_cost decimal(38,6)",
    )


def assert_rank_within(
    scores: list[float], estimate: float, min_quantile: float, max_quantile: float
) -> None:
    min_rank = np.searchsorted(scores, estimate, "left") + 1
    max_rank = np.searchsorted(scores, estimate, "right")
    assert min_rank <= max_rank, "the estimate isn't one of the scores"
    assert max_rank >= np.floor(min_quantile * len(scores)) and min_rank <= np.ceil(
        max_quantile * len(scores)
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_anomaly_cutoffs_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores_by_run = open_tables(input_dir).sql(
        """SELECT list_sort(list(iforest_score)) FROM anomaly_scores WHERE isfinite(iforest_score)
        GROUP BY model_version, scored_at ORDER BY model_version, scored_at"""
    )
    actual = collect_sorted_rows(evaluation.approx_anomaly_cutoff(spark, input_dir))
    for (scores,), (*_, n_scores, cutoff, n_flagged) in zip(
        scores_by_run.fetchall(), actual, strict=True
    ):
        assert (n_scores, n_flagged) == (
            len(scores),
            sum(score >= cutoff for score in scores),
        )
        assert_rank_within(scores, cutoff, 0.9945, 0.9955)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_score_quantiles_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores_by_day = open_tables(input_dir).sql(
        """SELECT list_sort(list(score))
        FROM (SELECT model_version, transaction_date, arg_max(risk_score, scored_at) AS score
              FROM model_scores GROUP BY model_version, transaction_date, transaction_id)
        GROUP BY model_version, transaction_date ORDER BY model_version, transaction_date"""
    )
    actual = collect_sorted_rows(evaluation.approx_score_quantiles(spark, input_dir))
    for (scores,), (_, _, n_rows, *estimates) in zip(
        scores_by_day.fetchall(), actual, strict=True
    ):
        assert n_rows == len(scores)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert_rank_within(scores, estimate, quantile - 0.001, quantile + 0.001)
