import random
from decimal import Decimal

import pytest

from riskloom.reports import fraud_rates, loss
from tests.comparing import collect_sorted_rows
from tests.made_up import day, fact, facts, make_df, score


def north(spark):
    return make_df(spark, "dim_geo_area", {"geo_area_id": 1, "geo_area_name": "North"})


def test_avg_fraud_amount_is_null_for_day_without_fraud(spark):
    report = fraud_rates.summarise_by_day(
        facts(spark, fact(1, on=3), fact(2, on=1, label=1), fact(3), fact(4))
    ).collect()
    assert [
        (
            row.transaction_date,
            row.fraud_rate_pct,
            row.fraud_amount,
            row.avg_amount_fraud,
        )
        for row in report
    ] == [
        (day(1), Decimal("33.3333"), 100, 100),
        (day(3), 0, 0, None),
    ]


def test_rate_report_sorts_by_fraud_rate_then_volume_descending(spark):
    df = facts(
        spark,
        fact(1, is_3ds=False),
        fact(2),
        fact(3),
        fact(4, label=1, is_tokenized=True),
    )
    assert [
        (row.n_fraud, row.n_tx)
        for row in fraud_rates.summarise_by_controls(df).collect()
    ] == [(1, 1), (0, 2), (0, 1)]


def test_latest_scores_prefers_recency_over_score_and_model_version(spark):
    history = [
        score(1, 0.9, run=1, model_version="v9"),
        score(1, 0.1, run=2),
        score(2, on=2),
        score(99),
    ]
    history += [score(3, 0.3, model_version="v3"), score(3, 0.8, model_version="v10")]
    latest_df = loss.latest_scores(
        facts(spark, fact(1), fact(2), fact(3)),
        make_df(spark, "model_scores", *history),
    )
    assert collect_sorted_rows(latest_df, "transaction_id", "risk_score") == [
        (1, 0.1),
        (3, 0.3),
    ]
