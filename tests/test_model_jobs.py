"""Run the model jobs on the full provided dataset, checking holdout accuracy and parity with brute-force results."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import integrity, modelling, streams
from riskloom.schemas import FACT_KEY
from riskloom.sources.publishing import read_published
from riskloom.sources.tables import read_table, table_path
from riskloom.warehouse.store import Warehouse
from riskloom.warehouse.tables import FACTS, MODEL_SCORES
from tests import brute_force
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def raw(data_dir):
    return pd.read_parquet(table_path(data_dir, "raw_transactions")).sort_values(
        "source_row_id", ignore_index=True
    )


@pytest.fixture(scope="module")
def running(spark, data_dir, tmp_path_factory, request):
    """Run the training jobs for all selected tests concurrently, because boosting leaves cores idle."""
    pool, submitted = ThreadPoolExecutor(3), {}
    for item in request.session.items:
        if item.module is request.module and "result" in item.fixturenames:
            job = getattr(modelling, item.name.removeprefix("test_"))
            job_dir = str(tmp_path_factory.mktemp("job"))
            kwargs = (
                {"work_dir": job_dir} if "work_dir" in signature(job).parameters else {}
            )
            submitted[item.name] = pool.submit(job, spark, data_dir, **kwargs), job_dir
    yield submitted
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, request):
    """Return the job's result. The requesting test must be named `test_<job name>`."""
    return running[request.node.name][0].result()


@pytest.fixture
def work_dir(running, request):
    return running[request.node.name][1]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.orderBy(df.columns[0]).toPandas()


def assert_separates_classes(scored: pd.DataFrame) -> None:
    """Check the score range and ROC AUC. The minimum AUC depends on the fraud count, as few positives make it noisy."""
    assert scored.risk_score.between(0, 1).all()
    n_fraud = (scored["class"] == 1).sum()
    if n_fraud >= 10:
        assert brute_force.roc_auc(scored["class"], scored.risk_score) >= (
            0.9 if n_fraud >= 100 else 0.7
        )


def compute_threshold_costs(thresholds, scored: pd.DataFrame) -> np.ndarray:
    is_fraud = scored["class"] == 1
    cost = 4.19 * scored.amount.astype(float).fillna(0)
    flags = [scored.risk_score >= threshold for threshold in thresholds]
    return np.array(
        [50 * (flag & ~is_fraud).sum() + cost[is_fraud & ~flag].sum() for flag in flags]
    )


def test_stratified_split(spark, data_dir, raw, tmp_path):
    splits = to_sorted_pandas(
        modelling.stratified_split(spark, data_dir, str(tmp_path))
    )
    assert (
        splits.source_row_id.tolist()
        == raw.source_row_id[raw["class"].isin([0, 1])].tolist()
    )
    summary = splits.groupby("split")["class"].agg(["size", "sum"])
    assert list(summary.itertuples()) == collect_sorted_rows(
        read_published(spark, f"{tmp_path}/reports", "split_summary")
    )


def test_train_classifier(spark, data_dir, result, work_dir):
    scored = to_sorted_pandas(result)
    assert len(scored) == read_table(spark, data_dir, "scoring_transactions").count()
    assert_separates_classes(scored)
    stream_scored = to_sorted_pandas(
        streams.stream_score_transactions(spark, data_dir, work_dir)
    )
    pd.testing.assert_frame_equal(stream_scored[scored.columns], scored)
    assert (stream_scored.flag_xgb == (stream_scored.risk_score >= 0.1621)).all()


def test_score_batch(spark, data_dir, result):
    scored = result.join(
        read_table(spark, data_dir, "fact_transactions"), FACT_KEY
    ).toPandas()
    assert scored.transaction_id.is_unique
    assert len(scored) == integrity.scoring_audit(spark, data_dir).first().n_insertable
    assert (scored.flag_xgb == (scored.risk_score >= 0.1621)).all()
    assert_separates_classes(scored)


def test_boosting_progress(result):
    progress = to_sorted_pandas(result).set_index("round_no")
    assert progress.index.tolist() == list(range(1, 101))
    assert np.isfinite(progress.validation_log_loss).all()
    assert (
        0
        <= progress.train_log_loss[100]
        <= progress.train_log_loss[10]
        <= progress.train_log_loss[1]
        < math.log(2)
    )


def test_rolling_retrain_backtest(raw, result):
    scored = result.toPandas()
    weeks = (raw.delivery_date - raw.delivery_date.min()).map(
        lambda delta: delta.days // 7
    )[raw["class"].isin([0, 1])]
    assert len(scored) == (weeks >= scored.week_no.min()).sum() > 0
    for week_no, week_scores in scored.groupby("week_no"):
        assert set(week_scores.n_train) == {(weeks < week_no).sum()}
        if raw["class"][weeks[weeks < week_no].index].sum() >= 50:
            assert_separates_classes(week_scores)


def test_anomaly_ensemble_run(spark, raw, result, work_dir):
    scored = to_sorted_pandas(result).merge(raw[["source_row_id", "amount"]])
    assert len(scored) == raw["class"].isin([0, 1]).sum()
    for column in ("iforest_score", "iforest_flag", "lof_flag"):
        assert (scored[column].isna() == scored.flag_xgb).all()
    unflagged = scored[~scored.flag_xgb]
    train = unflagged[unflagged.split == "train"]
    assert (
        unflagged.iforest_flag
        == (unflagged.iforest_score >= train.iforest_score.quantile(0.995))
    ).all()
    assert train.lof_flag.sum() <= math.ceil(0.005 * len(train))
    is_anomaly = scored.iforest_flag.eq(True) | scored.lof_flag.eq(True)
    assert (
        scored.flag_ensemble
        == (scored.flag_xgb | (is_anomaly & (scored.amount.astype(float) < 50_000)))
    ).all()

    uplift = read_published(spark, f"{work_dir}/anomalies", "test_uplift").first()
    assert (
        uplift.extra_tp + uplift.extra_fp
        == unflagged.flag_ensemble[unflagged.split == "test"].sum()
    )


def test_raw_to_investigation_queue(spark, result, work_dir):
    queue = to_sorted_pandas(result)
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    scored = (
        warehouse.read(FACTS).join(warehouse.read(MODEL_SCORES), FACT_KEY).toPandas()
    )
    assert len(scored) == warehouse.read(FACTS).count()
    scored["loss"] = scored.risk_score * scored.cost_if_fraud.astype(float)
    top_k = scored.sort_values(
        ["loss", "risk_score", "source_row_id"], ascending=[False, False, True]
    ).head(500)
    assert queue.source_row_id.tolist() == top_k.source_row_id.tolist()
    assert len(scored) < 5_000 or top_k.is_fraud.mean() >= 2 * scored.is_fraud.mean()


def test_isolation_forest_scores(spark, data_dir, raw):
    scored = to_sorted_pandas(modelling.isolation_forest_scores(spark, data_dir))
    assert scored.is_fit_row.tolist() == (raw["class"] == 0).tolist()
    assert scored.raw_score.between(0, 1, inclusive="neither").all()
    squared_norms = (
        brute_force.build_feature_matrix(raw, raw[raw["class"].isin([0, 1])])[:, :28]
        ** 2
    ).sum(axis=1)
    outlier_scores = scored.raw_score[
        squared_norms >= np.quantile(squared_norms, 0.995)
    ]
    assert (
        len(raw) < 5_000
        or (outlier_scores >= scored.raw_score.quantile(0.95)).mean() >= 0.8
    )


def compute_exact_outlier_factors(df: pd.DataFrame) -> tuple[np.ndarray, float]:
    is_legit = (df["class"] == 0).to_numpy()
    return brute_force.outlier_factors(
        brute_force.build_feature_matrix(df, df[is_legit]), is_legit
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_local_outlier_factor(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = to_sorted_pandas(modelling.local_outlier_factor(spark, input_dir))
    factors, cutoff = compute_exact_outlier_factors(
        to_sorted_pandas(read_table(spark, input_dir, "scoring_transactions"))
    )
    np.testing.assert_allclose(actual.lof_score, factors, rtol=1e-9)
    np.testing.assert_allclose(actual.cutoff, cutoff, rtol=1e-9)
    assert (actual.lof_flag == (factors > cutoff)).all()


def test_approx_local_outlier_factor(spark, data_dir, raw):
    actual = to_sorted_pandas(modelling.approx_local_outlier_factor(spark, data_dir))
    factors, cutoff = compute_exact_outlier_factors(raw)
    assert (abs(actual.lof_score / factors - 1) <= 0.1).mean() >= 0.9
    in_top_percentile = actual.lof_score[factors > cutoff] >= actual.lof_score.quantile(
        0.99
    )
    assert in_top_percentile.sum() >= 0.8 * len(in_top_percentile)
