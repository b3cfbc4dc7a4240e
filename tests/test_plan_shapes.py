"""Check the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from riskloom.plans import find_jobs

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, data_dir, as_if_large, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(job_name: str) -> str:
        JOBS[job_name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_outcomes",
        "assign_transaction_ids",
        "attach_transaction_ids",
        "check_foreign_keys",
        "compare_model_versions",
        "enriched_transactions",
        "exact_cost_threshold",
        "expected_loss_histogram",
        "flag_by_percentile",
        "operational_threshold",
        "queue_capture_curve",
        "queue_case_context",
        "queue_history",
        "score_histograms",
        "score_statistics",
        "threshold_backtest",
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_unused_columns(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert "v1" not in get_scanned_columns(plan)


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("expected_loss", 2),
        ("cost_curve", 2),
        ("compare_model_versions", 2),
        ("ensemble_flags", 3),
    ],
)
def test_each_large_table_is_shuffled_once(plan_of, name, n_tables):
    assert plan_of(name).count("Exchange hashpartitioning(transaction_id") == n_tables


def test_investigation_queue_uses_top_k_instead_of_global_sort(plan_of):
    plan = plan_of("investigation_queue")
    assert "TakeOrderedAndProject(limit=500" in plan
    assert "rangepartitioning" not in plan


def test_latest_score_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial",
        plan_of("latest_model_score"),
    )


def test_customer_risk_profile_uses_partial_aggregation_and_column_pruning(plan_of):
    plan = plan_of("customer_risk_profile")
    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*HashAggregate.*partial_count",
        plan,
    )
    assert get_scanned_columns(plan) == {
        "customer_id",
        "amount",
        "class",
        "customer_type",
        "age",
    }


def test_prepare_features_has_no_shuffle_or_python_udfs(plan_of):
    assert not re.search("Exchange|EvalPython", plan_of("prepare_features"))


def test_stratified_split_pushes_down_filter_without_shuffle(plan_of):
    plan = plan_of("stratified_split")
    assert "Exchange" not in plan
    assert "PushedFilters: [In(class, [0,1])]" in plan
