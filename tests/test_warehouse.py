"""Tests for warehouse transactions, the catalog, appends and deletions."""

from pathlib import Path

import pytest

from riskloom.plans import integrity, integrity_sql, loading, loading_sql
from riskloom.schemas import PAYMENT
from riskloom.sources.publishing import ConcurrentWriteError
from riskloom.warehouse import alerts, bridge, catalog
from riskloom.warehouse.deletion import delete_facts
from riskloom.warehouse.store import Warehouse
from riskloom.warehouse.tables import ALERTS, CUSTOMERS, FACT_CHILD_TABLES, FACTS
from tests.comparing import (
    read_all_files,
    open_tables,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import (
    NAN,
    make_alert,
    day,
    fact,
    facts,
    make_df,
    make_timestamp,
    payment,
    make_raw_transactions_df,
    score,
    write_tables,
)


@pytest.fixture
def stored_dir(tmp_path):
    keys = [(1, 1), (2, 1), (3, 2), (9, 3)]
    scores = [
        score(transaction_id, on=day_number) for transaction_id, day_number in keys
    ]
    return write_tables(
        tmp_path / "stored",
        dim_geo_area=[{"geo_area_id": 1, "geo_area_name": "North"}],
        dim_customer=[{"customer_id": 1, "customer_type": "LOCAL", "age": 30}],
        fact_transactions=[fact(*key) for key in keys],
        model_scores=scores,
        anomaly_scores=scores,
        alerts=[
            make_alert(10 * transaction_id, transaction_id, day_number)
            for transaction_id, day_number in keys
        ],
    )


@pytest.fixture(params=[catalog.import_tables, catalog.link_tables])
def filled(request, warehouse, stored_dir):
    request.param(warehouse, stored_dir)
    return warehouse


def test_changes_are_not_visible_until_commit(spark, warehouse):
    initial_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.append(FACTS, facts(spark, fact(1)))
        assert (txn.read(FACTS).count(), warehouse.read(FACTS).count()) == (1, 0)
    assert (warehouse.read(FACTS).count(), initial_snapshot.read(FACTS).count()) == (
        1,
        0,
    )


def test_failed_transaction_leaves_only_orphaned_directories(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(FACTS, facts(spark, fact(1)))
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.append(FACTS, facts(spark, fact(2, on=2)))
        raise InterruptedError
    assert collect_sorted_values(warehouse.read(FACTS), "transaction_id") == [1]
    assert [
        Path(directory).name for directory in warehouse.snapshot().unused_folders()
    ] == ["transaction_date=2025-01-02"]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as outer_txn:
        outer_txn.append(FACTS, facts(spark, fact(1)))
        with warehouse.transaction() as inner_txn:
            inner_txn.append(FACTS, facts(spark, fact(2)))
    assert collect_sorted_values(warehouse.read(FACTS), "transaction_id") == [2]


def test_create_is_idempotent_and_reset_truncates_tables(filled, stored_dir):
    catalog.create(filled)
    catalog.import_tables(filled, stored_dir)
    assert (
        collect_sorted_rows(
            filled.read(FACTS), "is_fraud", "cost_if_fraud", "flag_over_50k"
        )
        == [(False, 419, False)] * 4
    )
    catalog.create(filled, reset=True)
    assert collect_sorted_values(catalog.build_inventory(filled), "n_rows") == [0] * 15


def test_jobs_share_warehouse_and_all_readers_see_new_commits(
    spark, awkward_dir, tmp_path
):
    def fingerprint_views(run_sql) -> dict:
        return {
            name: collect_sorted_rows(
                run_sql(f"TABLE {name}").selectExpr("count(*)", "bit_xor(xxhash64(*))")
            )
            for name in views
        }

    loading.create_warehouse(spark, awkward_dir, str(tmp_path))
    reader = catalog.WarehouseReader(spark, f"{tmp_path}/warehouse")
    views = [name for name, kind in reader.relations().items() if kind == "view"]
    n_imported = spark.table("fact_transactions").count()
    before = fingerprint_views(reader.sql)
    loaded_df = loading.load_warehouse(spark, awkward_dir, str(tmp_path))
    integrity.append_model_scores(spark, awkward_dir, str(tmp_path))

    assert (
        0 < loaded_df.count() == spark.table("fact_transactions").count() - n_imported
    )
    after = fingerprint_views(reader.sql)
    assert after == fingerprint_views(spark.sql)
    assert len(views) == 8 and all(after[name] != before[name] for name in views)
    assert spark.table("stg_transactions").columns == PAYMENT.names


def test_control_totals_reconcile_across_six_jobs(spark, awkward_dir):
    totals = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(loading.operate_warehouse(spark, awkward_dir))
    }
    connection = open_tables(awkward_dir)

    def query_aggregates(query: str, measures: str = "count(*)") -> tuple:
        return connection.sql(f"SELECT {measures} FROM ({query})").fetchall()[0]

    def get_row_count_delta(step_no: int, name: str) -> tuple:
        return (totals[step_no, name][0] - totals[step_no - 1, name][0],)

    assert len(totals) == 84
    initial_counts = {
        name: n_rows
        for name, _, n_rows in connection.sql(loading_sql.CREATE_WAREHOUSE).fetchall()
    }
    assert all(
        actual[0] == initial_counts[name]
        for (step_no, name), actual in totals.items()
        if step_no == 1
    )
    assert totals[1, "model_scores"][1:] == (
        None,
        pytest.approx(*query_aggregates("FROM model_scores", "sum(risk_score)")),
    )
    assert get_row_count_delta(2, "model_scores") == query_aggregates(
        integrity_sql.APPEND_MODEL_SCORES
    )
    assert get_row_count_delta(3, "anomaly_scores") == query_aggregates(
        integrity_sql.APPEND_ANOMALY_SCORES
    )
    assert get_row_count_delta(4, "alerts") == query_aggregates(
        integrity_sql.APPEND_ALERTS_WITHOUT_IDS, "count_if(outcome = 'stored')"
    )
    assert totals[5, "fact_transactions"][:1] == query_aggregates(
        integrity_sql.CASCADE_DELETE, "sum(n_facts)"
    )
    assert get_row_count_delta(6, "v_scoring_bridge") == query_aggregates(
        loading_sql.LOAD_WAREHOUSE_WITHOUT_IDS
    )
    amount_delta = totals[6, "fact_transactions"][1] - totals[5, "fact_transactions"][1]
    assert (amount_delta,) == query_aggregates(
        loading_sql.LOAD_WAREHOUSE_WITHOUT_IDS, "sum(amount)"
    )


def test_control_totals_rescan_only_changed_data(
    spark, stored_dir, tmp_path, monkeypatch, capsys
):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return df

    def count_file_scans() -> int:
        plans = capsys.readouterr().out.split("== Physical Plan ==")
        return sum(
            plan.partition("== Initial Plan ==")[0].count("FileScan") for plan in plans
        )

    def append_edge_case_alerts(*_) -> None:
        with Warehouse(spark, f"{tmp_path}/warehouse").transaction() as txn:
            txn.append(
                ALERTS,
                make_df(
                    spark,
                    "alerts",
                    make_alert(10, 1),
                    make_alert(10, 1),
                    make_alert(5, None, details=None),
                ),
            )

    for job in ("append_model_scores", "append_anomaly_scores", "cascade_delete"):
        monkeypatch.setattr(integrity, job, lambda *_: None)
    monkeypatch.setattr(integrity, "append_alerts", append_edge_case_alerts)
    monkeypatch.setattr(loading, "load_warehouse", lambda *_: None)
    monkeypatch.setattr(loading, "checkpoint", run_and_explain)
    totals = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            loading.operate_warehouse(spark, stored_dir, str(tmp_path))
        )
    }
    n_pipeline_scans = count_file_scans()

    final_totals = run_and_explain(
        catalog.WarehouseReader(spark, f"{tmp_path}/warehouse").control_totals()
    ).collect()
    assert 0 < n_pipeline_scans < 1.5 * count_file_scans()
    expected = {
        (n, row[0]): row[1:]
        for n in range(1, 7)
        for row in final_totals
        if row[0] != "stg_transactions"
    }
    assert totals == expected | {
        (n, "alerts"): (4 if n < 4 else 7, None, None) for n in range(1, 7)
    }


def test_small_upserts_accumulate_in_updates_table_until_compaction(spark, warehouse):
    def upsert(n_customers: int, age: int) -> set[str]:
        with warehouse.transaction() as txn:
            txn.upsert(
                CUSTOMERS,
                spark.range(n_customers).selectExpr(
                    "id AS customer_id", f"{age} AS age"
                ),
            )
        return set(txn.read_written(CUSTOMERS).inputFiles())

    base_files = upsert(40, 1)
    assert upsert(5, 2) == upsert(3, 3) == base_files
    assert warehouse.read(CUSTOMERS.updates).count() == 8
    assert (
        collect_sorted_values(warehouse.read(CUSTOMERS), "age")
        == [1] * 35 + [2] * 2 + [3] * 3
    )
    assert upsert(4, 4) != base_files and warehouse.read(CUSTOMERS.updates).isEmpty()
    assert (
        collect_sorted_values(warehouse.read(CUSTOMERS), "age")
        == [1] * 35 + [2] + [4] * 4
    )


def test_repeated_appends_are_compacted(spark, warehouse, configure):
    configure({"spark.riskloom.foldersPerMerge": "2"})
    for transaction_id, day_number in enumerate((1, 1, 2, 1, 1)):
        with warehouse.transaction() as txn:
            appended_df = txn.append(
                FACTS, facts(spark, fact(transaction_id, on=day_number))
            )
        assert collect_sorted_values(appended_df, "transaction_id") == [transaction_id]
    facts_df = warehouse.read(FACTS)
    assert collect_sorted_values(facts_df, "transaction_id") == list(range(5))
    assert sorted(Path(path).parent.name[-2:] for path in facts_df.inputFiles()) == [
        "01",
        "02",
    ]


def test_partition_pruning_handles_late_rows_and_nan_times(spark, warehouse):
    payments_df = make_raw_transactions_df(
        spark,
        *(
            payment(time_seconds=seconds)
            for seconds in (1.0, 8 * 86_400.0 + 9, NAN, None)
        ),
    )
    with warehouse.transaction() as txn:
        facts_df = txn.append(
            FACTS, facts(spark, *(fact(i, on=i) for i in range(1, 10)))
        )
        matchable_df = bridge.read_matchable_facts(txn, payments_df)
    assert sorted(
        Path(path).parent.name[-2:] for path in matchable_df.inputFiles()
    ) == ["01", "09"]
    assert collect_sorted_values(
        bridge.filter_to_payment_days(facts_df, payments_df), "transaction_id"
    ) == [1, 9]


def test_facts_in_another_date_partition_are_still_matched(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(FACTS, facts(spark, fact(1, on=5, time_seconds=1.0), fact(2, on=2)))
        matchable_df = bridge.read_matchable_facts(
            txn, make_raw_transactions_df(spark, payment(time_seconds=1.0))
        )
    assert collect_sorted_values(matchable_df, "transaction_id") == [1]


def test_alerts_with_huge_json_values_are_stored(spark, filled):
    details = ["1" * 1_001, "[" * 999 + "]" * 999, f'{{"{"k" * 60_000}": 1}}']
    requests_df = make_df(
        spark,
        "incoming_alerts",
        *(make_alert(n, 1, details=text) for n, text in enumerate(details)),
    )
    outcomes = collect_sorted_rows(
        alerts.append_alerts(filled, requests_df), "outcome", "details"
    )
    assert outcomes == [("stored", text) for text in details]


def test_append_alerts_applies_defaults_and_quarantines_rejected_requests(
    spark, filled
):
    before = collect_sorted_rows(filled.read(ALERTS))
    requests_df = make_df(
        spark,
        "incoming_alerts",
        make_alert(1, 1, created_at=None, details=None),
        make_alert(2, 1, details="{"),
    )
    alerts.append_alerts(filled, requests_df, make_timestamp(7))
    assert collect_sorted_rows(filled.read(ALERTS))[:-1] == before
    assert collect_sorted_rows(
        filled.read(ALERTS), "alert_id", "created_at", "details"
    )[-1] == (91, make_timestamp(7), "{}")
    assert collect_sorted_rows(
        filled.read(alerts.REJECTED_ALERTS), "request_id", "details", "reason"
    ) == [(2, "{", "bad_details")]


def test_deletion_cascades_empties_partitions_and_is_idempotent(
    spark, filled, stored_dir
):
    source_files = read_all_files(stored_dir)
    requests_df = make_df(
        spark,
        "deletion_requests",
        score(1),
        score(1),
        score(3, on=2),
        score(9, on=1),
        score(None),
    )
    assert (
        collect_sorted_values(delete_facts(filled, requests_df), "n_deleted") == [2] * 4
    )
    for table in (FACTS, *FACT_CHILD_TABLES):
        assert collect_sorted_rows(
            filled.read(table), "transaction_id", "transaction_date"
        ) == [(2, day(1)), (9, day(3))]
    warehouse_files = read_all_files(filled.root)
    assert (
        collect_sorted_values(delete_facts(filled, requests_df), "n_deleted") == [0] * 4
    )
    assert (read_all_files(filled.root), read_all_files(stored_dir)) == (
        warehouse_files,
        source_files,
    )


def test_deletion_rewrites_only_affected_partitions(spark, warehouse, stored_dir):
    catalog.import_tables(warehouse, stored_dir)
    files_before = set(warehouse.read(FACTS).inputFiles())
    delete_facts(warehouse, make_df(spark, "deletion_requests", score(1)))
    assert [
        Path(path).parent.name
        for path in files_before - set(warehouse.read(FACTS).inputFiles())
    ] == ["transaction_date=2025-01-01"]


def test_interrupted_deletion_is_atomic_and_succeeds_on_retry(
    spark, filled, stop_before_publishing
):
    requests_df = make_df(spark, "deletion_requests", score(1))
    with stop_before_publishing():
        delete_facts(filled, requests_df)
    assert [filled.read(table).count() for table in (FACTS, *FACT_CHILD_TABLES)] == [
        4
    ] * 4
    assert (
        collect_sorted_values(delete_facts(filled, requests_df), "n_deleted") == [1] * 4
    )


def test_ids_of_deleted_rows_are_not_reused(spark, filled):
    delete_facts(filled, make_df(spark, "deletion_requests", score(9, on=3)))
    assert (
        alerts.append_alerts(
            filled, make_df(spark, "incoming_alerts", make_alert(1, 1))
        )
        .first()
        .alert_id
        == 91
    )
