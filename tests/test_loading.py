from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from riskloom import workflows
from riskloom.config import Costs
from riskloom.operators.integrity import find_orphan_keys
from riskloom.plans import ingest
from riskloom.reports import fraud_rates
from riskloom.schemas import COMPONENTS, CUSTOMER
from riskloom.sources.tables import read_table
from riskloom.warehouse import catalog, daily_report, dimensions, loading, staging
from riskloom.warehouse.tables import AREAS, CUSTOMERS, FACTS
from tests.comparing import (
    assert_same_rows,
    read_all_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import (
    HEADER,
    NAN,
    csv_line,
    day,
    payment,
    make_raw_transactions_df,
    write_tables,
)


def load(warehouse, *rows: dict) -> None:
    loading.load_deliveries(
        warehouse,
        loading.with_delivery_columns(make_raw_transactions_df(warehouse.spark, *rows)),
    )


@pytest.mark.parametrize(
    ("flaw", "stage"),
    [
        ({}, None),
        ({"amount": None, "time_seconds": None, "is_3ds": None}, None),
        ({"customer_id": None, "age": 500}, None),
        ({"amount": None, "is_3ds": 2, "age": 500}, "staging"),
        ({"amount": None, "age": 31}, "customer"),
        ({"customer_type": "EXPAT"}, "customer"),
        ({"customer_id": 2, "customer_type": None, "time_seconds": NAN}, "customer"),
        ({"time_seconds": NAN}, "fact"),
        ({"transaction_type": None}, "fact"),
        ({"amount": Decimal("-0.000001")}, "fact"),
    ],
)
def test_delivery_validation_reports_first_failed_stage(spark, flaw, stage):
    df = loading.with_delivery_columns(
        make_raw_transactions_df(spark, payment(1), payment(2, **flaw))
    )
    assert loading.validate_deliveries(df).first().failed_stage == stage


def test_dimensions_include_dropped_rows_but_not_rejected_deliveries(warehouse):
    load(
        warehouse,
        payment(5, age=40, v28=1.25),
        payment(1, delivery_date=day(11), age=41, geo_area="South", amount=None),
        payment(2, delivery_date=day(12), age=42, geo_area="West"),
        payment(3, delivery_date=day(12), customer_id=2, is_3ds=7),
    )
    assert collect_sorted_rows(warehouse.read(FACTS), "source_row_id", *COMPONENTS) == [
        (5, *[0.5] * 27, 1.25)
    ]
    assert collect_sorted_values(warehouse.read(AREAS), "geo_area_name") == [
        "North",
        "South",
    ]
    assert collect_sorted_rows(warehouse.read(CUSTOMERS), *CUSTOMER.names) == [
        (1, "LOCAL", 41)
    ]


def test_load_is_resumable_and_idempotent(warehouse, stop_before_publishing):
    rows = [
        payment(1),
        payment(2, delivery_date=day(11), geo_area="South"),
        payment(3, delivery_date=day(11)),
    ]
    load(warehouse, rows[0])
    with stop_before_publishing():
        load(warehouse, *rows)
    assert (warehouse.read(FACTS).count(), warehouse.read(AREAS).count()) == (1, 1)

    load(warehouse, *rows)
    files_before_rerun = read_all_files(warehouse.root)
    load(warehouse, *rows)
    assert read_all_files(warehouse.root) == files_before_rerun
    assert collect_sorted_values(warehouse.read(FACTS), "transaction_id") == [1, 2, 3]
    assert collect_sorted_rows(warehouse.read(AREAS)) == [(1, "North"), (2, "South")]


def test_interrupted_load_keeps_committed_batches(
    warehouse, configure, stop_before_publishing
):
    configure({"spark.riskloom.rowsPerCommit": "2"})
    rows = [payment(i, delivery_date=day(10 + i), age=30 + i) for i in range(3)]
    with stop_before_publishing(after=1):
        load(warehouse, *rows)
    assert collect_sorted_values(warehouse.read(FACTS), "source_row_id") == [0, 1]
    load(warehouse, *rows)
    assert collect_sorted_values(warehouse.read(FACTS), "source_row_id") == [0, 1, 2]
    assert collect_sorted_values(warehouse.read(CUSTOMERS), "age") == [32]


def test_row_counts_reconcile_for_delivery_split_across_batches(spark, warehouse):
    batches = [payment(1), payment(2, amount=None)], [payment(3), payment(4, age=121)]
    for batch in (*batches, batches[1]):
        load(warehouse, *batch)
    report = collect_sorted_rows(
        loading.build_delivery_report(warehouse.snapshot()),
        "status",
        "failed_stage",
        "n_rows",
        "n_facts",
    )
    assert report == [("loaded", None, 2, 1), ("refused", "changed", 2, 0)]

    for retry_rows in (batches[1][:1], batches[0] + batches[1]):
        loading.load_with_quarantine(
            warehouse, make_raw_transactions_df(spark, *retry_rows)
        )
    load(warehouse, *batches[0], *batches[1])
    assert collect_sorted_values(warehouse.read(FACTS), "source_row_id") == [1, 3]
    assert collect_sorted_values(
        warehouse.read(loading.REJECTED_PAYMENTS), "source_row_id"
    ) == [4]
    assert collect_sorted_rows(
        warehouse.read(loading.DELIVERIES), "status", "n_rows", "n_dropped"
    ) == [("loaded", 4, 1)]


def test_load_uses_warehouse_costs_and_time_origin(warehouse):
    origin = datetime(2030, 6, 1, tzinfo=timezone.utc)
    custom = replace(
        warehouse,
        costs=Costs(fraud_multiplier=Decimal(2), high_value_amount=100),
        time_origin=origin,
    )
    load(custom, payment(1))
    fact_row = custom.read(FACTS).first()
    assert (
        fact_row.transaction_date,
        fact_row.cost_if_fraud,
        fact_row.flag_over_50k,
    ) == (origin.date(), 200, True)


def test_quarantine_preserves_rejected_rows_and_referential_integrity(
    spark, warehouse, awkward_dir
):
    payments_df = read_table(spark, awkward_dir, "raw_transactions")
    loading.load_with_quarantine(warehouse, payments_df)
    facts_df = warehouse.read(FACTS)
    rejected_df = warehouse.read(loading.REJECTED_PAYMENTS)
    unmatched_df = payments_df.join(facts_df, "source_row_id", "anti")
    assert_same_rows(
        rejected_df.select(*payments_df.columns).toArrow(), unmatched_df.toArrow()
    )
    assert (
        sum(
            collect_sorted_values(
                loading.build_rejection_report(warehouse.snapshot()), "n_rows"
            )
        )
        == unmatched_df.count()
        > 0
    )
    assert find_orphan_keys(facts_df, warehouse.read(AREAS), ["geo_area_id"]).isEmpty()
    assert find_orphan_keys(
        facts_df, warehouse.read(CUSTOMERS), ["customer_id"]
    ).isEmpty()


def test_quarantine_loads_valid_rows_of_rejected_delivery_once(spark, warehouse):
    rows = [
        payment(1),
        payment(2, delivery_date=day(11)),
        payment(3, delivery_date=day(11), age=121),
    ]
    load(warehouse, *rows)
    for _ in range(2):
        loading.load_with_quarantine(warehouse, make_raw_transactions_df(spark, *rows))
        assert collect_sorted_values(warehouse.read(FACTS), "source_row_id") == [1, 2]
        assert collect_sorted_values(
            warehouse.read(loading.REJECTED_PAYMENTS), "source_row_id"
        ) == [3]
        assert collect_sorted_values(warehouse.read(loading.DELIVERIES), "status") == [
            "loaded",
            "loaded",
        ]


def test_merge_deduplicates_payments_and_is_idempotent(spark, warehouse):
    df = make_raw_transactions_df(
        spark,
        payment(1, time_seconds=5.0, delivery_date=day(11)),
        payment(2, time_seconds=5.0),
        payment(3),
    )
    assert collect_sorted_rows(loading.merge_payments(warehouse, df)) == [
        (1, "repeat", None, 2),
        (2, "inserted", None, 2),
        (3, "inserted", None, 3),
    ]
    files_before_rerun = read_all_files(warehouse.root)
    assert (
        collect_sorted_values(loading.merge_payments(warehouse, df), "outcome")
        == ["already_stored"] * 3
    )
    assert read_all_files(warehouse.root) == files_before_rerun
    assert collect_sorted_values(warehouse.read(FACTS), "source_row_id") == [2, 3]


def test_customer_upsert_is_idempotent(spark, warehouse):
    df = make_raw_transactions_df(
        spark, payment(1), payment(2, age=121), payment(3, customer_id=None)
    )
    for _ in range(2):
        with warehouse.transaction() as txn:
            dimensions.quarantine_invalid_customers(txn, df)
            dimensions.upsert_customers(txn, df)
        assert collect_sorted_rows(warehouse.read(CUSTOMERS), *CUSTOMER.names) == [
            (1, "LOCAL", 30)
        ]
        assert collect_sorted_values(
            warehouse.read(dimensions.INVALID_CUSTOMER_ROWS), "source_row_id"
        ) == [2]


def test_incremental_daily_report_matches_full_recomputation(
    spark, warehouse, awkward_dir
):
    raw_df = read_table(spark, awkward_dir, "raw_transactions")
    catalog.link_tables(warehouse, awkward_dir)
    daily_report.rebuild_daily_report(warehouse)
    for batch_df in (
        raw_df.filter("delivery_date < '2025-01-15' OR source_row_id % 2 = 0"),
        raw_df,
        raw_df,
    ):
        daily_report.merge_deliveries(warehouse, batch_df)
    loading.load_with_quarantine(warehouse, raw_df)
    expected_df = fraud_rates.summarise_by_day(warehouse.read(FACTS))
    assert (
        daily_report.read_daily_report(warehouse.snapshot()).collect()
        == expected_df.collect()
    )


def test_files_are_loaded_in_order_and_only_once(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    (input_dir / "late").mkdir(parents=True)

    def write_csv(file_name: str, *rows: dict) -> None:
        (input_dir / file_name).write_text("\n".join([HEADER, *map(csv_line, rows)]))

    write_csv("batch 10.csv", payment(age=50))
    write_csv("batch 9.csv", payment(age=40), payment(age=40))
    assert workflows.ingest_csv_folder(warehouse, str(input_dir)).first().n_new == 3
    assert collect_sorted_values(warehouse.read(CUSTOMERS), "age") == [50]

    write_csv("late/batch 9.csv", payment())
    assert workflows.ingest_csv_folder(warehouse, str(input_dir)).first().n_new == 4
    files_before_rerun = read_all_files(warehouse.root)
    assert workflows.ingest_csv_folder(warehouse, str(input_dir)).first().n_new == 4
    assert read_all_files(warehouse.root) == files_before_rerun
    report_df = staging.build_file_report(warehouse.snapshot())
    assert collect_sorted_values(report_df, "file_name") == [
        "batch 10.csv",
        "batch 9.csv",
        "late/batch 9.csv",
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.riskloom.filesPerCommit": "3", "spark.riskloom.rowsPerSlice": "3"}],
)
def test_rejected_files_are_reported_with_stage_and_reason(
    spark, tmp_path, configure, settings
):
    configure(settings)
    overrides = [
        {},
        {"amount": "5 AED"},
        {"is_3ds": 2},
        {"age": 121},
        {"time_seconds": None},
        {"age": 31},
    ]
    files = [
        [HEADER, csv_line(payment()), csv_line(payment(**override))]
        for override in overrides
    ]
    files += [[HEADER, "", "1,2"], [HEADER]]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, 1)
    ]
    assert collect_sorted_rows(
        ingest.refused_csv_files(
            spark, write_tables(tmp_path, transaction_csv_lines=lines)
        )
    ) == [
        (1, "staging", "unreadable amount", 3, 2, 1),
        (2, "staging", "invalid is_3ds", 3, 2, 1),
        (3, "customer", "invalid age", 3, 2, 1),
        (4, "fact", "invalid time_seconds", 3, 2, 1),
        (5, "customer", "conflicting customer", 2, 2, 2),
        (6, "staging", "wrong number of fields", 2, 2, 2),
    ]


@pytest.mark.parametrize(("rows_per_slice", "n_passes"), [("100", 3), ("2", 4)])
def test_areas_and_dates_are_counted_in_one_pass(
    spark, warehouse, as_if_large, configure, rows_per_slice, n_passes
):
    configure({"spark.riskloom.rowsPerSlice": rows_per_slice})
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    df = loading.with_delivery_columns(
        make_raw_transactions_df(spark, *map(payment, range(10)))
    )
    with warehouse.transaction() as txn:
        stored_df = loading.store_payments(txn, df.mapInArrow(count_rows, df.schema))
    assert collect_sorted_values(stored_df, "transaction_id") == list(range(1, 11))
    assert n_rows_read.value == 10 * n_passes


def test_ids_stay_contiguous_after_edge_case_and_empty_loads(spark, warehouse):
    dropped = [
        payment(2, geo_area=None),
        payment(3, geo_area="South", amount=None, time_seconds=9e5),
    ]
    batches = [
        [payment(1), payment(1), *dropped, payment(4, time_seconds=None)],
        [],
        dropped,
        [payment(5, geo_area="")],
    ]
    with warehouse.transaction() as txn:
        txn.append(
            AREAS,
            spark.range(2).selectExpr("id AS geo_area_id", "'North' AS geo_area_name"),
        )
        for rows in batches:
            loading.store_payments(
                txn,
                loading.with_delivery_columns(make_raw_transactions_df(spark, *rows)),
            )
    assert collect_sorted_rows(
        warehouse.read(FACTS), "transaction_id", "source_row_id"
    ) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5)]
    assert collect_sorted_values(warehouse.read(AREAS), "geo_area_name") == [
        "",
        "North",
        "North",
        "South",
    ]
