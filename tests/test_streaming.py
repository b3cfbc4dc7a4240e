"""Streaming jobs match their batch results regardless of micro-batch boundaries or restarts."""

import itertools
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from riskloom.operators.joins import join_many_to_many
from riskloom.plans import streams, streams_sql
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.publishing import Manifests
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import matching, payments, scores
from riskloom.streaming.runner import run_available_now, stream_table
from riskloom.warehouse.daily_report import read_daily_report
from riskloom.warehouse.tables import AREAS, CUSTOMERS, FACTS, MODEL_SCORES
from tests.comparing import (
    assert_same_rows,
    open_tables,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import NAN, day, fact, facts, make_df, payment, score


class FileStreamSource:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark, base_dir, table: str):
        (base_dir / table).mkdir()
        self.spark = spark
        self.table = table
        self.path = str(base_dir / table)
        self.stream = (
            spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", 1)
            .parquet(self.path)
        )

    def send(self, *rows: dict) -> None:
        make_df(self.spark, self.table, *rows).coalesce(1).write.mode("append").parquet(
            self.path
        )


@pytest.fixture
def run(tmp_path):
    return lambda writer: run_available_now(writer, str(tmp_path / "checkpoint"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_load_facts, streams_sql.STREAM_LOAD_FACTS_WITHOUT_IDS),
        (streams.stream_upsert_customers, streams_sql.STREAM_UPSERT_CUSTOMERS),
        (streams.stream_daily_monitoring, streams_sql.STREAM_DAILY_MONITORING),
        (streams.stream_merge_latest_scores, streams_sql.STREAM_MERGE_LATEST_SCORES),
        (streams.stream_investigation_queue, streams_sql.STREAM_INVESTIGATION_QUEUE),
        (streams.stream_match_scoring_rows, streams_sql.STREAM_MATCH_SCORING_ROWS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_recovers_from_failures_before_and_after_publish(
    spark, awkward_dir, tmp_path, job, statement
):
    original_publish = Manifests.publish
    for after_publish in (False, True):

        def fail_on_second_batch(
            self, version: int, content: dict, after_publish: bool = after_publish
        ) -> None:
            should_fail = any(
                name.startswith("last batch") and n == 1
                for name, n in content.get("marks", {}).items()
            )
            if after_publish or not should_fail:
                original_publish(self, version, content)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Manifests, "publish", fail_on_second_batch)
            job(spark, awkward_dir, str(tmp_path))
    expected = open_tables(awkward_dir).sql(statement).to_arrow_table()
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)).select(*expected.column_names).toArrow(),
        expected,
    )


def test_daily_report_includes_arbitrarily_late_facts(spark, warehouse, tmp_path, run):
    source = FileStreamSource(spark, tmp_path, "fact_transactions")
    for batch in (
        [fact(1, on=20)],
        [fact(2, on=20), fact(3, transaction_date=day(1) - timedelta(days=9000))],
    ):
        source.send(*batch)
        run(payments.maintain_daily_report(source.stream, warehouse))
    assert [row.n_tx for row in read_daily_report(warehouse.snapshot()).collect()] == [
        1,
        2,
    ]


def test_late_row_does_not_overwrite_newer_customer_record(
    spark, warehouse, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path, "raw_transactions")
    for row in (
        payment(1, delivery_date=day(12), age=42),
        payment(2, delivery_date=day(11), age=41),
    ):
        source.send(row)
        run(payments.maintain_customer_dimension(source.stream, warehouse))
    assert collect_sorted_rows(warehouse.read(CUSTOMERS), "age", "delivery_date") == [
        (42, day(12))
    ]


def test_invalid_scores_are_quarantined(spark, warehouse, tmp_path, run):
    with warehouse.transaction() as txn:
        txn.append(FACTS, facts(spark, fact(1)))
    source = FileStreamSource(spark, tmp_path, "incoming_scores")
    source.send(score(1, NAN, run=2), score(1, on=2), score(None))
    source.send(score(1, 0.25))
    run(scores.merge_latest_scores(source.stream, warehouse))
    assert collect_sorted_values(
        warehouse.read(scores.LATEST_SCORES), "risk_score"
    ) == [0.25]
    reasons = collect_sorted_values(warehouse.read(scores.REJECTED_SCORES), "reason")
    assert reasons == ["invalid_score", "unknown_transaction", "unknown_transaction"]


def test_same_run_ties_prefer_existing_score_then_highest_values(
    spark, warehouse, tmp_path, run
):
    with warehouse.transaction() as txn:
        txn.append(FACTS, facts(spark, fact(1), fact(2)))
        txn.append(MODEL_SCORES, make_df(spark, "model_scores", score(1, 0.1)))
    source = FileStreamSource(spark, tmp_path, "incoming_scores")
    source.send(score(1, 0.9), score(2, 0.6, threshold_used=0.7))
    source.send(score(2, 0.6, threshold_used=0.2), score(2, 0.3, threshold_used=0.9))
    run(scores.merge_latest_scores(source.stream, warehouse))
    latest = collect_sorted_rows(
        warehouse.read(scores.LATEST_SCORES),
        "transaction_id",
        "risk_score",
        "threshold_used",
    )
    assert latest == [(1, 0.1, 0.5), (2, 0.6, 0.7)]


def test_lowered_score_promotes_next_payment_into_queue(
    spark, warehouse, tmp_path, run
):
    with warehouse.transaction() as txn:
        txn.append(
            AREAS,
            make_df(
                spark, "dim_geo_area", {"geo_area_id": 1, "geo_area_name": "North"}
            ),
        )
        txn.append(FACTS, facts(spark, fact(1), fact(2), fact(3, on=2)))
    source = FileStreamSource(spark, tmp_path, "model_scores")
    top_ids = []
    batches = [
        [score(1, 0.9, run=2), score(2, 0.8, run=2), score(3, 0.7, on=2)],
        [score(1, 0.1, run=3)],
        [score(1, 1.0, run=1)],
        [score(2, 0.2, run=3)],
    ]
    for batch in batches:
        source.send(*batch)
        run(scores.maintain_queue(source.stream, warehouse, size=1))
        top_ids += collect_sorted_values(
            warehouse.read(scores.LIVE_QUEUE), "transaction_id"
        )
    assert top_ids == [1, 2, 2, 3]


def test_queue_writes_small_batches_incrementally_and_refills_exhausted_reserve(
    spark, warehouse, tmp_path, run
):
    with warehouse.transaction() as txn:
        txn.append(
            AREAS,
            make_df(
                spark, "dim_geo_area", {"geo_area_id": 1, "geo_area_name": "North"}
            ),
        )
        txn.append(FACTS, facts(spark, *map(fact, range(100))))
    source = FileStreamSource(spark, tmp_path, "model_scores")
    results = []
    batches = [
        [score(transaction_id, 0.9) for transaction_id in range(100)],
        [
            score(0, 0.1, run=2),
            score(1, 0.1, run=2),
            score(50, 0.9, run=2),
            score(60, 1.0, run=0),
        ],
        [score(2, 0.1, run=2), score(3, 0.1, run=2)],
    ]
    for batch in batches:
        source.send(*batch)
        run(scores.maintain_queue(source.stream, warehouse, size=1))
        (top_id,) = collect_sorted_values(
            warehouse.read(scores.LIVE_QUEUE), "transaction_id"
        )
        results.append((top_id, warehouse.read(scores.QUEUE_SCORES.updates).count()))
    assert results == [(0, 0), (2, 3), (4, 5)]


def test_stream_join_emits_each_match_once_regardless_of_arrival_order(
    spark, warehouse, tmp_path, run
):
    scoring_source = FileStreamSource(spark, tmp_path, "scoring_transactions")
    fact_source = FileStreamSource(spark, tmp_path, "fact_transactions")
    counts = []
    for row_ids, fact_ids in [([1], []), ([], [1]), ([2], [2]), ([3], [])]:
        scoring_source.send(*(payment(row_id, time_seconds=5.0) for row_id in row_ids))
        fact_source.send(*(fact(fact_id, time_seconds=5.0) for fact_id in fact_ids))
        run(
            matching.match_streams(scoring_source.stream, fact_source.stream, warehouse)
        )
        counts.append(warehouse.read(matching.MATCHES).count())
    assert counts == [0, 1, 4, 6]
    assert warehouse.read(matching.MATCHES).distinct().count() == 6


def test_only_duplicate_keys_use_many_to_many_join(
    spark, warehouse, tmp_path, run, monkeypatch
):
    joined_times = set()

    def spy_join(left, right, *args):
        joined_times.update(
            collect_sorted_values(left, "time_seconds"),
            collect_sorted_values(right, "time_seconds"),
        )
        return join_many_to_many(left, right, *args)

    monkeypatch.setattr(matching, "join_many_to_many", spy_join)
    scoring_source = FileStreamSource(spark, tmp_path, "scoring_transactions")
    fact_source = FileStreamSource(spark, tmp_path, "fact_transactions")
    scoring_source.send(
        *(
            payment(row_id, time_seconds=seconds)
            for row_id, seconds in enumerate([1.0, 2.0, 2.0, 3.0])
        )
    )
    fact_source.send(
        *(
            fact(fact_id, time_seconds=seconds)
            for fact_id, seconds in enumerate([1.0, 2.0, 4.0])
        )
    )
    run(matching.match_streams(scoring_source.stream, fact_source.stream, warehouse))
    assert collect_sorted_rows(
        warehouse.read(matching.MATCHES), "scoring_row_id", "transaction_id"
    ) == [(0, 0), (1, 1), (2, 1)]
    assert joined_times == {2.0}


@pytest.mark.parametrize("max_broadcast_rows", ["1000", "0"])
def test_stream_join_matches_batch_join_on_edge_cases(
    spark, warehouse, tmp_path, run, configure, max_broadcast_rows
):
    configure({"spark.riskloom.maxBroadcastRows": max_broadcast_rows})
    scoring_source = FileStreamSource(spark, tmp_path, "scoring_transactions")
    fact_source = FileStreamSource(spark, tmp_path, "fact_transactions")
    # Every combination of a join key occurring 0, 1 or 2 times in each of the two batches of each stream.
    patterns = list(itertools.product(range(3), repeat=4))
    for batch_index, (source, make_row) in enumerate(
        [(scoring_source, payment), (fact_source, fact)] * 2
    ):
        times = [
            10.0 + key
            for key, pattern in enumerate(patterns)
            for _ in range(pattern[batch_index])
        ]
        times += [NAN, None, 1e300, -0.0 if batch_index % 2 else 0.0]
        edge_cases = [make_row(7, time_seconds=1.0)] * 2 + [
            make_row(8, time_seconds=2.0, customer_id=None)
        ]
        edge_cases += [
            make_row(9, time_seconds=3.0)
            | {"transaction_id": None, "transaction_date": None}
        ]
        source.send(
            *edge_cases,
            *(
                make_row(1000 * batch_index + n) | {"time_seconds": seconds}
                for n, seconds in enumerate(times, 10)
            )
        )
    run(matching.match_streams(scoring_source.stream, fact_source.stream, warehouse))
    scoring_source.send()
    run(matching.match_streams(scoring_source.stream, fact_source.stream, warehouse))
    actual_df = warehouse.read(matching.MATCHES)
    expected_df = (
        spark.read.parquet(scoring_source.path)
        .join(spark.read.parquet(fact_source.path), PAYMENT_KEY)
        .select(*actual_df.columns)
    )
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_multi_file_table_is_streamed_in_place(spark, warehouse, tmp_path, run):
    facts_df = make_df(spark, "fact_transactions", *map(fact, range(30)))
    facts_df.repartition(6).write.parquet(str(tmp_path / "fact_transactions.parquet"))
    stream_df = stream_table(
        spark, str(tmp_path), "fact_transactions", str(tmp_path / "work")
    )
    run(payments.maintain_daily_report(stream_df, warehouse))
    assert read_daily_report(warehouse.snapshot()).first().n_tx == 30
    assert list(warehouse.snapshot().marks.values()) == [2]
    assert not (tmp_path / "work").exists()
