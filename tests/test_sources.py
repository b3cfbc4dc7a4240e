from datetime import date

import pytest

from riskloom.sources import payment_csv, publishing
from tests.comparing import collect_sorted_rows
from tests.made_up import HEADER, csv_line, make_df, payment


def test_only_completed_publish_replaces_current_version(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        publishing.get_current_version_path(spark, output_dir)
    for n_rows in (1, 2):
        publishing.publish_tables(spark, output_dir, {"numbers": spark.range(n_rows)})
    with pytest.raises(InterruptedError), publishing.new_edition(
        spark, output_dir
    ) as version_path:
        spark.range(3).write.parquet(f"{version_path}/numbers")
        raise InterruptedError
    assert publishing.read_published(spark, output_dir, "numbers").count() == 2


def test_latest_manifest_returns_highest_version(spark, tmp_path):
    manifests = publishing.Manifests(spark, str(tmp_path))
    for version in range(1, 20):
        manifests.publish(version, {"name": f"é{version}"})
        assert manifests.latest() == (version, {"name": f"é{version}"})


def test_large_csv_round_trips_through_part_files(spark, tmp_path, configure):
    configure({"spark.riskloom.rowsPerSlice": "10"})
    file_lines = [HEADER, *(csv_line(payment(customer_id=i)) for i in range(25))]
    lines = [
        {"file_id": 7, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(file_lines, 1)
    ]
    payment_csv.write_csv_files(
        make_df(spark, "transaction_csv_lines", *lines[::-1]), str(tmp_path / "csv")
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) == 3
    payments_df = payment_csv.read_payments(spark, str(tmp_path / "csv")).rows
    assert collect_sorted_rows(payments_df, "file_id", "customer_id") == [
        (7, i) for i in range(25)
    ]


def test_only_header_is_skipped_when_file_spans_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        HEADER,
        *(csv_line(payment(customer_id=i)) for i in range(60)),
        "too,short",
        "",
    ]
    (tmp_path / "payments 2025-03-01 [a].csv").write_text("\n".join(lines) + "\n")
    parsed = payment_csv.read_payments(spark, str(tmp_path))
    assert collect_sorted_rows(parsed.rows, "file_id", "line_id", "customer_id") == [
        (20250301, i + 2, i) for i in range(60)
    ]
    assert collect_sorted_rows(parsed.misfits, "line_no", "fields") == [
        (62, ["too", "short"]),
        (63, [""]),
    ]


def test_only_requested_files_are_read(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a\nb\n")
    # Deliberately corrupt gzip file: reading it would fail the job.
    (tmp_path / "2.csv.gz").write_text("not compressed")
    assert payment_csv.CsvFolder(spark, str(tmp_path)).lines(["1.csv"]).count() == 2
