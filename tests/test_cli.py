import pytest

from riskloom.cli import main
from tests.made_up import HEADER, csv_line, make_training_payments


def test_end_to_end_from_csv_to_investigation_queue(spark, tmp_path, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    csv_path = tmp_path / "payments.csv"
    warehouse_dir = tmp_path / "warehouse"
    model_dir = tmp_path / "model"
    csv_path.write_text(
        "\n".join([HEADER, *map(csv_line, make_training_payments(300))])
    )

    assert "v_scoring_bridge" in run_cli("create", warehouse_dir)
    assert "|payments.csv|loaded" in run_cli("load", csv_path, warehouse_dir)
    anomaly_args = ["--anomalies", tmp_path / "anomalies", "--warehouse", warehouse_dir]
    assert "ensemble" in run_cli(
        "train", csv_path, model_dir, "--trees", 3, *anomaly_args
    )
    assert "iforest_lof" in run_cli(
        "sql", warehouse_dir, "SELECT DISTINCT model_version FROM anomaly_scores"
    )
    assert "|300 " in run_cli(
        "score",
        csv_path,
        model_dir,
        warehouse_dir,
        "--version",
        "trial",
        "--run-time",
        "2025-03-01",
    )
    assert "trial" in run_cli(
        "sql", warehouse_dir, "SELECT * FROM v_investigation_queue LIMIT 5"
    )
    assert "North | B2C | 3DS=T | TOK=F" in run_cli(
        "export", warehouse_dir, tmp_path / "out"
    )


def test_imports_tables_applies_deletions_and_runs_job(
    spark, awkward_dir, tmp_path, capsys
):
    main(["create", str(tmp_path / "warehouse"), "--import-from", awkward_dir])
    main(
        [
            "delete",
            f"{awkward_dir}/deletion_requests.parquet",
            str(tmp_path / "warehouse"),
        ]
    )
    main(["job", "daily_monitoring", awkward_dir, "--output", str(tmp_path / "daily")])
    assert "n_deleted" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "daily")).count() == 4


def test_jobs_are_listed_and_write_to_work_dir(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "stream_upsert_customers" in capsys.readouterr().out
    main(["job", "load_dim_geo", awkward_dir, "--work-dir", str(tmp_path)])
    assert (tmp_path / "warehouse" / "dim_geo_area").is_dir()


def test_missing_warehouse_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["sql", str(tmp_path / "nowhere"), "SELECT * FROM fact_transactions"])
