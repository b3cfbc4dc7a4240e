"""CSV ingestion jobs. The input is stored as a table of raw lines, which each job first writes out as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from riskloom import workflows
from riskloom.plans.workspace import open_seeded_warehouse, resolve_work_dir
from riskloom.reports.payments import sum_raw_amounts_by_controls
from riskloom.schemas import PAYMENT, PAYMENT_HEADERS
from riskloom.session import new_temp_path
from riskloom.sources import payment_csv
from riskloom.sources.publishing import publish_tables
from riskloom.sources.tables import read_table
from riskloom.warehouse import staging
from riskloom.warehouse.tables import AREAS, CUSTOMERS, FACTS, STAGING


def _prepare_csv_folder(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_temp_path(spark, "csv-files")
    payment_csv.write_csv_files(
        read_table(spark, data_dir, "transaction_csv_lines"), csv_dir
    )
    return csv_dir


def stage_csv_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the files into the typed staging table by column position. A file with any invalid value is rejected.

    A partially loaded file would silently distort every total. The `csv_files` table records each file,
    including the first invalid line and the reason if it was rejected.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir)
    staging.stage_files(warehouse, _prepare_csv_folder(spark, data_dir))
    return warehouse.read(STAGING).select("file_id", *PAYMENT.names)


def refused_csv_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the rejected files that the sender must correct, with the failed stage, reason and invalid line details."""
    warehouse = open_seeded_warehouse(spark, data_dir, work_dir)
    staging.stage_files(warehouse, _prepare_csv_folder(spark, data_dir))
    staging.load_staged(warehouse)
    rejected_df = staging.build_file_report(warehouse.snapshot()).filter(
        "status = 'refused'"
    )
    return rejected_df.select(
        "file_id", "failed_stage", "reason", "first_bad_line", "n_lines", "n_bad_lines"
    )


def csv_files_to_monitoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage and load the files on top of the existing warehouse data, and return the updated daily report.

    Each file is one delivery and is loaded at most once. `n_new` counts each day's facts loaded from the files.
    The file report in `work_dir/reports` shows which files were rejected and at which stage.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    warehouse = open_seeded_warehouse(
        spark, data_dir, output_dir, AREAS, CUSTOMERS, FACTS
    )
    report = workflows.ingest_csv_folder(
        warehouse, _prepare_csv_folder(spark, data_dir)
    )
    publish_tables(
        spark,
        f"{output_dir}/reports",
        {"files": staging.build_file_report(warehouse.snapshot())},
    )
    return report


def read_csv_by_header(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the files by column name, regardless of column order, and quarantine malformed lines.

    Training and scoring read files this way: an invalid value becomes null and does not reject the row or file.
    Malformed lines are written to `work_dir/reports`.
    """
    parsed = payment_csv.read_payments(spark, _prepare_csv_folder(spark, data_dir))
    publish_tables(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/reports",
        {"misfit_lines": parsed.misfits},
    )
    return parsed.rows.select("file_id", *PAYMENT.names)


def clean_csv_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the files' numeric amounts by security control, after normalising the flag values."""
    columns = ["amount", "is_3ds", "is_tokenized"]
    headers = [PAYMENT_HEADERS[name] for name in columns]
    parsed = payment_csv.read_named_fields(
        spark, _prepare_csv_folder(spark, data_dir), headers
    )
    raw_df = parsed.rows.select(
        *(get("fields", position).alias(name) for position, name in enumerate(columns))
    )
    return sum_raw_amounts_by_controls(raw_df)
